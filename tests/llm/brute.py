"""Plain-Python versions of the corpus operators, for small tables."""

import collections
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    w = WORD.findall((text or "").translate(LOWER))
    if len(w) < 5:
        return {tuple(w)} if w else set()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def classes(rows):
    """doc_id -> (set size, smallest reachable doc_id)."""
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a != b and label[b] < label[a] and similar(sets[a], sets[b]):
                    label[a], changed = label[b], True
    return {i: (len(s), label[i]) for i, s in sets.items()}


def without_lines(rows):
    """doc_id -> text without the lines that an earlier line matches."""
    earlier, out = [], {}
    for i, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            own = set(WORD.findall(line.translate(LOWER)))
            if not any(similar(own, other) for other in earlier):
                kept.append(line)
            earlier.append(own)
        out[i] = None if text is None else "\n".join(kept)
    return out


def without_passages(rows):
    """doc_id -> words left when every 20-word window that started earlier goes."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        w = WORD.findall(text or "")
        gone = set()
        for s in range(len(w) - 19):
            window = tuple(w[s:s + 20])
            if window in seen:
                gone.update(range(s, s + 20))
            seen.add(window)
        out[i] = [x for j, x in enumerate(w) if j not in gone]
    return out


def rule_counts(text):
    text = text or ""
    w = WORD.findall(text)
    windows = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    repeated = {j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def character_chances(texts):
    """Five characters -> chance of the last one, by a modified Kneser-Ney model of the other texts."""
    grams = [{(" " * 4 + t)[i:i + 5] for i in range(len(t))} for t in texts]
    level = collections.Counter(g for own in grams for g in own)
    levels = [level]
    for _ in range(4):
        levels.append(collections.Counter(g[1:] for g in levels[-1]))
    chances = {"": 1 / 4096}
    for level in reversed(levels):
        others = {g: n - 1 for g, n in level.items()}
        seen = [max(sum(n == k for n in others.values()), 1) for k in range(1, 5)]
        y = seen[0] / (seen[0] + 2 * seen[1])
        off = [0] + [min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]
        total, spare = collections.Counter(), collections.Counter()
        for g, n in others.items():
            total[g[:-1]] += n
            spare[g[:-1]] += off[min(n, 3)]
        chances = {g: (n - off[min(n, 3)] + spare[g[:-1]] * chances[g[1:]]) / total[g[:-1]] if total[g[:-1]] else chances[g[1:]]
                   for g, n in others.items()}
    return chances
