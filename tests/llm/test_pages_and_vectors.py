"""Page text and neighbour search on small tables that the tests build."""

import random
import time

import numpy as np
import pytest

from simrec.llm import page_text
from simrec.llm.neighbours import nearest_by_product
from simrec.llm.page_text import ARTICLE, DROPPED, OPEN, main_text, page_lines, shared_lines


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(500):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(9))] for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        kept = [x for x, s in zip(a, shared_lines(a, b)) if s]
        rest = iter(b)
        assert len(kept) == best[-1][-1] and all(x in rest for x in kept)


def test_an_article_survives_the_names_around_it():
    inner = "<article><p>News</p><div class='share'>Share</div></article>"
    assert page_lines(f"<div class='content has-sidebar'>{inner}</div>") == [("News", ARTICLE), ("Share", DROPPED)]
    assert page_lines(f"<div id=sidebar>Links{inner}</div>") == [("Links", DROPPED), ("News", OPEN), ("Share", DROPPED)]
    assert page_lines(f"{inner}<div class='related'><article>Other</article></div>")[-1] == ("Other", DROPPED)


@pytest.mark.parametrize("unwanted", [
    "<div class='comment-body'><p>First!</p></div>", "<div id=disqus_thread>First!</div>", "<section class='ad-slot'>Buy</section>",
    "<ul class='related-links'><li>More</ul>", "<p class='ad'>Buy<br>now</p>"])
def test_parts_of_an_article_go_by_parts_of_their_names(unwanted):
    lines = page_lines(f"<article><p>News{unwanted}<p>End</article>")
    assert [text for text, kind in lines if kind != DROPPED] == ["News", "End"]


def test_stray_quotes_stay_inside_their_tag():
    source = """<article><p data-x=it's>One <a href="x"">link</a><p title="a > b" class='c'>Two<p>1 < 2</article>"""
    assert page_lines(source) == [("One link", ARTICLE), ("Two", ARTICLE), ("1 < 2", ARTICLE)]
    start = time.time()
    for part in ("<a", "<a b=\"", "<a =", "<a b='c' "):
        page_lines(part * 50_000)
    assert time.time() - start < 20


def test_boxes_inside_articles_go_when_the_next_page_has_them(spark):
    page = "<article><h1>{0}</h1><p>Same words</p><p>About {0}</p><div>Get our letter</div><div>Only {0}</div></article>"
    rows = [(i, f"https://a.example.com/n/{i}", page.format(name)) for i, name in enumerate(["cats", "dogs", "owls"])]
    rows += [(8, "https://b.example.com/1", rows[0][2]), (9, "https://b.example.com/2", rows[0][2])]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string")).collect()}
    assert got == {i: f"{n} Same words About {n} Only {n}" for i, n in enumerate(["cats", "dogs", "owls"])} | dict.fromkeys(
        (8, 9), "cats Same words About cats Get our letter Only cats")


@pytest.mark.parametrize("run", [page_text.RUN, 2])
def test_main_text(spark, run, monkeypatch):
    monkeypatch.setattr(page_text, "RUN", run)
    article = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav>"
               "<article><h1>Big&amp;  news</h1><p>One <b>bold</b>\n word<p>Two<div class='comments'><p>First!</p></div>"
               "</article><footer>&copy; us</footer>")
    plain = "<body><p>Welcome</p><div>{}</div><p>Imprint</p></body>"
    rows = [(1, "https://a.example.com/x/1", article), (2, "https://b.example.com/n/1", plain.format("cats")),
            (3, "https://b.example.com/n/2?q=1", plain.format("dogs &lt;3")), (4, None, None), (5, "::[", ""),
            (6, "https://c.example.com/", plain.format("alone"))]
    got = {r.page_id: (r.text, r.n_chars) for r in main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("Big& news One bold word Two", 27), 2: ("cats", 4), 3: ("dogs <3", 7), 4: ("", 0), 5: ("", 0),
                   6: ("Welcome alone Imprint", 21)}
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:140] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest_by_product(table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for query, found in got.items():
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        hits += len(set(found) & set(np.lexsort((np.arange(1500), -score))[:20].tolist()))
    assert hits >= 0.9 * 20 * len(got)
    assert nearest_by_product(table.limit(0)).count() == 0


def test_neighbours_are_found_when_one_component_dominates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 64)) * 0.1
    vectors[:, 31] = vectors[:, 31] + rng.uniform(0, 10, 3000)
    short = {5000 + i: [float(i), 1.0] for i in range(1, 22)}  # vectors of another length have neighbours too
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + list(short.items())
    got: dict[int, list] = {}
    for r in nearest_by_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.pop(5020) == [5021, *range(5019, 5000, -1)]
    assert set(got) == set(range(0, 3000, 20))
    for query, found in got.items():
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        assert found == np.lexsort((np.arange(3000), -score))[:20].tolist()
