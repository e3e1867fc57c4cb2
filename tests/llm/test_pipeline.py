"""The whole pipeline, from a folder of documents to packed sequences."""

import os
import random
from collections import defaultdict

import corpus_pipeline
from simrec.llm.secrets import MASK


def test_documents_become_packed_sequences(spark, tiny, scratch_dir, monkeypatch):
    """Of near copies the first keeps its text, secrets are masked and what is kept is packed without gaps.

    The password is made up for the test."""
    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    top = docs.agg({"doc_id": "max"}).first()[0]
    good = docs.where("lang = 'en' AND length(text) BETWEEN 1500 AND 4000").orderBy("doc_id").limit(30).collect()
    words = " ".join(r.text for r in good).split()
    rng = random.Random(1)
    own = " ".join(rng.sample(words, 200)) + "\nThe login here has password=abcdefghijklm9 for all of us"
    added = [(top + 1, own), (top + 2, own.replace(" for all", " for nearly all"))]
    more = spark.createDataFrame([(i, t, "en", "made", len(t)) for i, t in added], "doc_id long, text string, lang string, source string, n_chars long")
    docs.unionByName(more.select(*[more[c].cast(docs.schema[c].dataType) for c in docs.columns])).write.parquet(
        os.path.join(scratch_dir, "documents.parquet"))
    texts = {}
    stages = []
    for name, stage in corpus_pipeline.STAGES:
        def kept(spark, table, folder, name=name, stage=stage):
            texts[name] = {r.doc_id: r.text for r in table.select("doc_id", "text").collect()}
            return stage(spark, table, folder)
        stages.append((name, kept))
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert [len(texts[name]) for name, _ in stages] == sorted((len(t) for t in texts.values()), reverse=True)
    packed = texts["packing"]
    assert {r.doc_id for r in pieces} == packed.keys()
    # Both lines of the later copy match lines of the first, so it has no text left.
    assert [i for i in (top + 1, top + 2) if packed.get(i)] == [top + 1]
    assert not any("abcdefghijklm9" in (t or "") for t in packed.values())
    assert any(MASK in (t or "") for t in packed.values())
    ends = defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096
