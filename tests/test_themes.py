"""Shelves of similar movies, against the same sums in plain NumPy."""

import glob
import os

import numpy as np

from simrec.operators.shelves import shelve
from simrec.plans.themes import theme_shelves
from simrec.session import job_dir


def _kmeans(x, k, rng):
    """Mean fit of spherical k-means begun from random items."""
    centres, last = x[rng.choice(len(x), k, replace=False)], None
    while True:
        own = (x @ centres.T).argmax(axis=1)
        if last is not None and (own == last).all():
            return (x * centres[own]).sum(axis=1).mean()
        last = own
        for s in np.unique(own):
            total = x[own == s].sum(axis=0)
            centres[s] = total / np.linalg.norm(total)


def test_movies_stand_on_the_shelf_that_fits_best(spark, tiny):
    got = {r.id: r for r in theme_shelves(spark, tiny).collect()}
    run = max(glob.glob(os.path.join(job_dir(spark, "theme_shelves", tiny), "run-*")))
    rows = spark.read.parquet(os.path.join(run, "vectors")).collect()
    assert got.keys() == {r.id for r in rows}
    x = np.zeros((len(rows), 1 + max(max(r.terms) for r in rows)))
    for i, r in enumerate(rows):
        x[i, r.terms] = r.weights
    shelf = np.array([got[r.id].shelf for r in rows])
    assert set(shelf) == set(range(50))
    centres = np.array([x[shelf == s].sum(axis=0) for s in range(50)])
    fits = x @ (centres / np.linalg.norm(centres, axis=1)[:, None]).T
    own = fits[np.arange(len(rows)), shelf]
    assert np.allclose(own, [got[r.id].fit for r in rows])
    assert (fits.max(axis=1) - own > 1e-6).mean() <= 0.001
    rng = np.random.default_rng(2)
    assert own.mean() >= 0.85 * np.median([_kmeans(x, 50, rng) for _ in range(5)])
    labels = spark.read.parquet(os.path.join(run, "shelves")).collect()
    assert {r.shelf: r.n_items for r in labels} == dict(enumerate(np.bincount(shelf)))
    assert all(r.label for r in labels)


def test_few_distinct_vectors_get_a_shelf_each(spark):
    rows = [(1, [0], [1.0]), (2, [1, 2], [0.6, 0.8]), (3, [0], [1.0]), (4, [2], [1.0])]
    schema = "id long, terms array<int>, weights array<double>"
    placed = shelve(spark.createDataFrame(rows, schema), 3, 50)[0].collect()
    shelf = {r.id: r.shelf for r in placed}
    assert shelf[1] == shelf[3] and sorted({shelf[1], shelf[2], shelf[4]}) == [0, 1, 2]
    assert all(abs(r.fit - 1) < 1e-9 for r in placed)
    assert shelve(spark.createDataFrame([], schema), 3, 50)[0].count() == 0
