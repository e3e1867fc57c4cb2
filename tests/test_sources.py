"""CSV dumps: quoting, markers, header binding, missing columns and exact round trips."""

import os

import pytest

from simrec.config import CATALOG_SCHEMA
from simrec.sources.csv import MissingColumnError, read_catalog_csv, write_catalog_csv
from simrec.plans import jobs


def _write(path, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(text)


def test_quoted_cells_and_markers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dump")
    _write(path, 'id,extra,title,overview,genres,keywords,popularity,poster_path\n'
                 '1,x,"A, ""B""","l1\nl2",[],,1.5, /p.jpg \n'
                 '2,x,NA,"",None,nan,NaN,\n')
    rows = read_catalog_csv(spark, path).orderBy("id").collect()
    assert (rows[0].id, rows[0].title, rows[0].overview, rows[0].popularity, rows[0].poster_path) == (
        1, 'A, "B"', "l1\nl2", 1.5, " /p.jpg ")
    assert rows[0].row_ord == 0 and rows[1].row_ord == 1
    assert (rows[1].title, rows[1].overview, rows[1].genres, rows[1].keywords, rows[1].popularity) == (
        None, None, None, None, None)


def test_missing_column_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dump")
    _write(path, "id,title\n1,A\n")
    with pytest.raises(MissingColumnError):
        read_catalog_csv(spark, path)


def test_round_trip_is_exact(spark, scratch_dir):
    # Made-up rows with the characters a CSV hand-off tends to damage.
    rows = [
        (0, 1, " lead and trail ", 'comma, "quote"\nnew line\r\nand\ttab', "[]", None, "en", 0.1, None),
        (1, 2, "Null", "  ", '[{"name": "A"}]', "", None, None, "/x.jpg"),
        (2, 3, "NA ", "x" * 5000, None, None, "xx", 1e-300, ""),
    ]
    df = spark.createDataFrame(rows, CATALOG_SCHEMA)
    path = os.path.join(scratch_dir, "rt")
    write_catalog_csv(df, path, files=2)
    back = read_catalog_csv(spark, path, apply_markers=False).orderBy("row_ord").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy("row_ord").collect()]


def test_stage_roundtrip_job(spark, tiny):
    a = sorted(tuple(r) for r in jobs.stage_roundtrip(spark, tiny).collect())
    b = sorted(tuple(r) for r in jobs.clean_catalog(spark, tiny).collect())
    assert a == b


def test_each_csv_file_binds_by_its_own_header(spark, scratch_dir):
    import pytest

    from simrec.sources.csv import STAGED_COLUMNS, MissingColumnError, read_catalog_csv

    names = ["id", "title", "overview", "genres", "keywords", "popularity", "poster_path"]
    for file, order, movie in (("a", names, 1), ("b", names[::-1], 2)):
        row = {"id": str(movie), "popularity": "1.5"}
        with open(f"{scratch_dir}/{file}.csv", "w") as out:
            out.write(",".join(order) + "\n" + ",".join(row.get(c, f"{c} {movie}") for c in order) + "\n")
    rows = {r.id: r for r in read_catalog_csv(spark, scratch_dir).collect()}
    assert {i: (r.title, r.overview, r.popularity) for i, r in rows.items()} == {
        i: (f"title {i}", f"overview {i}", 1.5) for i in (1, 2)}
    assert rows[1].row_ord < rows[2].row_ord
    with pytest.raises(MissingColumnError):
        read_catalog_csv(spark, scratch_dir, required=STAGED_COLUMNS)
    with open(f"{scratch_dir}/c.csv", "w") as out:
        out.write("id,title\n3,short\n")
    with pytest.raises(MissingColumnError):
        read_catalog_csv(spark, scratch_dir)


def test_many_files_are_bound_by_their_headers_in_few_jobs(spark, scratch_dir):
    """Three column orders over 300 files, in a folder with a space in its name."""
    folder = os.path.join(scratch_dir, "the dump")
    os.makedirs(folder)
    names = ["row_ord", "id", "title", "overview", "genres", "keywords", "original_language", "popularity", "poster_path"]
    orders = [names, names[::-1], [*names[4:], *names[:4]]]
    for i in range(300):
        cells = {n: f"{n} {i}, \"\"quoted\"\"" for n in names} | {"row_ord": i, "id": 1000 + i, "popularity": i / 2}
        order = orders[i % 3]
        with open(os.path.join(folder, f"part-{i:03}.csv"), "w") as out:
            out.write(",".join(order) + "\n" + ",".join(f'"{cells[n]}"' for n in order) + "\n")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("headers", "headers")
    table = read_catalog_csv(spark, folder)
    spark.sparkContext.setJobGroup("other", "other")
    assert len(tracker.getJobIdsForGroup("headers")) < 30
    got = {r.row_ord: r for r in table.collect()}
    assert len(got) == 300
    assert all(r.id == 1000 + i and r.title == f'title {i}, "quoted"' and r.popularity == i / 2
               and r.poster_path == f'poster_path {i}, "quoted"' for i, r in got.items())
