"""The command line lists every job with its one-line description."""

from simrec.__main__ import _jobs, main


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("clean_catalog", "all_neighbours", "stream_recommend", "near_miss_titles"):
        assert name in out
    assert len(out.strip().splitlines()) == len(_jobs())
