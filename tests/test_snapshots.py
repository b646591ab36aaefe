"""Wide snapshots: replaced as a whole, and read back by header layout. All cells are made up."""

from collections import Counter

import pytest

from freightlens.sources import snapshots

CELLS = "carrier string, lane_key string, column string, value string"


def lane(carrier, key, **charges):
    named = {"key": key, "status": "success", "message": 'said "no",\nthen yes', **charges}
    return [(carrier, key, column, value) for column, value in named.items()]


def read_cells(spark, folder):
    return Counter((r["key"], r["column"], r["value"]) for r in snapshots.scan_quote_csv(spark, folder).collect())


def test_files_of_one_header_share_a_scan(spark, scratch_dir):
    folder = f"{scratch_dir}/with space"
    for n in range(4):
        cells = spark.createDataFrame(lane("cma", f"A-{n}", **{"a.b | c": f"0{n}.50"}) + lane("cma", f"B-{n}", **{"a.b | c": " x "}), CELLS)
        snapshots.write_snapshot(cells.coalesce(1), f"{folder}/{n}", byte_order_mark=n % 2 == 1)
    other = lane("hapag", "C", **{'two\nlines "quoted"': "7"})
    snapshots.write_snapshot(spark.createDataFrame(other, CELLS), f"{folder}/other")
    layouts = snapshots.header_layouts(spark, folder)
    assert len(layouts) == 2
    expected = {(f"A-{n}", "a.b | c", f"0{n}.50") for n in range(4)} | {(f"B-{n}", "a.b | c", " x ") for n in range(4)}
    found = snapshots.scan_quote_csv(spark, folder)
    assert {(r["key"], r["column"], r["value"]) for r in found.collect()} == expected | {("C", 'two\nlines "quoted"', "7")}
    assert {(r["key"][0], r["pos"]) for r in found.collect()} == {("A", 1), ("B", 2), ("C", 1)}
    assert {r["message"] for r in found.collect()} == {'said "no",\nthen yes'}


def test_no_snapshot_files(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        snapshots.scan_quote_csv(spark, scratch_dir)


def test_more_cells_take_more_files(spark, scratch_dir, monkeypatch):
    """Wide rows are laid out in bounded parts and keep their places. All cells are made up for the test."""
    monkeypatch.setattr(snapshots, "CELLS_PER_TASK", 20)
    cells = [("cma", f"lane {n:02}", column, f"{column}\n{n}") for n in range(60) for column in ("key", "BAF")]
    folder = f"{scratch_dir}/bounded"
    snapshots.write_snapshot(spark.createDataFrame(cells, CELLS), folder)
    places = {}
    for row in snapshots.scan_quote_csv(spark, folder).collect():
        assert row.key.removeprefix("key") == row.value.removeprefix("BAF")
        places.setdefault(row.file, []).append((row.pos, int(row.value.split("\n")[1])))
    assert len(places) > 3
    assert sorted(n for found in places.values() for _, n in found) == [*range(60)]
    for found in places.values():
        first = min(n for _, n in found)
        assert sorted(found) == [(n + 1, first + n) for n in range(len(found))]
