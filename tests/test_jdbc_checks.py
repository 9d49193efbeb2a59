"""The database-independent parts of the JDBC connector: read slices and the
checks that run before any publish."""

from __future__ import annotations

from ledgerline.sources import jdbc


def test_slice_predicates_are_disjoint_and_cover_nulls():
    preds = jdbc.slice_predicates("id", 4)
    assert len(preds) == 4
    assert preds[0] == "(MOD(CRC32(id), 4) = 0) OR id IS NULL"
    assert preds[3] == "MOD(CRC32(id), 4) = 3"
    for i, p in enumerate(preds):
        assert f"= {i}" in p


def test_publish_checks_find_keys_lengths_and_ranges(spark):
    rows = [
        ("1", "a" * 100, 5),
        ("1", "b", 2**31),
        ("2", "c" * 101, None),
        (None, "d", 1),
    ]
    df = spark.createDataFrame(rows, "id string, city string, dup_count long")
    got = jdbc.publish_checks(df, "id", ["id", "city"], ["dup_count"])
    assert got == {"rows": 4, "conflicting_ids": 1, "over_limit": 1, "out_of_range": 1}
    assert jdbc.publish_checks(df, None, ["city"], [])["conflicting_ids"] == 0
