"""Test KeyedTable upserts against an in-memory reference and check their I/O as the table grows."""

import random

import pytest

from foresift.sources.keyed_table import KeyedTable
from tests.event_log import recorded
from tests.support import assert_rows_equal

SCHEMA = "key string, value int"


def test_upserts_recover_from_failure_and_compact_into_one_folder(
    spark, table, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_folders=2)
    assert_rows_equal(keyed_table.read(), [])
    keyed_table.upsert(table([("a", 1), ("b", 1)], SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        keyed_table.upsert(
            spark.range(2).selectExpr(
                "string(id) AS key", "if(id = 1, raise_error('stopped'), 9) AS value"
            )
        )
    assert_rows_equal(keyed_table.read(), [("a", 1), ("b", 1)])
    for batch in ([("b", None), (None, 2)], [("c", 3)], [], [(None, 4)], [(None, 4)]):
        keyed_table.upsert(table(batch, SCHEMA))
    assert_rows_equal(keyed_table.read(), [("a", 1), ("b", None), ("c", 3), (None, 4)])
    assert (
        len(keyed_table.read().inputFiles()) == 1
        and len(keyed_table.superseded_folders()) == 4
    )


def test_uncommitted_rows_are_not_visible(spark, table, tmp_path, monkeypatch):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.upsert(table([("a", 1)], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("foresift.sources.keyed_table.write_file", None)
        keyed_table.upsert(table([("a", 2), ("b", 2)], SCHEMA))
    assert_rows_equal(keyed_table.read(), [("a", 1)])
    keyed_table.upsert(table([("a", 3)], SCHEMA))
    assert_rows_equal(keyed_table.read(), [("a", 3)])


def test_growing_table_splits_buckets_and_keeps_latest_records(spark, table, tmp_path):
    rng, expected = random.Random(0), {}
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        "key long, at int, batch int",
        ["key"],
        ["at"],
        2,
        bucket_rows=20,
    )
    for batch_id, batch_size in enumerate([30, 3, 3, 150, 5, 5]):
        batch = [
            (key, rng.randrange(3), batch_id)
            for key in rng.sample(range(200), batch_size)
        ]
        keyed_table.upsert(table(batch, "key int, at int, batch int"))
        expected |= {row[0]: max(row, expected.get(row[0], row)) for row in batch}
    assert_rows_equal(keyed_table.read(), expected.values())
    lookup_keys = [*list(expected)[:2], -1]
    matched_df = keyed_table.lookup(table(zip(lookup_keys), "key int"))
    assert_rows_equal(matched_df, [expected[key] for key in lookup_keys[:2]])
    assert len(matched_df.inputFiles()) <= 6 < len(keyed_table.read().inputFiles())


def test_small_batch_io_does_not_grow_with_table_size(spark, tmp_path):
    def generate_records(ids_df, seed):
        return ids_df.selectExpr(
            "id AS key", f"sha2(string(id + {seed}), 256) AS value"
        )

    def measure_io(size):
        keyed_table = KeyedTable(
            spark,
            f"{tmp_path}/{size}",
            "key long, value string",
            ["key"],
            [],
            1,
            bucket_rows=2000,
        )
        keyed_table.upsert(generate_records(spark.range(size), 0))
        batch_df = generate_records(spark.range(0, size, size - 1, 1), 1)
        with recorded(spark) as recording:
            keyed_table.upsert(batch_df)
            assert_rows_equal(keyed_table.lookup(batch_df), batch_df.collect())
        assert keyed_table.read().count() == size
        return recording.bytes_read, recording.bytes_written

    for small_table_bytes, large_table_bytes in zip(
        measure_io(12_000), measure_io(192_000)
    ):
        assert 0 < large_table_bytes < 1.2 * small_table_bytes
