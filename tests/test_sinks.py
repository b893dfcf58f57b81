"""Tests for sink behavior under reruns, retries and failures."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from footfall import runtime
from footfall.sinks.incremental import CountTable, KeyedTable, NetCountTable
from footfall.sinks.journal import Journal
from footfall.sinks.partitions import (
    append_batch,
    read_feed,
    replace_partitions,
    write_task_rows,
)
from tests.comparison import assert_rows

SCHEMA = "day string, item string, n bigint"
KEYS = ["day", "item"]


@pytest.mark.parametrize("merge_on_write", [True, False])
def test_counts_are_added_once_per_batch(spark, frame, out, merge_on_write):
    table = CountTable(spark, out, SCHEMA, KEYS, col("day"), merge_on_write)
    first_batch = frame(
        [("a/1", "x", 1), ("a/1", "x", 1), ("b", None, 5), ("", "z", 0)], SCHEMA
    )
    second_batch = frame([("a/1", "x", 10), ("a/1", "y", 3), ("b", None, 1)], SCHEMA)
    for batch_id, df in [
        (0, first_batch),
        (1, second_batch),
        (1, second_batch),
        (0, first_batch),
    ]:
        table.add(batch_id, df)
    updated_rows = [("a/1", "x", 12), ("a/1", "y", 3), ("b", None, 6)]
    assert_rows(table.read(), [*updated_rows, ("", "z", 0)])
    assert_rows(table.read_touched(1), updated_rows)
    assert_rows(table.read(before=1, partitions="a/1".__eq__), [("a/1", "x", 2)])


def test_batch_id_gap_raises_and_reader_sees_new_batches(spark, frame, out):
    writer, reader = (CountTable(spark, out, SCHEMA, KEYS) for _ in range(2))
    df = frame([("a", "x", 1)], SCHEMA)
    writer.add(1, df)
    with pytest.raises(ValueError, match="batch 3 cannot follow 1"):
        writer.add(3, df)
    assert_rows(reader.read(), [("a", "x", 1)])
    writer.add(2, df)
    assert_rows(reader.read(), [("a", "x", 2)])


def test_rows_with_zero_net_count_are_dropped(spark, frame, out):
    table = NetCountTable(spark, out, SCHEMA, KEYS)
    table.add(0, frame([("a", "x", 2), ("a", "y", 2)], SCHEMA))
    table.add(1, frame([("a", "x", -2), ("a", "y", -1)], SCHEMA))
    assert_rows(table.read(), [("a", "y", 1)])


@pytest.mark.parametrize("merge_on_write", [True, False])
def test_upsert_replaces_matching_key_groups_and_preserves_others(
    spark, frame, out, merge_on_write
):
    table = KeyedTable(spark, out, SCHEMA, ["day"], col("day"), merge_on_write)
    table.upsert(
        0, frame([("a", "x", 1), ("a", "y", 2), ("b", "x", 3), ("c", "x", 4)], SCHEMA)
    )
    table.upsert(
        1, frame([("a", "z", 9)], SCHEMA), cleared=frame([("a",), ("c",)], "day string")
    )
    assert_rows(table.read(), [("a", "z", 9), ("b", "x", 3)])


def test_upserts_keep_one_file_per_partition_and_preserve_deletes(spark, frame, out):
    table = KeyedTable(spark, out, SCHEMA, KEYS, col("day"))
    expected = {}
    rng = random.Random(0)
    for batch_id in range(1, 16):
        deleted_item, *upserted_items = rng.sample("uvwxyz", 3)
        df = frame([("a", item, batch_id) for item in upserted_items], SCHEMA)
        table.upsert(batch_id, df, cleared=frame([("a", deleted_item)], SCHEMA))
        expected.pop(deleted_item, None)
        expected.update(dict.fromkeys(upserted_items, batch_id))
        assert_rows(table.read(), [("a", *entry) for entry in expected.items()])
        assert len(table.read().inputFiles()) == 1


def test_failed_batch_leaves_table_unchanged(spark, frame, out):
    table = CountTable(spark, out, SCHEMA, KEYS, col("day"), merge_on_write=True)
    table.add(0, frame([("a", "x", 2**62)], SCHEMA))
    # The overflow only occurs during the merge, after the batch's own rows have been written.
    with pytest.raises(PySparkException):
        table.add(1, frame([("a", "x", 2**62), ("b", "x", 1)], SCHEMA))
    assert_rows(table.read(), [("a", "x", 2**62)])
    table.add(1, frame([("a", "x", 1)], SCHEMA))
    assert_rows(table.read(), [("a", "x", 2**62 + 1)])


def test_batch_does_not_rewrite_unaffected_partitions(spark, frame, out):
    table = CountTable(spark, out, SCHEMA, KEYS, col("day"), merge_on_write=True)
    table.add(0, frame([("a", "x", 1), ("b", "x", 1)], SCHEMA))
    files = table.read(partitions="b".__eq__).inputFiles()
    table.add(1, frame([("a", "x", 1)], SCHEMA))
    assert table.read(partitions="b".__eq__).inputFiles() == files


def test_task_overwrites_its_rows_even_with_empty_result(spark, frame, out):
    schema = "task_id bigint, n bigint"
    write_task_rows(frame([(1, 10), (2, 20), (3, 30)], schema), out, [1, 2, 3])
    assert_rows(write_task_rows(frame([(1, 11)], schema), out, [1, 2]), [(1, 11)])
    assert_rows(read_feed(spark, out, schema), [(1, 11), (3, 30)])


def test_string_partition_values_round_trip(frame, out):
    rows = [("007", "x", 1), ("20240301", "x", 2), ("a/b=%", "x", 3), (None, "x", 4)]
    assert_rows(replace_partitions(frame(rows, SCHEMA), out, "day"), rows)


def test_append_batch_is_idempotent(spark, frame, out):
    assert_rows(read_feed(spark, out, SCHEMA), [])
    for batch_id in (0, 1, 1):
        append_batch(frame([("a", "x", batch_id)], SCHEMA), out, batch_id)
    assert_rows(read_feed(spark, out, SCHEMA), [("a", "x", 0), ("a", "x", 1)])


def test_journal_completes_partial_batch_and_filters_by_period(spark, frame, out):
    journal = Journal(spark, out, SCHEMA, col("day"))
    rows = [("a", "x", 1), ("b", "x", 2)]
    for batch_id, batch_rows in [
        (0, rows[:1]),
        (0, rows),
        (1, []),
        (2, [("a", "y", 3)]),
    ]:
        journal.append(batch_id, frame(batch_rows, SCHEMA))
    assert_rows(journal.read(before=2), rows)
    assert_rows(journal.read(periods="a".__eq__), [("a", "x", 1), ("a", "y", 3)])


def test_default_output_is_unique_subfolder_of_shared_folder(spark):
    first_path, second_path = (
        runtime.resolve_output_folder(spark, None, "job") for _ in range(2)
    )
    assert first_path != second_path
    assert os.path.dirname(first_path) == spark.conf.get("spark.checkpoint.dir")


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(runtime, "CHECKPOINT_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        runtime.get_shared_folder(spark)
