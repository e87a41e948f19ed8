"""Tests for result sinks, incremental tables and the shared checkpoint directory."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tallygrove.jobs.word_store import merge_load, split_loads_by_month, open_word_store
from tallygrove.operators.frequencies import sum_counts
from tallygrove.session import (
    new_scratch_path,
    get_checkpoint_dir,
    create_small_dataframe,
)
from tallygrove.sources import incremental
from tallygrove.sources.incremental import IncrementalTable
from tallygrove.sources.sinks import write_report, write_table
from tallygrove.sources.storage import publish_file
from tests.support import assert_rows_equal

COUNTS_SCHEMA = "word string, count bigint"


def open_counts_table(spark, path):
    return IncrementalTable(
        spark, str(path), COUNTS_SCHEMA, lambda df: sum_counts(df, "word")
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_write_report_overwrites_and_round_trips(spark, tmp_path, file_format):
    rows = [(' a, "b"\n\t', 0.1 + 0.2), ("c\\", None), (None, 1e-300), ("", 1.0)]
    for content in ([("stale", 0.0)], rows):
        report_df = create_small_dataframe(spark, content, "model string, value double")
        saved_df = write_report(report_df, str(tmp_path / "report"), file_format)
    assert_rows_equal(saved_df, rows)


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert notes_path.read_text() == "keep me"


def test_apply_is_idempotent_across_compaction_and_reopening(spark, tmp_path):
    assert_rows_equal(open_counts_table(spark, tmp_path).read(), [])
    names = [f"day {i}/a-b:c" for i in range(9)]
    for name in names + names[:2]:
        batch_df = create_small_dataframe(
            spark, [("every", 1), (name, 2)], COUNTS_SCHEMA
        )
        table = open_counts_table(spark, tmp_path)
        is_new = name not in table.applied_batches()
        assert table.apply(name, batch_df) == is_new

    table = open_counts_table(spark, tmp_path)
    assert table.applied_batches() == names
    assert_rows_equal(table.read(), [("every", 9), *[(name, 2) for name in names]])
    unused_dirs = {Path(folder).name for folder in table.unused_folders()}
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert (len(unused_dirs), len(active_dirs), unused_dirs & active_dirs) == (
        7,
        2,
        set(),
    )


def test_interrupt_before_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    batch_df = create_small_dataframe(spark, [("word", 1)], COUNTS_SCHEMA)
    open_counts_table(spark, tmp_path).apply("first", batch_df)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(incremental, "publish_file", raise_interrupt)
        open_counts_table(spark, tmp_path).apply("second", batch_df, compact=True)
    table = open_counts_table(spark, tmp_path)
    assert_rows_equal(table.read(), [("word", 1)])
    assert table.apply("second", batch_df, compact=True)
    assert_rows_equal(table.read(), [("word", 2)])


def test_stale_writer_is_rejected(spark, tmp_path):
    first_writer = open_counts_table(spark, tmp_path)
    stale_writer = open_counts_table(spark, tmp_path)
    first_writer.apply("a", create_small_dataframe(spark, [("a", 1)], COUNTS_SCHEMA))
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.apply(
            "b", create_small_dataframe(spark, [("b", 1)], COUNTS_SCHEMA)
        )
    assert_rows_equal(open_counts_table(spark, tmp_path).read(), [("a", 1)])


def test_exactly_one_concurrent_writer_commits(spark, tmp_path, monkeypatch):
    names, barrier = list("abcd"), Barrier(4)

    def publish_after_barrier(*args):
        barrier.wait(timeout=120)
        return publish_file(*args)

    def write_batch(name):
        return open_counts_table(spark, tmp_path).apply(
            name, create_small_dataframe(spark, [(name, 1)], COUNTS_SCHEMA)
        )

    monkeypatch.setattr(incremental, "publish_file", publish_after_barrier)
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {name: pool.submit(write_batch, name) for name in names}
    (winner,) = [name for name, future in futures.items() if not future.exception()]
    assert all(
        "another writer" in str(futures[n].exception()) for n in names if n != winner
    )
    assert_rows_equal(open_counts_table(spark, tmp_path).read(), [(winner, 1)])
    assert len(list((tmp_path / "commits").iterdir())) == 1


def test_existing_table_opens_and_updates_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    batch_df = create_small_dataframe(spark, [("word", 1)], COUNTS_SCHEMA)
    open_counts_table(spark, tmp_path).apply("first", batch_df)
    monkeypatch.delattr(incremental, "list_names")
    for name in ("second", "third", "first"):
        open_counts_table(spark, tmp_path).apply(name, batch_df)
    assert_rows_equal(open_counts_table(spark, tmp_path).read(), [("word", 3)])


def test_unreadable_commit_log_is_not_treated_as_empty_table(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "0000000002.json").touch()
    with pytest.raises(RuntimeError, match="lost or unreadable"):
        open_counts_table(spark, tmp_path)


def test_word_store_merge_is_order_independent_and_idempotent(spark, tmp_path):
    rows = [
        (datetime(2024, 12, 31, 23, 59, 59, 999_999), "old and"),
        (datetime(2025, 1, 1), "and and"),
        (datetime(2025, 12, 2), "and new"),
        (datetime(2025, 12, 3), None),
    ]
    loads = split_loads_by_month(
        create_small_dataframe(spark, rows, "received_at timestamp_ntz, value string")
    )
    assert list(loads) == ["2024-12", "2025-01", "2025-12"]
    store = open_word_store(spark, str(tmp_path))
    assert all(merge_load(store, name, loads[name]) for name in reversed(loads))
    unreadable_df = loads["2025-01"].withColumn(
        "value", raise_error("read again").cast("string")
    )
    assert not merge_load(store, "2025-01", unreadable_df)
    first = date(2024, 12, 31)
    last = date(2025, 12, 2)
    expected = [
        ("old", 1, first, first),
        ("and", 4, first, last),
        ("new", 1, last, last),
    ]
    assert_rows_equal(store.read(), expected)


def test_scratch_path_is_under_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "/shared/space/own"
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared/space/"}, sparkContext=context
    )
    assert new_scratch_path(session, "job").startswith("/shared/space/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
