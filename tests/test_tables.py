from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.errors import PySparkException

from tests.support import physical_plan, rows, settings
from threadtone.sources.files import HadoopFileSystem
from threadtone.sources.tables import MAX_CHANGES, TableLayout, Table
from threadtone.sources.versions import ConcurrentWriteError, AppendOnlyTable, Report

LAYOUT = TableLayout("k int, v string", key=("k",))


def values(spark, rows_sql: str):
    return spark.sql(f"VALUES {rows_sql} AS listed(k, v)")


def create_failing_df(spark):
    return spark.range(9).selectExpr(
        "int(id) AS k", "IF(id = 8, raise_error('stop'), 'x') AS v"
    )


def test_merge_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), LAYOUT, initial=values(spark, "(1, 'a'), (2, 'a')")
    )
    table.merge(values(spark, "(2, 'b'), (2, 'c'), (3, 'b')"), "first")
    table.merge(values(spark, "(3, 'd'), (3, 'e')"), "second")

    reopened = Table(spark, str(tmp_path), LAYOUT)
    assert rows(reopened.read()) == [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (3, "e")]
    assert rows(reopened.read(reopened.before("first"))) == [(1, "a"), (2, "a")]
    assert rows(reopened.written("second")) == [(3, "d"), (3, "e")]


def test_lookup_filters_all_versions_before_shuffle(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), LAYOUT, values(spark, "(1, 'a'), (2, 'a'), (3, 'a')")
    )
    table.merge(values(spark, "(2, 'b'), (4, 'b')"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.lookup(values(spark, "(1, ''), (2, ''), (9, '')"))
        plan = physical_plan(matched_df)
    assert rows(matched_df) == [(1, "a"), (2, "b")]
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_repeated_merges_are_compacted_without_affecting_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path), LAYOUT)
    table.merge(values(spark, "(0, 'start')"))
    snapshot_df = table.read()
    for n in range(9):
        table.merge(values(spark, f"({n % 3}, '{n}')"))
    assert rows(table.read()) == [(0, "6"), (1, "7"), (2, "8")]
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == 2
    assert rows(snapshot_df) == [(0, "start")]


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    Table(spark, str(tmp_path), LAYOUT).replace(values(spark, "(1, 'a')"))
    with pytest.raises(PySparkException):
        Table(spark, str(tmp_path), LAYOUT).merge(create_failing_df(spark), "batch")

    table = Table(spark, str(tmp_path), LAYOUT)
    assert rows(table.read()) == [(1, "a")]
    table.merge(values(spark, "(1, 'b')"), "batch")
    assert rows(table.read()) == [(1, "b")]


def test_append_is_idempotent_per_tag(spark, tmp_path):
    for rows_sql, tag in (
        ("(1, 'a')", "batch-1"),
        ("(1, 'b')", "batch-1"),
        ("(1, 'c')", "batch-10"),
    ):
        AppendOnlyTable(spark, str(tmp_path), LAYOUT.schema).append(
            values(spark, rows_sql), tag
        )
    assert rows(AppendOnlyTable(spark, str(tmp_path), LAYOUT.schema).read()) == [
        (1, "a"),
        (1, "c"),
    ]


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    stale_writer, other_writer = (Table(spark, str(tmp_path), LAYOUT) for _ in range(2))
    stale_writer.read()
    other_writer.replace(values(spark, "(1, 'quick')"))
    with pytest.raises(ConcurrentWriteError, match="Another job"):
        stale_writer.replace(values(spark, "(1, 'slow')"))
    assert rows(Table(spark, str(tmp_path), LAYOUT).read()) == [(1, "quick")]


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path, monkeypatch):
    barrier = Barrier(2, timeout=60)
    original_claim = HadoopFileSystem.claim

    def claim_after_barrier(*args):
        barrier.wait()
        return original_claim(*args)

    def write(name: str) -> str:
        Table(spark, str(tmp_path), LAYOUT).merge(values(spark, f"(1, '{name}')"), name)
        return name

    Table(spark, str(tmp_path), LAYOUT).replace(values(spark, "(1, 'start')"))
    monkeypatch.setattr(HadoopFileSystem, "claim", claim_after_barrier)
    with ThreadPoolExecutor(2) as pool:
        futures = [pool.submit(write, name) for name in "ab"]
    succeeded, failed = sorted(
        futures, key=lambda future: future.exception() is not None
    )
    table = Table(spark, str(tmp_path), LAYOUT)
    assert isinstance(failed.exception(), ConcurrentWriteError) and rows(
        table.read()
    ) == [(1, succeeded.result())]
    assert [name for name in "ab" if table.has(name)] == [succeeded.result()]


@pytest.fixture
def large(spark, tmp_path) -> Table:
    layout = TableLayout("k string, v string", key=("k",), bucketed=True)
    table = Table(spark, f"{tmp_path}/it's here", layout)
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS k", "md5(string(id)) AS v")
    )
    return table


def test_small_lookup_uses_bucket_pruning(spark, large):
    large.merge(values(spark, "('7', 'new')"))
    matched_df = large.lookup(values(spark, "('7', '')"))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(matched_df)
    assert rows(matched_df) == [("7", "new")]
    assert (
        "SelectedBucketsCount: 1 out of 8" in plan and plan.count("EqualTo(k,7)") == 2
    )


def test_read_does_not_shuffle_base_snapshot(spark, large, as_if_large):
    large.merge(values(spark, "('7', 'new'), ('x', 'new')"))
    plan = physical_plan(large.read())
    assert plan.count("Exchange") == 1 and plan.index("Bucketed: true") < plan.index(
        "Exchange"
    )
    assert large.read().count() == 20_001 and spark.catalog.listTables() == []


def test_small_deltas_are_compacted_without_rewriting_table(spark, large):
    (snapshot_dir,) = {file.rsplit("/", 1)[0] for file in large.read().inputFiles()}
    for n in range(20):
        large.merge(values(spark, f"('{n % 7}', 'write {n}')"))
        input_dirs = {file.rsplit("/", 1)[0] for file in large.read().inputFiles()}
        assert snapshot_dir in input_dirs and len(input_dirs) <= MAX_CHANGES
    latest_rows = sorted((f"{n % 7}", f"write {n}") for n in range(13, 20))
    assert rows(large.read().filter("v LIKE 'write%'")) == latest_rows
    assert rows(large.keys_changed(since=large.number - 2)) == [("4",), ("5",)]


def test_report_publish_is_atomic_across_tables(spark, tmp_path):
    old_df = values(spark, "(1, 'old')")
    new_df = values(spark, "(1, 'new')")
    Report(spark, str(tmp_path)).publish(one=old_df, two=old_df)
    with pytest.raises(PySparkException):
        Report(spark, str(tmp_path)).publish(one=new_df, two=create_failing_df(spark))
    assert rows(Report(spark, str(tmp_path)).read("one")) == [(1, "old")]
