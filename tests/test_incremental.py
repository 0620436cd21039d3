"""Tests for incremental merges and the output tables they write to."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cargotide.plans import incremental, lateness
from cargotide.sources import outputs
from cargotide.sources.outputs import AppendOnlyTable, DeltaTable, VersionedTable
from cargotide.sources.tables import TRUCK_STATUSES, write_table
from tests.comparison import rows, count_stored_rows
from tests.tables import demand, status, supply, task


def test_count_merge_is_idempotent(spark, tables, output_dir):
    tables.add("supply_counts", [supply(1, "A", 2)])
    tables.add("demand_counts", [demand(2, "A", 3)])
    for applied in (True, False):
        result = incremental.run_count_merge(
            spark, *tables.paths("supply_counts", "demand_counts"), output_dir, "a/b c"
        )
        assert result.figures == {"applied": applied, "loads": 1}
        assert rows(result.table) == [("A", 1, 2, 2)]


def test_failed_load_preserves_state_and_can_be_retried(spark, tables, output_dir):
    tables.add("truck_statuses", [status(2_000, "NEW"), status(1_000, "STALE")])
    statuses = TRUCK_STATUSES.load(spark, tables.dir)
    first = statuses.where("seq = 0")
    second = statuses.where("seq = 1")
    incremental.merge_status_load(first, output_dir, "first")
    with pytest.raises(Exception, match="planned crash"):
        failing = second.withColumn(
            "mileage", F.raise_error("planned crash").cast("double")
        )
        incremental.merge_status_load(failing, output_dir, "second")
    columns = "city", "first_seen_ms", "reports"
    assert rows(
        incremental.merge_status_load(first, output_dir, "first").table, *columns
    ) == [("NEW", 2_000, 1)]
    assert rows(
        incremental.merge_status_load(second, output_dir, "second").table, *columns
    ) == [("NEW", 1_000, 2)]


def test_late_tasks_are_deduplicated_across_load_ids(spark, awkward, output_dir):
    corrected = rows(
        incremental.run_demand_correction(
            spark, awkward.path("logistic_tasks"), output_dir
        ).table
    )
    late_tasks = lateness.late_records(spark, awkward.dir).where("side = 'demand'")
    assert late_tasks.count() > 0
    assert (
        rows(incremental.merge_late_tasks(late_tasks, output_dir, "again").table)
        == corrected
    )


def test_demand_correction_applies_only_new_records(spark, tables, output_dir):
    def run_correction() -> tuple[bool, list[tuple]]:
        result = incremental.run_demand_correction(
            spark, tables.path("logistic_tasks"), output_dir
        )
        return result.figures["applied"], rows(
            result.table, "window_start_ms", "published_fleet", "required_fleet"
        )

    tables.add("logistic_tasks", [task(1_000), task(21_000), task(2_000)])
    assert run_correction() == (True, [(0, 1, 2)])
    tables.add(
        "logistic_tasks", [task(22_000), task(3_000), task(41_000), task(11_000)]
    )
    expected = [(0, 1, 3), (10_000, 0, 1), (20_000, 2, 2)]
    assert [run_correction(), run_correction()] == [(True, expected), (False, expected)]


def test_single_row_upsert_into_large_state_writes_one_row(spark, tables, output_dir):
    tables.add(
        "truck_statuses", [status(n, truck_id=str(n % 5_000)) for n in range(5_001)]
    )
    statuses = TRUCK_STATUSES.load(spark, tables.dir)
    incremental.merge_status_load(statuses.where("seq < 5000"), output_dir, "large")
    state = incremental.merge_status_load(
        statuses.where("seq = 5000"), output_dir, "small"
    ).table
    assert count_stored_rows(output_dir) == 5_001 and state.count() == 5_000
    assert rows(state.where("reports > 1"), "truck_id", "first_seen_ms", "ts_ms") == [
        ("0", 0, 5_000)
    ]


def test_delta_table_compaction_removes_only_current_run_batches(
    spark, output_dir, monkeypatch
):
    def open_table() -> DeltaTable:
        return DeltaTable(
            spark,
            output_dir,
            "id bigint, n bigint",
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        )

    monkeypatch.setattr(outputs, "MAX_SEGMENTS", 3)
    open_table().add(0, lambda: spark.range(0, 5_000, 1, 1).withColumn("n", F.lit(1)))
    table = open_table()
    for load_id in ["a-name", *range(1, 8)]:
        assert table.add(
            load_id, lambda: spark.range(0, 1, 1, 1).withColumn("n", F.lit(1))
        )
    for instance in (table, open_table()):
        assert not instance.add("a-name", pytest.fail) and not instance.add(
            7, pytest.fail
        )
        assert rows(instance.read().where("id < 2")) == [(0, 9), (1, 1)]
        assert (
            instance.unmerged().count() == 5_002
            and instance.unmerged(without=7).agg(F.sum("n")).first()[0] == 5_007
        )
    assert "0" in open_table().loads and count_stored_rows(output_dir) < 5_007


def test_append_only_table_ignores_duplicate_load_ids(spark, output_dir):
    table = AppendOnlyTable(spark, output_dir, "id bigint")
    assert rows(table.read()) == []
    for load_id, size in ((0, 2), (1, 1), (0, 5)):
        table.add(spark.range(size), load_id)
    assert rows(table.read()) == [(0,), (0,), (1,)]
    assert rows(spark.read.parquet(output_dir), "load", "id") == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]


def test_versioned_table_prunes_only_old_batches_from_current_run(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(outputs, "KEPT_VERSIONS", 2)
    VersionedTable(spark, output_dir, "id bigint").apply(0, lambda _: spark.range(1))
    for load_ids in (["named", 1, 2, 3, 4], [5]):
        table = VersionedTable(spark, output_dir, "id bigint")
        for load_id in load_ids:
            table.apply(
                load_id, lambda current: current.withColumn("id", F.col("id") + 1)
            )
    reopened = VersionedTable(spark, output_dir, "id bigint")
    assert reopened.loads == ["0", "named", "3", "4", "5"]
    assert (rows(reopened.read()), rows(reopened.read(back=1))) == ([(6,)], [(5,)])


def test_write_table_overwrites_only_on_success_and_keeps_backup(spark, output_dir):
    write_table(spark.range(1), output_dir, "result")
    with pytest.raises(Exception, match="planned crash"):
        write_table(
            spark.range(1).where(F.raise_error("planned crash").isNull()),
            output_dir,
            "result",
        )
    assert rows(spark.read.parquet(f"{output_dir}/result")) == [(0,)]
    assert rows(write_table(spark.range(5, 6), output_dir, "result")) == [(5,)]
    (backup_path,) = Path(output_dir, "_previous").glob("result-*")
    assert rows(spark.read.parquet(str(backup_path))) == [(0,)]
