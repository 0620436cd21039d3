"""Tests for the physical plan properties that determine how the jobs scale."""

import io
import re
import time
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cargotide.operators.feeds import SUPPLY, load_events
from cargotide.operators.ordered import OrderedGroups, running_count
from cargotide.operators.positions import parse_valid_positions
from cargotide.operators.windows import aggregate_events, classify_events
from cargotide.plans import lateness, matching, service, tracks
from cargotide.rules import WindowRule
from cargotide.sources.folders import Folder
from cargotide.sources.schemas import decode_versioned_frames, load_registry_layouts
from cargotide.sources.tables import (
    LOCATION_MESSAGES,
    SCHEMA_REGISTRY,
    STATUS_LOG,
    TOPIC_LOG,
    TRUCK_STATUSES,
)
from cargotide.sources.topics import STATUS_TOPIC, to_topic_records
from cargotide.sources.workspace import materialize, scratch_dir, scratch_scope
from cargotide.streaming.offsets import SeenOffsets

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def explain_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def list_operators_bottom_up(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def test_events_are_classified_and_aggregated_before_shuffle(spark, data_dir):
    aggregated = aggregate_events(
        classify_events(load_events(spark, data_dir, [SUPPLY]), WindowRule())
    )
    operators = list_operators_bottom_up(aggregated)
    # Skip the window-close branch, which starts at the second scan and has one row per window, not per event.
    del operators[operators.index("Scan", 1) : operators.index("BroadcastExchange")]
    map_side_operators = operators[: operators.index("Exchange")]
    assert map_side_operators[-1] == "HashAggregate"
    assert (
        "BroadcastHashJoin" in map_side_operators and "Sort" not in map_side_operators
    )
    assert not re.search("truck_id|mileage", explain_plan(aggregated))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = explain_plan(service.service_rollup(spark, data_dir))
    assert "EqualTo(available,true)" in plan and "IsNotNull(location.city)" in plan
    assert (
        "ReadSchema: struct<ts:timestamp,available:boolean,location:struct<city:string>>"
        in plan
    )
    assert "GreaterThanOrEqual(ts," in explain_plan(
        lateness.open_windows(spark, data_dir)
    )


def test_counts_are_joined_on_city_and_time_bin(spark, data_dir):
    assert re.search(
        r"Left keys \[2\]: \[city#\d+, bin#",
        explain_plan(matching.matched_pairs(spark, data_dir)),
    )


def test_nearest_trucks_avoids_nested_loop_join_and_limits_before_shuffle(
    spark, data_dir
):
    operators = list_operators_bottom_up(
        tracks.nearest_available_trucks(spark, data_dir)
    )
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_validity_filter_does_not_reparse_json(spark, data_dir):
    assert (
        explain_plan(
            parse_valid_positions(LOCATION_MESSAGES.load(spark, data_dir))
        ).count("from_json")
        == 1
    )


def test_frame_codecs_run_in_jvm_within_jit_limit(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    statuses = TRUCK_STATUSES.load(session, data_dir).withColumn(
        "ts_ms", F.unix_millis("ts")
    )
    encoded = to_topic_records(
        statuses, STATUS_TOPIC.name, STATUS_TOPIC.encoded(), stamped=True
    )
    layouts = load_registry_layouts(SCHEMA_REGISTRY.load(session, data_dir))
    versioned = decode_versioned_frames(
        STATUS_LOG.load(session, data_dir), STATUS_TOPIC.record, layouts
    )
    for df in (
        encoded,
        versioned,
        STATUS_TOPIC.decode(TOPIC_LOG.load(session, data_dir)),
    ):
        assert "Python" not in explain_plan(df)
        assert (
            max(
                map(
                    int,
                    re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")),
                )
            )
            < JIT_LIMIT_BYTES
        )


def test_scan_is_planned_quickly_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4000")
    df = materialize(session.range(100_000).withColumn("key", F.lit(0)))
    numbered = OrderedGroups.of(df, ["key"], ["id"]).scan(nth=running_count()).rows
    start_time = time.monotonic()
    explain_plan(numbered)
    assert time.monotonic() - start_time < 10
    assert numbered.where("nth <> id + 1").count() == 0


def test_offsets_are_deduplicated_map_side_in_jvm(spark, output_dir):
    offset = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("log_offset")
    records = spark.range(0, 30_000, 1, 2).select(
        F.lit(0).alias("log_partition"), offset
    )
    deduplicated = SeenOffsets(spark, output_dir).unseen(records, 0)
    operators = list_operators_bottom_up(deduplicated)
    assert operators[
        operators.index("Exchange") - 1
    ] == "HashAggregate" and "Arrow" not in explain_plan(deduplicated)
    assert deduplicated.count() == 20_001


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert unscoped_df.count() == 3
    assert scoped_files and not any(
        Folder(spark, path).exists() for path in scoped_files
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "anything")
