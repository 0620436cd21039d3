"""Test that a large backlog increases the number of Spark tasks rather than their size."""

import random

import pytest
from pyspark.sql import functions as F

from cargotide import sizing
from cargotide.operators import dispatch
from cargotide.operators.joins import get_shuffle_partitions
from cargotide.streaming import dispatcher, monitors
from tests.comparison import rows
from tests.tables import city, position, status, task
from tests.test_dispatcher import SHORT_TIMEOUT_RULE, CENTRES, FEEDS, simulate_dispatch

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
FEWEST_SPLITS = "spark.sql.files.minPartitionNum"


@pytest.fixture
def conf(spark):
    yield spark.conf
    spark.conf.unset(SPLIT_BYTES)
    spark.conf.unset(FEWEST_SPLITS)


@pytest.fixture
def backlog(conf, tables):
    """Write 24 files. At a 4 MB open cost each they count as 96 MB, which Spark would normally read in one task."""
    conf.set(FEWEST_SPLITS, "1")
    for i in range(23):
        tables.add("truck_statuses", [status(i * 10_000)])
    tables.add("truck_statuses", [status(600_000, truck_id="clock")])
    return tables


@pytest.mark.parametrize(
    ("own", "within"),
    [
        (None, "16777216"),
        ("1GB", "16777216"),
        ("20000000", "16777216"),
        ("512k", "512k"),
    ],
)
def test_split_size_is_capped_and_restored_after_failure(spark, conf, own, within):
    if own:
        conf.set(SPLIT_BYTES, own)
    with pytest.raises(RuntimeError, match="planned"), sizing.limit_split_size(spark):
        assert conf.get(SPLIT_BYTES) == within
        raise RuntimeError("planned")
    assert conf.get(SPLIT_BYTES, None) == own


def test_shuffle_partitions_only_increase_and_coalesced_size_is_capped(spark):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    default_partitions = get_shuffle_partitions(spark)
    for row_count, partitions in (
        (0, default_partitions),
        (100 * sizing.ROWS_PER_PARTITION + 1, 101),
    ):
        with sizing.enough_partitions(spark, row_count):
            assert (
                get_shuffle_partitions(spark),
                spark.conf.get(advisory_size_key),
            ) == (partitions, "16777216")
        assert (
            get_shuffle_partitions(spark),
            spark.conf.get(advisory_size_key, None),
        ) == (default_partitions, None)


def test_session_window_merges_across_small_input_splits(
    spark, backlog, output_dir, run, monkeypatch
):
    original_watermarked = monitors.watermarked

    def observe_first_partition(stream_df, delay_ms):
        flagged_df = stream_df.withColumn("is_first", F.spark_partition_id() == 0)
        return original_watermarked(
            flagged_df.observe(
                "reading", F.count_if("is_first").alias("in_first_task")
            ),
            delay_ms,
        )

    monkeypatch.setattr(monitors, "watermarked", observe_first_partition)
    result = monitors.run_truck_sessions(
        spark, backlog.path("truck_statuses"), output_dir, run
    )
    assert rows(result.table, "truck_id", "start_ms", "last_ms", "reports") == [
        ("truck", 0, 220_000, 23)
    ]
    assert result.figures["truck_sessions"]["in_first_task"] == 4


def test_dispatcher_distributes_backlog_across_splits_and_partitions(
    spark, backlog, output_dir, run, monkeypatch
):
    original_advance = dispatcher._advance
    default_partitions = get_shuffle_partitions(spark)
    recorded_sizes = []

    def record_partition_sizes(state_df, batch_df, *args):
        partition_counts_df = batch_df.groupBy(F.spark_partition_id()).count()
        recorded_sizes.append(
            (
                partition_counts_df.agg(F.max("count")).first()[0],
                get_shuffle_partitions(state_df.sparkSession),
            )
        )
        return original_advance(state_df, batch_df, *args)

    monkeypatch.setattr(dispatcher, "_advance", record_partition_sizes)
    monkeypatch.setattr(sizing, "ROWS_PER_PARTITION", 2)
    backlog.add("cities", [city("A")])
    backlog.add("logistic_tasks", [task(0, "A", "first"), task(600_000, "A", "last")])
    backlog.add("location_messages", [])
    result = dispatcher.run_dispatcher(
        spark, *backlog.paths(*FEEDS, "cities"), output_dir, run
    )
    assert rows(result.table, "task_id", "truck_id") == [
        ("first", "truck"),
        ("last", None),
    ]
    [(max_partition_rows, partitions)] = recorded_sizes
    assert max_partition_rows <= 16 and partitions == 13
    assert get_shuffle_partitions(spark) == default_partitions


def test_chunked_backlog_produces_same_dispatch_decisions(
    spark, tables, output_dir, run, monkeypatch
):
    original_swept, chunk_sizes = dispatch._swept, []

    def record_chunk_size(changes_df, *args):
        chunk_sizes.append(changes_df.where("tick_ms >= 0").count())
        return original_swept(changes_df, *args)

    monkeypatch.setattr(dispatch, "_swept", record_chunk_size)
    monkeypatch.setattr(dispatch, "CHANGES_PER_LEG", 32)
    rng = random.Random(2)
    cities = [*CENTRES, "UNMAPPED"]
    statuses = [
        status(
            n * 3_000, rng.choice(cities), rng.random() < 0.9, rng.choice("abcdefgh")
        )
        for n in range(200)
    ]
    tables.add(
        "cities",
        [*(city(name, *centre) for name, centre in CENTRES.items()), city("UNMAPPED")],
    )
    tables.add("truck_statuses", statuses)
    tables.add(
        "logistic_tasks",
        [task(n // 4 * 15_000, rng.choice(cities), str(n)) for n in range(160)],
    )
    tables.add(
        "location_messages", [position(n * 50_000, "a", "0,179.95") for n in range(13)]
    )
    result = dispatcher.run_dispatcher(
        spark, *tables.paths(*FEEDS, "cities"), output_dir, run, SHORT_TIMEOUT_RULE
    )
    expected = simulate_dispatch(tables, SHORT_TIMEOUT_RULE)
    assert {outcome for _, outcome, *_ in expected} == {"assigned", "lapsed", "waiting"}
    assert (
        rows(result.table, "task_seq", "outcome", "decided_ms", "truck_id") == expected
    )
    assert len(chunk_sizes) > 10 and max(chunk_sizes) < 64
