"""Test streaming jobs across restarts, replayed micro-batches and failures."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from math import floor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cargotide.operators.feeds import DEMAND, SUPPLY
from cargotide.plans.ingest import run_topic_ingest
from cargotide.plans.publish import run_counts_export
from cargotide.sources.quarantine import accepted
from cargotide.sources.tables import LOGISTIC_TASKS, TRUCK_STATUSES
from cargotide.sources.topics import SUPPLY_TOPIC, TASK_TOPIC
from cargotide.streaming import (
    alerts,
    chain,
    counting,
    feeds,
    fleet,
    matching,
    monitors,
    runner,
)
from cargotide.streaming.health import stream_health
from cargotide.streaming.runner import STATE_SETTINGS, Stage, run_stages
from tests.comparison import assert_matches_sql_definition, rows, count_stored_rows
from tests.tables import Tables, frame, record, status, supply, task

STATUSES = "truck_statuses"
TASKS = "logistic_tasks"
POSITIONS = "location_messages"

# Jobs whose results are independent of micro-batch boundaries. Values are (input feeds, job, reference query).
EXACT_JOBS = {
    "chain": ([STATUSES, TASKS], chain.run_chain, chain.dispatch_end_to_end_stream),
    "matching": (
        ["supply_counts", "demand_counts"],
        matching.run_matching,
        matching.possible_tasks_stream,
    ),
    "changes": (
        [STATUSES],
        fleet.run_availability_changes,
        fleet.availability_changes_stream,
    ),
    "board": ([STATUSES, POSITIONS], fleet.run_fleet_board, fleet.fleet_board_stream),
}
# Jobs whose results are independent of micro-batch boundaries as long as no message is late.
# Values are (input feeds, static tables, job, reference query).
WATERMARKED_JOBS = {
    "alerts": (
        ["supply_counts", "demand_counts"],
        [],
        alerts.run_unserved_alerts,
        alerts.unserved_demand_stream,
    ),
    "balance": (
        [STATUSES, TASKS],
        [],
        monitors.run_city_balance,
        monitors.city_balance_stream,
    ),
    "countries": (
        [TASKS],
        ["cities"],
        monitors.run_country_demand,
        monitors.sliding_country_demand_stream,
    ),
    "sessions": (
        [STATUSES],
        [],
        monitors.run_truck_sessions,
        monitors.truck_sessions_stream,
    ),
    "heatmap": (
        [POSITIONS],
        [],
        monitors.run_position_heatmap,
        monitors.position_heatmap_stream,
    ),
    "enrichment": (
        [TASKS],
        ["cities"],
        feeds.run_task_enrichment,
        feeds.city_enrichment_stream,
    ),
}


@pytest.mark.parametrize("name", WATERMARKED_JOBS)
def test_watermarked_jobs_restore_state_after_restart(
    spark, awkward, tables, tmp_path, output_dir, run, name
):
    feed_names, static_tables, job, query = WATERMARKED_JOBS[name]
    on_time_tables = Tables(tmp_path / "punctual")
    for table in feed_names:
        sorted_rows = sorted(awkward.rows[table], key=lambda row: row["ts"] or 0)
        on_time_tables.add(
            table, [{**row, "seq": seq} for seq, row in enumerate(sorted_rows)]
        )
    tables.add("cities", awkward.rows["cities"])
    for _ in tables.deliveries(on_time_tables, feed_names, 3):
        result = job(spark, *tables.paths(*feed_names, *static_tables), output_dir, run)
    assert assert_matches_sql_definition(result.table, query, tables.dir) > 0


def test_sessions_split_after_more_than_a_minute_and_end_after_exactly_one(
    spark, tables
):
    tables.add(STATUSES, [status(ts) for ts in (0, 60_000, 120_001)])
    tables.add(STATUSES, [status(120_002, truck_id="b"), status(180_001, truck_id="c")])
    sessions_df = monitors.truck_sessions_stream(spark, tables.dir)
    assert rows(sessions_df, "truck_id", "start_ms", "last_ms") == [
        ("truck", 0, 60_000),
        ("truck", 120_001, 120_001),
    ]


def test_relay_forwards_each_status_exactly_once(
    spark, awkward, tables, output_dir, run
):
    for _ in tables.deliveries(awkward, [STATUSES], 2):
        relayed_df = feeds.run_status_relay(
            spark, tables.path(STATUSES), output_dir, run
        ).table
    assert_matches_sql_definition(
        feeds.parse_relayed_statuses(relayed_df),
        feeds.available_statuses_relay_stream,
        awkward.dir,
    )


def test_deduplicates_tasks_across_restarts(spark, awkward, tables, output_dir, run):
    for _ in tables.deliveries(awkward, [TASKS], 2):
        feeds.run_task_dedup(spark, tables.path(TASKS), output_dir, run)
    tables.add(
        TASKS, [{**row, "seq": row["seq"] + 10**13} for row in awkward.rows[TASKS]]
    )
    result = feeds.run_task_dedup(spark, tables.path(TASKS), output_dir, run)
    output_df = result.table
    metrics = result.figures["requests"]
    assert (
        metrics["consumed"] == len(awkward.rows[TASKS])
        and metrics["emitted"] == metrics["rejected"] > 0
    )

    valid_rows = [row for row in tables.rows[TASKS] if None not in row.values()]
    dedup_key_by_seq = {
        row["seq"]: (row["task_id"], floor(row["ts"]), row["city"])
        for row in valid_rows
    }
    requests = rows(
        accepted(output_df).select(
            "task_id", F.unix_millis("ts").alias("ts_ms"), "city", "seq"
        )
    )
    assert [request[:3] for request in requests] == sorted(
        set(dedup_key_by_seq.values())
    )
    assert all(dedup_key_by_seq[request[3]] == request[:3] for request in requests)
    assert output_df.where("outcome = 'quarantined'").count() == len(
        tables.rows[TASKS]
    ) - len(valid_rows)


def test_live_ingest_deduplicates_records_and_quarantines_corrupt_payloads(
    spark, tables, output_dir, run
):
    valid = frame(100002, "t", "A")
    truncated = frame(100002, "t", "A")[:-1]
    records = [
        {
            "topic": "logistic_tasks",
            "log_partition": 0,
            "log_offset": offset,
            "ts": ts,
            "msg_value": value,
        }
        for offset, ts, value in [
            (1, None, valid),
            (2, 0, truncated),
            (3, 10**12, valid),
        ]
    ]
    for batch in (records[:2], records[2:], records):
        tables.add("topic_log", batch)
        output_df = feeds.run_live_ingest(
            spark, TASK_TOPIC, tables.path("topic_log"), output_dir, run
        ).table
    expected = [
        (1, "ok", "t", None),
        (2, "bad_body", None, truncated),
        (3, "ok", "t", None),
    ]
    assert rows(output_df, "log_offset", "verdict", "task_id", "msg_value") == expected


def test_chain_in_follow_mode_processes_new_files_until_stopped(
    spark, tables, output_dir, run
):
    run = replace(run, follow=True, trigger="100 milliseconds")
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            chain.run_chain, spark, *tables.paths(STATUSES, TASKS), output_dir, run
        )
        try:
            for total, ts in enumerate((1_000, 21_000, 41_000)):
                tables.add(STATUSES, [status(ts)])
                tables.add(TASKS, [task(ts)])
                deadline = time.monotonic() + 120
                while total and rows(
                    matching.totals_table(spark, output_dir).read(), "number_of_tasks"
                ) != [(total,)]:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            run.stop.set()
        assert rows(future.result().table, "city", "number_of_tasks") == [("A", 2)]
    assert spark.streams.active == []


def test_one_failing_stage_stops_the_others_and_fails_the_job(spark, tables, run):
    tasks_df = LOGISTIC_TASKS.stream(spark, tables.path(TASKS))
    stages = [
        Stage.per_batch("sound", tasks_df, lambda *_: {}),
        Stage.per_batch("broken", tasks_df, lambda *_: 1 / 0),
    ]
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_stages(spark, replace(run, follow=True), stages)
    assert spark.streams.active == []
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_health_warns_when_idle_input_causes_join_state_growth(
    spark, tables, output_dir, run
):
    tables.add(TASKS, [task(0)])
    for start in (0, 100_000, 200_000):
        tables.add(STATUSES, [status(start), status(start + 50_000)])
        chain.run_chain(spark, *tables.paths(STATUSES, TASKS), output_dir, run)
    report_df = stream_health(spark, run.state_dir, growth_batches=2)
    assert rows(
        report_df,
        "stage",
        "consumed",
        "emitted",
        "held",
        "clock_lag_ms",
        "idle_inputs",
        "warning",
    ) == [
        ("demand_counts", 1, 0, 1, 250_000, 1, None),
        ("supply_counts", 6, 5, 1, 0, 0, None),
        ("totals", 5, 0, 10, None, 1, "state keeps growing"),
    ]


def test_health_includes_idle_stage_and_does_not_warn_while_watermark_advances(
    spark, tables, run, monkeypatch
):
    def get_batch_metrics(batch_df, batch_id: int) -> dict:
        return {"consumed": batch_df.count(), "held": batch_id, "clock_ms": batch_id}

    monkeypatch.setattr(runner, "KEPT_TRIGGERS", 2)
    for ts in range(9):
        tables.add(TASKS, [task(ts)])
    per_file_df = (
        spark.readStream.schema(LOGISTIC_TASKS.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(tables.path(TASKS))
    )
    idle_stage = Stage.per_batch(
        "idle", LOGISTIC_TASKS.stream(spark, tables.path(TASKS)), get_batch_metrics
    )
    stalled_stage = Stage.per_batch(
        "stuck",
        per_file_df,
        lambda *args: {**get_batch_metrics(*args), "eviction_ms": 0},
    )
    run_stages(
        spark,
        run,
        [idle_stage],
        [Stage.per_batch("busy", per_file_df, get_batch_metrics), stalled_stage],
    )
    assert len(list(Path(run.state_dir, runner.PROGRESS_FOLDER).glob("*.json"))) <= 6
    report = rows(
        stream_health(spark, run.state_dir),
        "stage",
        "consumed",
        "growing_batches",
        "warning",
    )
    assert report == [
        ("busy", 9, 0, None),
        ("idle", 9, 0, None),
        ("stuck", 9, 8, "state keeps growing"),
    ]


def test_dedup_accepts_new_tasks_after_far_future_timestamp_and_restart(
    spark, tables, output_dir, run
):
    tables.add(TASKS, [task(0, task_id="old"), task(10**12, task_id="far ahead")])
    feeds.run_task_dedup(spark, tables.path(TASKS), output_dir, run)
    tables.add(
        TASKS,
        [
            task(0, task_id="old"),
            task(1, task_id="new"),
            task(-(10**12), task_id="ancient"),
        ],
    )
    requests_df = feeds.run_task_dedup(spark, tables.path(TASKS), output_dir, run).table
    assert rows(accepted(requests_df), "seq", "task_id") == [
        (0, "old"),
        (1, "far ahead"),
        (3, "new"),
        (4, "ancient"),
    ]


def test_reads_file_with_old_modification_time(spark, tables, output_dir, run):
    tables.add(STATUSES, [status(0)])
    feeds.run_status_relay(spark, tables.path(STATUSES), output_dir, run)
    existing_files = set(Path(tables.path(STATUSES)).iterdir())
    tables.add(STATUSES, [status(1)])
    (new_file,) = set(Path(tables.path(STATUSES)).iterdir()) - existing_files
    os.utime(new_file, (86_400, 86_400))
    assert (
        feeds.run_status_relay(
            spark, tables.path(STATUSES), output_dir, run
        ).table.count()
        == 2
    )


def test_streaming_counts_round_trip_through_topic_after_restart(
    spark, data_root, tmp_path, output_dir, run
):
    statuses_df = TRUCK_STATUSES.load(spark, str(data_root / "sf0.01"))
    feed_path = str(tmp_path / "feed")
    (median_seq,) = statuses_df.approxQuantile("seq", [0.5], 0.1)
    for predicate in (F.col("seq") < median_seq, F.col("seq") >= median_seq):
        statuses_df.where(predicate).write.mode("append").parquet(feed_path)
        counts_df = counting.run_counts(spark, SUPPLY, feed_path, output_dir, run).table
    published = rows(counts_df, "seq", "ts", "city", "fleet_size")
    assert len({row[0] for row in published}) == len(published)
    assert published == sorted(published, key=lambda row: row[1])

    counting.count_table(spark, output_dir, DEMAND)
    run_counts_export(
        spark,
        *(f"{output_dir}/{side}_counts.parquet" for side in (SUPPLY, DEMAND)),
        output_dir,
    )
    reingested_df = run_topic_ingest(
        spark, SUPPLY_TOPIC, f"{output_dir}/records", output_dir
    ).table
    exportable = rows(
        counts_df.where("country IS NOT NULL"), "seq", "ts", "city", "fleet_size"
    )
    assert rows(reingested_df, "log_offset", "ts", "city", "fleet_size") == exportable


def test_live_ingest_state_grows_only_with_offset_gaps(spark, tables, output_dir, run):
    offsets = [*range(-300, 2_000), *range(2_010, 4_000)]
    for batch_offsets in (offsets, range(1_995, 2_015)):
        tables.add(
            "topic_log",
            [record("logistic_tasks", 0, offset, 0) for offset in batch_offsets],
        )
        output_df = feeds.run_live_ingest(
            spark, TASK_TOPIC, tables.path("topic_log"), output_dir, run
        ).table
    assert rows(output_df, "log_offset") == [(offset,) for offset in range(-300, 4_000)]
    assert count_stored_rows(run.state_dir) == 6


@pytest.mark.parametrize("name", ["changes", "board", "matching"])
def test_single_message_writes_few_rows_regardless_of_state_size(
    spark, tables, output_dir, run, name
):
    feed_names, job, _ = EXACT_JOBS[name]
    messages = [
        supply(n, "A", 1) if name == "matching" else status(n, truck_id=str(n))
        for n in range(2_001)
    ]
    row_counts = []
    for batch in (messages[:-1], messages[-1:]):
        tables.add(feed_names[0], batch)
        job(spark, *tables.paths(*feed_names), output_dir, run)
        row_counts.append(
            count_stored_rows(output_dir) + count_stored_rows(run.state_dir)
        )
    assert row_counts[0] >= 2_000 and 0 < row_counts[1] - row_counts[0] <= 2


@pytest.mark.parametrize("order", [[[0], [1, 2]], [[2], [1], [0, 2]]], ids=str)
def test_log_chain_totals_are_independent_of_partition_arrival_order(
    spark, awkward, tables, output_dir, run, order
):
    for partitions in order:
        tables.add(
            "topic_log",
            [
                row
                for row in awkward.rows["topic_log"]
                if row["log_partition"] in partitions
            ],
        )
        totals_df = chain.run_log_chain(
            spark, tables.path("topic_log"), output_dir, run, 3, 3
        ).table
    assert (
        assert_matches_sql_definition(
            totals_df, chain.possible_tasks_log_stream, awkward.dir
        )
        > 0
    )
    changelog = rows(matching.changelog_table(spark, output_dir).read(), "seq")
    assert len(set(changelog)) == len(changelog) == totals_df.count()
    assert (
        spark.read.parquet(f"{output_dir}/trucks_status")
        .where("outcome = 'quarantined'")
        .count()
        > 0
    )
