"""Batch reports on matching the stored supply and demand counts. No count is dropped as late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargotide.functions.columns import sum_if, total
from cargotide.functions.time import floor_to
from cargotide.operators.feeds import DEMAND, SUPPLY, load_counts
from cargotide.operators.joins import salted_join
from cargotide.operators.matching import (
    aggregate_city_totals,
    collapse_copies,
    near_pairs,
    find_nearest_counts,
)
from cargotide.operators.ordered import (
    OrderedGroups,
    as_of_join,
    running_count,
    running_sum,
)
from cargotide.operators.partner_sums import (
    to_contributions,
    compute_partner_sums,
    time_range,
    within,
)
from cargotide.operators.rows import union_all
from cargotide.results import JobResult
from cargotide.rules import MatchRule, WindowRule
from cargotide.sources.tables import SUPPLY_COUNTS, write_table
from cargotide.sources.workspace import materialize, scratch_dir

TOLERANCES_MS = (0, 1_000, 2_000, 5_000, 10_000, 30_000)


def matched_pairs(
    spark: SparkSession, data_dir: str, match: MatchRule = MatchRule()
) -> DataFrame:
    """Return every matching pair of supply and demand counts with its number of servable tasks."""
    return near_pairs(*load_counts(spark, data_dir), match.tolerance_ms).select(
        "supply_seq",
        "demand_seq",
        "city",
        "supply_ts_ms",
        "demand_ts_ms",
        "ts_ms",
        F.col("supply_trucks").alias("fleet_size"),
        F.col("demand_trucks").alias("required_fleet"),
        "servable",
    )


def possible_tasks(
    spark: SparkSession, data_dir: str, match: MatchRule = MatchRule()
) -> DataFrame:
    """Recompute each city's pair count and all-time servable tasks in batch, to validate the running totals."""
    supply, demand = map(collapse_copies, load_counts(spark, data_dir))
    return aggregate_city_totals(
        to_contributions(compute_partner_sums(supply, demand, match.tolerance_ms))
    )


def possible_tasks_changelog(
    spark: SparkSession, data_dir: str, match: MatchRule = MatchRule()
) -> DataFrame:
    """Return each city's running total of servable tasks after each pair, in event-time order."""
    pairs = materialize(
        matched_pairs(spark, data_dir, match).drop("fleet_size", "required_fleet")
    )
    sort_columns = ["ts_ms", "supply_ts_ms", "demand_ts_ms", "supply_seq", "demand_seq"]
    pairs_by_city = OrderedGroups.of(pairs, ["city"], sort_columns)
    updates = pairs_by_city.scan(
        update_no=running_count(), number_of_tasks=running_sum("servable")
    ).rows
    return updates.select(
        "city",
        "update_no",
        "ts_ms",
        "supply_seq",
        "demand_seq",
        "servable",
        "number_of_tasks",
    )


def run_compaction(spark: SparkSession, supply_path: str, output_dir: str) -> JobResult:
    """Compact supply into ``latest``, keeping each city's last arrival. A null ``fleet_size`` is a tombstone."""
    latest_record = F.max(
        F.struct("seq", "fleet_size", "country", F.unix_millis("ts").alias("ts_ms"))
    )
    compacted = (
        SUPPLY_COUNTS.read(spark, supply_path)
        .where(F.isnotnull("city"))
        .groupBy("city")
        .agg(latest_record.alias("current"), F.count("*").alias("updates"))
        .select("city", "current.*", "updates")
        .where(F.isnotnull("fleet_size"))
    )
    return JobResult("compaction", write_table(compacted, output_dir, "latest"))


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest supply message and the total message count for each city."""
    return run_compaction(
        spark, SUPPLY_COUNTS.path(data_dir), scratch_dir(spark, "compaction")
    ).table


def match_tolerance_sweep(
    spark: SparkSession, data_dir: str, tolerances_ms: Sequence[int] = TOLERANCES_MS
) -> DataFrame:
    """Count the pairs, servable tasks and matched supply and demand records for each candidate tolerance."""
    feeds = load_counts(spark, data_dir)
    partner_sums = compute_partner_sums(
        *map(collapse_copies, feeds),
        max(tolerances_ms),
        [within(ms) for ms in tolerances_ms],
    )

    def count_matched(tolerance_ms: int) -> Column:
        return F.struct(
            F.lit(tolerance_ms).alias("label"),
            sum_if(F.col("to_demand_ms") <= tolerance_ms, SUPPLY).alias(
                "supply_matched"
            ),
            sum_if(F.col("to_supply_ms") <= tolerance_ms, DEMAND).alias(
                "demand_matched"
            ),
        )

    matched_counts = find_nearest_counts(union_all(feeds), max(tolerances_ms)).agg(
        F.inline(F.array(*map(count_matched, tolerances_ms)))
    )
    metric_columns = "pair_count", "number_of_tasks", "supply_matched", "demand_matched"
    return (
        union_all([to_contributions(partner_sums), matched_counts])
        .groupBy(F.col("label").cast("long").alias("tolerance_ms"))
        .agg(*(total(name).alias(name) for name in metric_columns))
    )


def window_match_comparison(
    spark: SparkSession,
    data_dir: str,
    window: WindowRule = WindowRule(),
    match: MatchRule = MatchRule(),
) -> DataFrame:
    """Compare each city's pair count and task total under time-tolerance and tumbling-window matching."""
    lower_bound = F.col("ts_ms") - match.tolerance_ms
    upper_bound = F.col("ts_ms") + match.tolerance_ms
    window_start = floor_to("ts_ms", window.window_ms)
    window_end = window_start + (window.window_ms - 1)
    ranges = [
        time_range("near", lower_bound, upper_bound),
        time_range("window", window_start, window_end),
        time_range(
            "both",
            F.greatest(lower_bound, window_start),
            F.least(upper_bound, window_end),
        ),
    ]
    supply, demand = map(collapse_copies, load_counts(spark, data_dir))
    partner_sums = compute_partner_sums(
        supply, demand, max(match.tolerance_ms, window.window_ms), ranges
    )

    def sum_for_label(label: str, metric: str = "pair_count") -> Column:
        return sum_if(F.col("label") == label, metric)

    return (
        to_contributions(partner_sums)
        .groupBy("city")
        .agg(
            sum_for_label("near").alias("near_pairs"),
            sum_for_label("near", "number_of_tasks").alias("near_total"),
            sum_for_label("window").alias("window_pairs"),
            sum_for_label("window", "number_of_tasks").alias("window_total"),
            (sum_for_label("near") - sum_for_label("both")).alias("cross_window_pairs"),
            (sum_for_label("window") - sum_for_label("both")).alias("missed_pairs"),
        )
    )


def double_counted_supply(
    spark: SparkSession, data_dir: str, match: MatchRule = MatchRule()
) -> DataFrame:
    """Find supply counts with multiple matches and report the excess of credited tasks over their fleet size."""
    supply, demand = load_counts(spark, data_dir)
    multi_matched = (
        compute_partner_sums(
            collapse_copies(supply), collapse_copies(demand), match.tolerance_ms
        )
        .groupBy("city", "ts_ms", "trucks")
        .agg(F.sum("partners").alias("partners"), F.sum("credited").alias("credited"))
        .where(F.col("partners") > 1)
    )
    excess = F.greatest(F.col("credited") - F.col("trucks"), F.lit(0))
    return salted_join(
        supply, multi_matched, ["city", "ts_ms", "trucks"], salt_by=["seq"]
    ).select(
        "seq",
        "city",
        "ts_ms",
        F.col("trucks").alias("fleet_size"),
        "partners",
        "credited",
        excess.alias("excess"),
    )


def demand_with_latest_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each demand count to its city's latest supply, however old, so no demand is counted twice."""
    supply, demand = (counts.drop("side") for counts in load_counts(spark, data_dir))
    return as_of_join(demand, supply, ["city"], "supply").select(
        "seq",
        "city",
        "ts_ms",
        F.col("trucks").alias("required_fleet"),
        F.col("supply.seq").alias("supply_seq"),
        F.col("supply.trucks").alias("fleet_size"),
        (F.col("ts_ms") - F.col("supply.ts_ms")).alias("age_ms"),
        F.when(F.isnotnull("supply"), F.least("trucks", "supply.trucks")).alias(
            "servable"
        ),
    )
