"""Convoy detection: find trucks that repeatedly arrive at the same spots at nearly the same time.

The number of meetings is quadratic in traffic, so as few as possible are generated, and only as integer pairs. Trucks
with identical visits are grouped, trucks with too few shared spots are pruned, and hotspots such as depots are checked
only for candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargotide.functions.time import floor_to
from cargotide.operators.components import compute_star_forest
from cargotide.operators.joins import semi_join, salted_join, fanout_join
from cargotide.sources.workspace import materialize

# A spot is a hotspot if more than this many trucks arrive there within one span (a time bucket sized to the tolerance).
HOTSPOT_THRESHOLD = 100

_SPOT_KEYS = ["latitude", "longitude"]
_VISIT_COLUMNS = [*_SPOT_KEYS, "span", "first_ms", "last_ms"]
_PAIR_KEYS = ["party", "other_party"]


def find_convoys(
    arrivals: DataFrame,
    tolerance_ms: int,
    min_spots: int,
    hotspot_threshold: int = HOTSPOT_THRESHOLD,
) -> DataFrame:
    """Return ``truck_id, convoy_id, convoy_size, companions`` for each truck that has a companion.

    Trucks meet when they arrive at a spot at most ``tolerance_ms`` apart, and are companions if they meet at
    ``min_spots`` or more distinct spots. A convoy is a connected component of companions, identified by its smallest
    truck id.
    """
    span_ms = tolerance_ms + 1
    visits = _find_candidate_visits(arrivals, span_ms, min_spots)
    # A party is a group of trucks with identical visits, fingerprinted by two XOR checksums of 64-bit visit hashes.
    fingerprint = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), *_VISIT_COLUMNS)).alias(f"sum_{seed}")
            for seed in (0, 1)
        )
    )
    itineraries = materialize(
        visits.groupBy("truck_id").agg(fingerprint.alias("itinerary"))
    )
    parties = itineraries.groupBy("itinerary").agg(
        F.min("truck_id").alias("leader"), F.count("*").alias("trucks")
    )
    parties = materialize(parties.withColumn("party", F.monotonically_increasing_id()))
    party_visits = visits.join(
        parties.select(F.col("leader").alias("truck_id"), "party"), "truck_id"
    ).drop("truck_id")
    links = materialize(
        _find_links(materialize(party_visits), span_ms, min_spots, hotspot_threshold)
    )

    symmetric_links = links.union(links.select(*reversed(_PAIR_KEYS))).join(
        parties.select("party", "trucks"), "party"
    )
    neighbour_counts = symmetric_links.groupBy(F.col("other_party").alias("party")).agg(
        F.sum("trucks").alias("beside")
    )
    convoy_parties = materialize(
        parties.join(neighbour_counts, "party", "left")
        .join(compute_star_forest(links).toDF("party", "convoy"), "party", "left")
        .withColumn("convoy", F.coalesce("convoy", "party"))
        .withColumn("companions", F.zeroifnull("beside") + F.col("trucks") - 1)
        .where("companions > 0")
    )
    convoys = convoy_parties.groupBy("convoy").agg(
        F.min("leader").alias("convoy_id"), F.sum("trucks").alias("convoy_size")
    )
    members = salted_join(
        itineraries,
        salted_join(convoy_parties, convoys, ["convoy"], ["party"]),
        ["itinerary"],
        ["truck_id"],
    )
    return members.select("truck_id", "convoy_id", "convoy_size", "companions")


def _find_candidate_visits(
    arrivals: DataFrame, span_ms: int, min_spots: int
) -> DataFrame:
    """Aggregate arrivals into one visit per truck, spot and span, and prune visits that cannot produce a companion.

    Keeps visits close in time to another truck's, for trucks that have such visits at ``min_spots`` or more spots.
    """
    visits = materialize(
        arrivals.groupBy(
            "truck_id", *_SPOT_KEYS, floor_to("ts_ms", span_ms).alias("span")
        ).agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
    )
    # A truck has one visit per spot and span, so a meeting requires another visit in the same or an adjacent span.
    visit_counts = visits.groupBy(*_SPOT_KEYS, "span").agg(F.count("*").alias("visits"))
    window = (
        Window.partitionBy(*_SPOT_KEYS).orderBy("span").rangeBetween(-span_ms, span_ms)
    )
    candidate_spans = (
        visit_counts.withColumn("visits", F.sum("visits").over(window))
        .where("visits > 1")
        .drop("visits")
    )
    shared_visits = semi_join(visits, candidate_spans, salt_by="truck_id")
    spot_counts = (
        shared_visits.select("truck_id", *_SPOT_KEYS)
        .distinct()
        .groupBy("truck_id")
        .count()
    )
    return semi_join(
        shared_visits,
        spot_counts.where(F.col("count") >= min_spots).drop("count"),
        salt_by="span",
    )


def _find_links(
    visits: DataFrame, span_ms: int, min_spots: int, hotspot_threshold: int
) -> DataFrame:
    """Return one ``party, other_party`` row for each pair that meets at ``min_spots`` or more spots.

    Few meetings at a depot produce a link, so candidate generation skips each party's top ``min_spots - 1`` hotspots
    (prefix filtering). Two linked parties still meet at their least busy shared spot, and only those candidate pairs
    are checked at the skipped hotspots.
    """
    hot_spans = (
        visits.groupBy(*_SPOT_KEYS, "span")
        .count()
        .where(F.col("count") > hotspot_threshold)
    )
    hotspots = materialize(
        hot_spans.groupBy(*_SPOT_KEYS).agg(F.sum(F.col("count") ** 2).alias("load"))
    )
    n_hotspots = hotspots.count()
    if not n_hotspots:
        return _filter_by_shared_spots(_find_all_meetings(visits, span_ms), min_spots)

    top_hotspots = materialize(_get_top_hotspots(visits, hotspots, min_spots - 1))
    prefix_visits, hot_visits = (
        visits.join(top_hotspots, ["party", *_SPOT_KEYS], how)
        for how in ("left_anti", "left_semi")
    )
    prefix_meetings = materialize(
        _find_all_meetings(materialize(prefix_visits), span_ms)
    )
    candidates = _filter_by_shared_spots(prefix_meetings, min_spots - n_hotspots)
    hot_meetings = _find_meetings_for_pairs(
        candidates, hot_visits, visits.join(hotspots, _SPOT_KEYS, "left_semi"), span_ms
    )
    return _filter_by_shared_spots(prefix_meetings.unionByName(hot_meetings), min_spots)


def _filter_by_shared_spots(meetings: DataFrame, min_spots: int) -> DataFrame:
    # Repartition by pair so that deduplicating and counting the spots share one shuffle.
    spot_counts = (
        meetings.repartition(*_PAIR_KEYS).distinct().groupBy(*_PAIR_KEYS).count()
    )
    return spot_counts.where(F.col("count") >= min_spots).drop("count")


def _get_top_hotspots(visits: DataFrame, hotspots: DataFrame, top_n: int) -> DataFrame:
    """Return each party's ``top_n`` hotspots by load.

    All parties use the same ordering, which guarantees that two linked parties share a spot that neither skips.
    """
    rank = F.row_number().over(
        Window.partitionBy("party").orderBy(F.desc("load"), *_SPOT_KEYS)
    )
    party_hotspots = (
        visits.join(hotspots, _SPOT_KEYS)
        .select("party", *_SPOT_KEYS, "load")
        .distinct()
    )
    return (
        party_hotspots.withColumn("rank", rank)
        .where(F.col("rank") <= top_n)
        .select("party", *_SPOT_KEYS)
    )


def _find_all_meetings(visits: DataFrame, span_ms: int) -> DataFrame:
    # Visits in the same span always meet, and visits more than one span apart never do.
    pairs = fanout_join(
        _explode_spans(visits, 0, span_ms),
        _with_other_prefix(visits),
        [*_SPOT_KEYS, "span"],
    )
    is_canonical_pair = (F.col("first_ms") < F.col("span")) | (
        F.col("party") < F.col("other_party")
    )
    return _filter_meetings(pairs.where(is_canonical_pair), span_ms)


def _find_meetings_for_pairs(
    pairs: DataFrame, selected_visits: DataFrame, visits: DataFrame, span_ms: int
) -> DataFrame:
    """Return the meetings of the given pairs where either party's visit is in ``selected_visits``."""
    swapped = F.struct(
        F.col("other_party").alias("party"), F.col("party").alias("other_party")
    )
    left = pairs.select(F.inline(F.array(F.struct(*_PAIR_KEYS), swapped))).join(
        selected_visits, "party"
    )
    right = _with_other_prefix(_explode_spans(visits, -span_ms, 0, span_ms))
    return _filter_meetings(
        left.join(right, ["other_party", *_SPOT_KEYS, "span"]), span_ms
    )


def _explode_spans(visits: DataFrame, *offsets_ms: int) -> DataFrame:
    return visits.withColumn(
        "span", F.explode(F.array(*(F.col("span") + offset for offset in offsets_ms)))
    )


def _with_other_prefix(visits: DataFrame) -> DataFrame:
    return visits.withColumnsRenamed(
        {name: f"other_{name}" for name in ("party", "first_ms", "last_ms")}
    )


def _filter_meetings(pairs: DataFrame, span_ms: int) -> DataFrame:
    gap_ms = F.greatest("first_ms", "other_first_ms") - F.least(
        "last_ms", "other_last_ms"
    )
    meetings = pairs.where(
        (gap_ms < span_ms) & (F.col("party") != F.col("other_party"))
    )
    return meetings.select(
        F.least(*_PAIR_KEYS).alias("party"),
        F.greatest(*_PAIR_KEYS).alias("other_party"),
        *_SPOT_KEYS,
    )
