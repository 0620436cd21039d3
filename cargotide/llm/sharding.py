"""Sharding by proportional stratified interleaving.

The rows of each source are ranked in seeded random order and spaced evenly over [0, 1). Sorting all rows by that
fraction interleaves the sources proportionally, so every contiguous range, and therefore every shard, has the source
distribution of the whole corpus. Both rankings are computed in slices, so no source is processed by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargotide.llm.corpus import (
    drop_null_ids,
    deduplicate_by_id,
    with_group_rank,
    materialize_and_cleanup,
    uniform,
)
from cargotide.sources.tables import write_table


def assign_shards(
    df: DataFrame, n_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` (consecutive within a shard) to ``df``, replacing any columns with those names.

    Shard row counts differ by at most one. The result depends only on the ids, strata and ``seed``. Null is treated as
    its own stratum; duplicate rows and rows with a null id each get their own slot. All columns are shuffled twice, so
    pass a narrow DataFrame, as :func:`write_shards` does.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    # Wrap the stratum in a struct to make it a null-safe join key.
    randomized = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        "doc_id",
        F.struct(F.col(stratum_col).alias("value")).alias("stratum"),
        uniform(seed, "doc_id").alias("draw"),
    )
    ranked = with_group_rank(
        materialize_and_cleanup(randomized), ["stratum"], "draw", ["doc_id"]
    )
    # Give each stratum a random offset. With a shared offset, all single-row strata would land in the middle shard.
    fraction = (F.col("rank") + uniform(seed, "stratum")) / F.col("group_size")
    with_fraction = materialize_and_cleanup(
        ranked.select("row", "stratum", fraction.alias("fraction"))
    )
    interleaved = with_group_rank(with_fraction, [], "fraction", ["stratum"])
    sharded = interleaved.withColumn(
        "shard", F.expr(f"cast(rank * {n_shards} div group_size as int)")
    )
    slot = F.expr(f"rank - (shard * group_size + {n_shards - 1}) div {n_shards}")
    return sharded.select("row.*", "shard", slot.alias("slot"))


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    stratum_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Write the documents to ``<output_dir>/shards/shard=<n>``, one file per shard in slot order, and return them.

    Ranking runs on ids rather than full rows. Documents are deduplicated by id, and rows with a null id are dropped.
    """
    docs = drop_null_ids(docs).drop("shard", "slot")
    strata = docs.groupBy("doc_id").agg(F.max(stratum_col).alias("stratum"))
    assignments = assign_shards(strata, n_shards, "stratum", seed).drop("stratum")
    sharded_docs = deduplicate_by_id(docs).join(assignments, "doc_id")
    sorted_docs = sharded_docs.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(sorted_docs, output_dir, "shards", ["shard"])
