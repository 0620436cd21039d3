"""Near-duplicate detection with MinHash and an LSH forest (Bawa, Condie and Ganesan, 2005).

In each tree a document has a label of eight MinHash digits. Sorting a tree by label puts each document next to those
with which it shares the longest prefix; the minimum prefix length is four digits. Matches are found in two passes:

1. Each document is compared with its nearest neighbour and with the most central document of its branch. This connects
   a large cluster of near-duplicates with two comparisons per document.
2. Documents still in different components are compared within regions. A region is the shallowest branch with few
   outsiders (documents outside its largest component), so the depth adapts: four digits where the tree is sparse, eight
   where a shared passage makes it dense. An exact bound on the set difference prunes most of these pairs in the join.

Every match is verified on the full shingle sets, and candidates are never capped. With 32 trees, a pair with Jaccard
similarity 0.8 shares no region with probability 5e-8 in sparse trees, and at worst 0.003 if all its branches are dense.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargotide.llm.arrays import (
    to_ragged_bytes,
    to_list_array,
    hash_words,
    mix64,
    lengths_to_offsets,
    compute_parity_sketches,
    concat_ranges,
    compute_set_digests,
)
from cargotide.llm.corpus import (
    Chunks,
    Columns,
    drop_null_ids,
    map_chunks,
    materialize_and_cleanup,
    select_texts,
)
from cargotide.operators.components import compute_star_forest
from cargotide.operators.joins import salted_join
from cargotide.operators.ordered import OrderedGroups, lead_row, lag_row

# A label is one integer: a hash of its first MIN_DEPTH digits (the root), then a few bits of each remaining digit.
MIN_DEPTH, MAX_DEPTH = 4, 8
DIGIT_BITS = 5
SKETCH_WORDS = 32
# A region's self-join is split into tiles of about this many outsiders by this many members.
TILE_SIDE = 256

_TILE_KEYS = ["branch", "row", "column"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    trees: int = 32,
    region_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per document; ``kept`` flags each component's smallest id.

    A document is represented as its set of ASCII-lowercased shingles of ``shingle_words`` words. A shorter text is one
    shingle, and a text that is null or has no words is the empty set, which matches nothing. Two documents match if
    their Jaccard similarity is at least ``percent`` percent. A branch is split while more than ``region_size`` of its
    documents are outside its largest component.

    Rows that share an id are merged into one, with the largest set size and the smallest component id of their texts.
    Rows with a null id are dropped.
    """
    texts = select_texts(drop_null_ids(docs))
    schema = "doc_id long, size long, digest_a long, digest_b long, labels array<long>, sketch array<long>"
    signatures = materialize_and_cleanup(
        map_chunks(
            texts, partial(_compute_signatures, shingle_words, trees, seed), schema
        )
    )
    # Deduplicate documents with identical shingle sets into one node, identified by their smallest id.
    digest_cols = ["digest_a", "digest_b"]
    signature_aggs = [
        F.first(name).alias(name) for name in ("size", "labels", "sketch")
    ]
    nodes = materialize_and_cleanup(
        signatures.where("size > 0")
        .groupBy(*digest_cols)
        .agg(F.min("doc_id").alias("node"), *signature_aggs)
    )
    forest = materialize_and_cleanup(_build_lsh_forest(nodes))
    candidate_texts = materialize_and_cleanup(
        texts.toDF("node", "text").join(
            forest.select("node").distinct(), "node", "left_semi"
        )
    )
    verify = partial(_verify_pairs, candidate_texts, shingle_words, percent)

    components = compute_star_forest(
        verify(materialize_and_cleanup(_likeliest_pairs(forest)))
    )
    remaining_pairs = materialize_and_cleanup(
        _find_candidate_pairs(
            _assign_regions(forest, components, region_size), nodes, percent
        )
    )
    if not remaining_pairs.isEmpty():
        components = compute_star_forest(components.union(verify(remaining_pairs)))

    digest_components = nodes.select(*digest_cols, "node").join(
        components, "node", "left"
    )
    members = salted_join(
        signatures.select("doc_id", "size", *digest_cols),
        digest_components,
        digest_cols,
        ["doc_id"],
        "left",
    )
    component_id = F.min(F.coalesce("component", "node", "doc_id")).alias(
        "component_id"
    )
    result = members.groupBy("doc_id").agg(
        F.max("size").alias("n_shingles"), component_id
    )
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _label_prefix(label: Column | str, depth: int) -> Column:
    return F.shiftright(label, (MAX_DEPTH - depth) * DIGIT_BITS)


def _build_lsh_forest(nodes: DataFrame) -> DataFrame:
    """Return the entries that share a root with another, each with its longest-common-prefix ``neighbour``."""
    entries = nodes.select("node", F.posexplode("labels").alias("tree", "label"))
    entries = entries.withColumn(
        "root", F.xxhash64("tree", _label_prefix("label", MIN_DEPTH))
    )
    ordered = OrderedGroups.of(entries, ["root"], ["label", "node"])
    with_neighbours = ordered.scan(
        left=lag_row("label", "node"), right=lead_row("label", "node")
    ).rows

    def score_neighbour(neighbour: Column) -> Column:
        depths = range(MIN_DEPTH + 1, MAX_DEPTH + 1)
        depth = MIN_DEPTH + sum(
            (_label_prefix("label", d) == _label_prefix(neighbour["label"], d)).cast(
                "int"
            )
            for d in depths
        )
        return F.when(
            neighbour.isNotNull(),
            F.struct(depth.alias("depth"), neighbour["node"].alias("neighbour")),
        )

    nearest = F.greatest(
        score_neighbour(F.col("left")), score_neighbour(F.col("right"))
    ).alias("nearest")
    non_singletons = with_neighbours.where(
        F.col("left").isNotNull() | F.col("right").isNotNull()
    )
    return non_singletons.select("root", "label", "node", nearest).select(
        "root", "label", "node", "nearest.*"
    )


def _likeliest_pairs(forest: DataFrame) -> DataFrame:
    """Pair each node with its top neighbour and top root centre, chosen by a depth-weighted vote across trees.

    The original of many edited copies shares a long prefix with some copy in every tree, which makes it the centre.
    """
    with_centrality = forest.withColumn(
        "centrality", F.sum("depth").over(Window.partitionBy("node"))
    )
    centre = F.min_by("node", F.struct(-F.col("centrality"), "node")).alias("centre")
    centres = with_centrality.groupBy("root").agg(centre)
    candidates = F.posexplode(F.array("neighbour", "centre")).alias("kind", "other")
    votes = (
        salted_join(forest, centres, ["root"], ["node"])
        .select("node", "depth", candidates)
        .where("node <> other")
    )
    vote_totals = (
        votes.repartition("node")
        .groupBy("node", "kind", "other")
        .agg(F.sum("depth").alias("votes"))
    )
    top_pairs = vote_totals.groupBy("node", "kind").agg(
        F.max_by("other", F.struct("votes", "other")).alias("other")
    )
    return top_pairs.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ).distinct()


def _assign_regions(
    forest: DataFrame, components: DataFrame, region_size: int
) -> DataFrame:
    """Return each entry whose region spans multiple components, with that region's ``branch`` and counts."""
    path = F.array(
        *(
            F.xxhash64("root", F.lit(d), _label_prefix("label", d))
            for d in range(MIN_DEPTH, MAX_DEPTH + 1)
        )
    )
    component = F.coalesce("component", "node").alias("component")
    entries = forest.join(components, "node", "left")
    entries = materialize_and_cleanup(
        entries.select(
            "root", "node", component, F.posexplode(path).alias("level", "branch")
        )
    )
    branches = (
        entries.groupBy("branch", "level", "component")
        .count()
        .groupBy("branch", "level")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.sum("count").alias("members"),
        )
        .where(F.col("outsiders") > 0)
        .where(
            (F.col("outsiders") <= region_size)
            | (F.col("level") == MAX_DEPTH - MIN_DEPTH)
        )
        .drop("level")
    )
    is_outsider = (F.col("component") != F.col("largest")).alias("is_outsider")
    region = F.struct("branch", "outsiders", "members", is_outsider)
    eligible = salted_join(entries, branches, ["branch"], ["node"])
    shallowest = eligible.groupBy("root", "node", "component").agg(
        F.min_by(region, "level").alias("region")
    )
    return shallowest.select("node", "component", "region.*")


def _find_candidate_pairs(
    regions: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Return the cross-component pairs within each region that pass the size and sketch filters."""
    members = materialize_and_cleanup(
        regions.repartition("node").join(nodes.select("node", "size", "sketch"), "node")
    )
    tiled_members = _replicate_to_tiles(members, "column", "row").select(
        *_TILE_KEYS,
        F.struct("node", "component", "is_outsider", "size", "sketch").alias("other")
    )
    other = F.col("other")

    def is_within_threshold(difference: Column) -> Column:
        return difference * (100 + percent) <= (F.col("size") + other["size"]) * (
            100 - percent
        )

    differing_bits = F.zip_with(
        "sketch",
        other["sketch"],
        lambda left, right: F.bit_count(left.bitwiseXOR(right)),
    )
    tiled_outsiders = _replicate_to_tiles(members.where("is_outsider"), "row", "column")
    pairs = tiled_outsiders.join(tiled_members, _TILE_KEYS).where(
        (~other["is_outsider"] | (F.col("component") < other["component"]))
        & is_within_threshold(F.abs(F.col("size") - other["size"]))
        & is_within_threshold(
            F.aggregate(differing_bits, F.lit(0), lambda acc, x: acc + x)
        )
    )
    endpoints = F.col("node"), other["node"]
    return pairs.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("other")
    ).distinct()


def _replicate_to_tiles(
    entries: DataFrame, hash_axis: str, replicate_axis: str
) -> DataFrame:
    """Hash each entry to one position on ``hash_axis`` of its region's grid, and copy it along ``replicate_axis``."""
    num_tiles = {
        "row": F.ceil(F.col("outsiders") / TILE_SIDE),
        "column": F.ceil(F.col("members") / TILE_SIDE),
    }
    bucketed = entries.withColumn(
        hash_axis, F.pmod(F.xxhash64("node"), num_tiles[hash_axis])
    )
    return bucketed.withColumn(
        replicate_axis, F.explode(F.sequence(F.lit(0), num_tiles[replicate_axis] - 1))
    ).repartition(*_TILE_KEYS)


def _verify_pairs(
    texts: DataFrame, shingle_words: int, percent: int, pairs: DataFrame
) -> DataFrame:
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[shift:] for shift in range(shingle_words)))) or {
            tuple(words)
        }

    def is_near_duplicate(text: bytes, other_text: bytes) -> bool:
        left = get_shingles(text)
        right = get_shingles(other_text)
        overlap = len(left & right)
        return 100 * overlap >= percent * (len(left) + len(right) - overlap)

    def filter_matches(chunks: Chunks) -> Iterator[Columns]:
        for chunk in chunks:
            text_columns = (
                chunk[name].cast(pa.binary()).to_pylist()
                for name in ("text", "other_text")
            )
            yield chunk.select(["node", "other"]).filter(
                list(map(is_near_duplicate, *text_columns))
            ).columns

    # Explode each pair into its endpoints, so one salted join fetches both texts however many pairs a node is in.
    endpoints = pairs.select(
        "node", "other", F.explode(F.array("node", "other")).alias("end")
    )
    endpoint_texts = salted_join(
        endpoints, texts.toDF("end", "text"), ["end"], ["node", "other"]
    )
    text, other_text = (
        F.max(F.when(F.col("end") == F.col(endpoint), F.col("text")))
        for endpoint in ("node", "other")
    )
    text_pairs = endpoint_texts.groupBy("node", "other").agg(
        text.alias("text"), other_text.alias("other_text")
    )
    return map_chunks(text_pairs, filter_matches, "node long, other long")


def _compute_signatures(
    shingle_words: int, trees: int, seed: int, chunks: Chunks
) -> Iterator[Columns]:
    multipliers = (
        np.random.default_rng(seed).integers(0, 1 << 32, (trees, MAX_DEPTH), np.uint32)
        | 1
    )
    for chunk in chunks:
        shingles, offsets = _build_shingle_sets(chunk["text"], shingle_words)
        matrices = _compute_minhash_labels(
            shingles, offsets, multipliers
        ), compute_parity_sketches(shingles, np.diff(offsets), SKETCH_WORDS)
        list_arrays = [
            to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
            for matrix in matrices
        ]
        yield [
            chunk["doc_id"],
            np.diff(offsets),
            *compute_set_digests(shingles, offsets),
            *list_arrays,
        ]


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text as a ragged array."""
    words, offsets = hash_words(*to_ragged_bytes(pc.ascii_lower(texts)))
    lengths = np.diff(offsets)
    # Zero-pad each text so that a short text still forms one full shingle.
    starts = lengths_to_offsets(lengths + shingle_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words
    hashes = padded
    for shift in range(1, shingle_words):
        hashes = mix64(hashes[:-1]) + padded[shift:]
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    shingles = hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _compute_minhash_labels(
    shingles: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return one label per set and tree. Each odd multiplier permutes the hashes, and the minimum is one digit."""
    non_empty = np.diff(offsets) > 0
    values = (shingles >> 16).astype(np.uint32)
    starts = offsets[:-1][non_empty]
    permuted = np.empty_like(values)
    minhashes = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
        for multiplier in multipliers.ravel()
    ]
    digits = np.array(minhashes, np.uint64).reshape(*multipliers.shape, len(starts))
    label = np.zeros_like(digits[:, 0])
    for depth in range(MIN_DEPTH):
        label = mix64(label + digits[:, depth])
    for depth in range(MIN_DEPTH, MAX_DEPTH):
        label = label << DIGIT_BITS | mix64(digits[:, depth]) >> (64 - DIGIT_BITS)
    labels = np.zeros((len(non_empty), len(multipliers)), np.int64)
    labels[non_empty] = label.view(np.int64).T
    return labels
