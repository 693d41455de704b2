"""Near-duplicate detection using locality-sensitive hashing (LSH) over SetSketch registers.

1. Sketch every text in a single scan. Texts with identical shingle sets collapse into one node.
2. Bucket nodes that match on a whole band of registers. Each node is compared only with the bucket's
   hub, the member with the most collisions overall, so cost is linear in bucket size, not quadratic.
3. Where a bucket's other members were not all assigned to the same hub, run an exact search for the
   missing edges, using prefix, positional and parity filters on the shingles. Candidates are not capped.
4. Prefilter every candidate pair with a joint-likelihood estimate from its sketches. Only pairs that
   may reach the threshold are joined to their full shingle sets for exact verification.

Duplicate groups are the connected components of the verified edges. A large group turns its set digest,
buckets, hub and shingles into hot keys, so joins on those keys are salted.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    substring,
    xxhash64,
)

from chatmood.llm import setsketch
from chatmood.llm.batches import (
    with_computed_columns,
    bytes_and_offsets,
    list_array,
    map_slices,
    get_texts,
)
from chatmood.llm.survivors import row_key, select_survivors
from chatmood.llm.words import shingle_sets
from chatmood.operators.components import connected_components
from chatmood.operators.joins import (
    HotKeys,
    with_join_hint,
    join_lookup,
    build_key_filter,
)
from chatmood.scratch import materialize, release_materialized

_ESTIMATE_FALSE_NEGATIVE_RATE = 1e-7
_PARITY_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH banding parameters.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``%.
    A pair with similarity s collides in no band with probability (1 - s^band_registers)^bands. With the
    defaults, this is about 1e-7 at the threshold and falls quickly above it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_registers: int = 5

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_registers) < 1
        ):
            raise ValueError(
                f"{self} needs positive sizes and a percentage from 1 to 100."
            )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` (the group's minimum id) and ``kept`` for every input row.

    A text that is null or has no words has no shingles and matches nothing. A text shorter than one
    shingle counts as a single shingle, and long texts are not truncated. Non-null ids take precedence over
    null ids, and duplicate rows get the same result. Other columns are ignored. Empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, config).select(
        "row_key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_copies(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group, even if rows are identical. Preserves all columns."""
    return select_survivors(docs, _assign_duplicate_groups(docs, config))


def sample_group_sizes(
    sample: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``node, group_size`` for a bounded-size ``sample`` with ``text`` and a unique numeric ``node``.

    Intended for weighting texts, not dropping them: it scans once and estimates similarity only from the
    sketches collected to the driver. With the defaults, the standard error is 3 percentage points at the threshold.
    """
    sketches = (
        _compute_sketches(sample.select("node", "text"), config)
        .select("node", "registers")
        .toArrow()
    )
    n_registers = config.bands * config.band_registers
    registers = np.frombuffer(
        b"".join(sketches["registers"].to_pylist()), setsketch.REGISTER_DTYPE
    ).reshape(-1, n_registers)
    has_collision = np.zeros(len(registers), bool)
    for band in np.split(registers, config.bands, axis=1):
        _, buckets, bucket_sizes = np.unique(
            band, axis=0, return_inverse=True, return_counts=True
        )
        has_collision |= bucket_sizes[buckets.ravel()] > 1

    group_ids = np.arange(len(registers))
    unassigned = np.flatnonzero(has_collision)
    frontier = []
    while len(unassigned):
        current = frontier.pop() if frontier else unassigned[0]
        is_similar = (
            100 * (registers[unassigned] == registers[current]).sum(axis=1)
            >= config.percent * n_registers
        )
        group_ids[unassigned[is_similar]] = group_ids[current]
        frontier.extend(unassigned[is_similar & (unassigned != current)])
        unassigned = unassigned[~is_similar]
    group_sizes = pa.table(
        {"node": sketches["node"], "group_size": np.bincount(group_ids)[group_ids]}
    )
    return sample.sparkSession.createDataFrame(group_sizes)


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(row_key(docs).alias("row_key"), "text")
    sketches = materialize(
        _compute_sketches(texts, config).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    identical_edges = materialize(_identical_set_edges(sketches))
    distinct_sets = sketches.where("n_shingles > 0").join(
        with_join_hint(identical_edges.select("node")), "node", "anti"
    )
    similar_edges = _find_similar_edges(texts, distinct_sets, config)

    components = connected_components(
        similar_edges.union(identical_edges), "node", "other"
    )
    grouped = sketches.join(with_join_hint(components), "node", "left").select(
        "node", "row_key", "n_shingles", coalesce("component", "node").alias("group")
    )
    grouped = materialize(grouped)
    release_materialized(sketches, identical_edges, similar_edges, components)

    component_ids = grouped.groupBy("group").agg(
        F.min("row_key.doc_id").alias("component_id")
    )
    is_kept = col("component_id").eqNullSafe(col("row_key.doc_id"))
    return (
        HotKeys(grouped, "group")
        .join(grouped, component_ids, "node")
        .withColumn("kept", is_kept)
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(get_texts(batch), config.shingle_words)
        registers = setsketch.compute_sketches(
            sets, config.bands * config.band_registers
        )
        digests = [
            hashlib.blake2b(sets.values[start:end], digest_size=16).digest()
            for start, end in pairwise(sets.offsets)
        ]
        return {
            "n_shingles": sets.counts,
            "set_digest": digests,
            "registers": [row.tobytes() for row in registers],
        }

    return with_computed_columns(
        texts,
        sketch_batch,
        "n_shingles bigint, set_digest binary, registers binary",
        drop=["text"],
    )


def _identical_set_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each ``node`` to the lowest-numbered ``other`` with the same non-empty shingle set."""
    nodes = sketches.where("n_shingles > 0").select("node", "set_digest")
    digest_groups = nodes.groupBy("set_digest").agg(
        F.min("node").alias("other"), count("*").alias("n_nodes")
    )
    edges = HotKeys(nodes, "set_digest").join(
        nodes, digest_groups.where("n_nodes > 1"), "node"
    )
    return edges.where("node != other").select("node", "other")


def _find_similar_edges(
    texts: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified ``node, other`` edges that transitively connect every similar pair sharing a bucket."""
    members = _bucket_members(sketches, config)
    collision_counts = members.groupBy("node").agg(
        F.sum(col("n_members") - 1).alias("n_mates")
    )
    nodes = materialize(
        sketches.join(collision_counts, "node").withColumn(
            "standing", struct("n_mates", "node")
        )
    )
    sets = materialize(_build_shingle_sets(texts, nodes, config))
    node_ranks = nodes.select("node", "standing")

    hubs = (
        members.join(node_ranks, "node")
        .groupBy("bucket")
        .agg(F.max("standing")["node"].alias("other"))
    )
    hot_buckets = HotKeys(members, "bucket")
    spokes = materialize(
        hot_buckets.join(members, hubs, "node").where("node != other").drop("n_members")
    )
    hub_edges = _confirm(spokes.select("node", "other"), nodes, sets, config)

    # Nodes in the same cluster (the "camp" column) are already connected: each is its leader or has an edge to it.
    matched_hub_ranks = hub_edges.select("node", "other_standing")
    clusters = (
        node_ranks.union(matched_hub_ranks)
        .groupBy("node")
        .agg(F.max("standing").alias("camp"))
    )
    unresolved_sets = materialize(
        sets.join(
            _nodes_in_mixed_buckets(spokes.join(clusters, "node"), hot_buckets), "node"
        )
    )
    prefixes = materialize(_build_prefix_index(unresolved_sets, config.percent))
    probes = materialize(_build_probes(prefixes))
    cross_cluster_edges = _confirm(
        _cross_cluster_candidates(probes, prefixes, config.percent), nodes, sets, config
    )
    edges = materialize(hub_edges.union(cross_cluster_edges).select("node", "other"))
    release_materialized(
        members,
        nodes,
        sets,
        spokes,
        hub_edges,
        unresolved_sets,
        prefixes,
        probes,
        cross_cluster_edges,
    )
    return edges


def _bucket_members(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket, node, n_members`` for LSH buckets with more than one node."""
    band_bytes = config.band_registers * setsketch.REGISTER_DTYPE.itemsize
    bands = sketches.select(
        "node", "registers", explode(lit(list(range(config.bands)))).alias("band")
    )
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    entries = bands.select("node", bucket.alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .where("n_members > 1")
    )
    members = materialize(join_lookup(entries, shared_buckets, "bucket"))
    release_materialized(shared_buckets)
    return members


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node, size, shingles, parity``, filtering out texts with no bucket collisions during the scan.

    Each shingle flips one bit of ``parity``, so the Hamming distance between two parity bitmaps is a
    lower bound on the size of the sets' symmetric difference.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(get_texts(batch), config.shingle_words)
        n_bits = 64 * _PARITY_WORDS
        shingles = sets.values.view(np.int64)
        flip_counts = np.bincount(
            sets.owners * n_bits + shingles % n_bits, minlength=len(batch) * n_bits
        )
        parity = np.packbits(flip_counts % 2).view(np.int64).reshape(len(batch), -1)
        return {
            "size": sets.counts,
            "shingles": list_array(shingles, sets.offsets),
            "parity": list(parity),
        }

    candidate_texts = build_key_filter(nodes, ["row_key"])(texts).dropDuplicates(
        ["row_key"]
    )
    node_texts = candidate_texts.join(
        nodes.select("row_key", "node"), "row_key"
    ).select("node", "text")
    return with_computed_columns(
        node_texts,
        shingle_batch,
        "size bigint, shingles array<bigint>, parity array<bigint>",
        drop=["text"],
    )


def _confirm(
    pairs: DataFrame, sketches: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return materialized ``node, other, other_standing`` rows for the distinct ``pairs`` that meet the threshold.

    Pairs are prefiltered by their sketch estimate, then verified by exact Jaccard similarity on the full sets.
    """
    edge_cols = ("node", "other", "other_standing")
    size_cols = ("n_shingles", "other_n_shingles")

    def filter_by_estimate(batch: pa.RecordBatch) -> dict:
        registers = (
            bytes_and_offsets(batch[name])[0]
            .view(setsketch.REGISTER_DTYPE)
            .reshape(len(batch), -1)
            for name in ("registers", "other_registers")
        )
        likelihood = setsketch.JointLikelihood(
            *registers, *(batch[name].to_numpy() for name in size_cols)
        )
        mask = likelihood.may_reach(config.percent / 100, _ESTIMATE_FALSE_NEGATIVE_RATE)
        return {name: batch[name].filter(mask) for name in edge_cols}

    def join_node_attributes(edges: DataFrame, attributes: DataFrame) -> DataFrame:
        other_attributes = attributes.toDF(
            "other", *(f"other_{name}" for name in attributes.columns[1:])
        )
        return hot_keys.join(edges.join(attributes, "node"), other_attributes, "node")

    pairs = materialize(pairs.distinct())
    hot_keys = HotKeys(pairs, "other")
    sketched_pairs = join_node_attributes(
        pairs, sketches.select("node", "standing", "n_shingles", "registers")
    )
    size_filtered = sketched_pairs.where(
        100 * least(*size_cols) >= config.percent * greatest(*size_cols)
    )
    candidates = map_slices(
        size_filtered,
        filter_by_estimate,
        size_filtered.select(*edge_cols).schema,
        by="registers",
    )

    intersection_size = size(array_intersect("shingles", "other_shingles")).cast(
        "bigint"
    )
    is_similar = (100 + config.percent) * intersection_size >= config.percent * (
        col("size") + col("other_size")
    )
    verified = materialize(
        join_node_attributes(candidates, sets).where(is_similar).select(*edge_cols)
    )
    release_materialized(pairs)
    return verified


def _nodes_in_mixed_buckets(spokes: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Return ``node, camp`` for non-hub nodes that share a bucket with a non-hub node from another cluster."""
    bucket_flags = spokes.groupBy("bucket").agg(
        (F.min("camp.node") != F.max("camp.node")).alias("divided")
    )
    return (
        hot_buckets.join(spokes, bucket_flags.where("divided"), "node", "semi")
        .select("node", "camp")
        .distinct()
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index the shingles that could be the rarest one a node shares with a match in another cluster.

    With shingles ordered rarest first, the suffix starting at that shingle bounds the overlap, and
    therefore the size of the largest set the node could match (``largest_partner``). Shingles that occur
    in only one cluster are ignored, so a heavily edited copy has an empty prefix.
    """
    postings = sets.select(
        "node", col("camp.node").alias("leader"), explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("frequency"),
        (F.min("leader") != F.max("leader")).alias("crosses"),
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("frequency"), "shingle"))
        .cast("bigint")
    )
    cross_cluster_postings = HotKeys(postings, "shingle").join(
        postings, shingle_stats.where("crosses"), "node"
    )
    ranked_postings = cross_cluster_postings.withColumn("overlap", max_overlap)
    max_match_size = expr(f"overlap * {100 + percent} div {percent} - size").alias(
        "largest_partner"
    )
    prefixes = ranked_postings.join(sets.drop("shingles"), "node").where(
        f"100 * overlap >= {percent} * size"
    )
    return prefixes.select("shingle", "node", "camp", "size", max_match_size, "parity")


def _build_probes(prefixes: DataFrame) -> DataFrame:
    """Return each node's join keys (``offer``): a prefix shingle and an indexed set size within its size bounds.

    A node probes only higher-ranked clusters, and checks their set sizes first. This avoids joining the
    members of a large cluster to each other, or to nodes in other clusters that fail the size bounds.
    """
    key_stats = prefixes.groupBy("shingle", col("size").alias("other_size")).agg(
        F.max("camp").alias("best_camp"), F.max("largest_partner").alias("best_bound")
    )
    probes = (
        HotKeys(prefixes, "shingle")
        .join(prefixes, key_stats, "node")
        .where(
            "camp < best_camp AND other_size <= largest_partner AND size <= best_bound"
        )
    )
    return probes.select(
        struct("shingle", "other_size").alias("offer"), "node", "camp", "size", "parity"
    )


def _cross_cluster_candidates(
    probes: DataFrame, prefixes: DataFrame, percent: int
) -> DataFrame:
    """Return cross-cluster pairs that share a prefix shingle and pass both size bounds and the parity filter."""
    prefix_index = prefixes.toDF(
        "shingle", "other", "other_camp", "other_size", "other_bound", "other_parity"
    )
    prefix_index = prefix_index.withColumn("offer", struct("shingle", "other_size"))
    hamming_distance = " + ".join(
        f"bit_count(parity[{word}] ^ other_parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    parity_filter = f"{100 + percent} * ({hamming_distance}) <= {100 - percent} * (size + other_size)"
    pairs = HotKeys(probes, "offer").join(probes, prefix_index, "node")
    return pairs.where(
        f"camp < other_camp AND size <= other_bound AND {parity_filter}"
    ).select("node", "other")
