"""Near-duplicate detection using LSH on SetSketch registers, likelihood estimates and verification on full sets.

Shingle sets that match in a band share a bucket. Buckets are never capped or expanded into all pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is verified against the bucket pivot with the highest estimated similarity. This resolves a
   near-duplicate cluster of any size with one comparison per member.
3. Some buckets still contain several connected components, mostly because of boilerplate. A node is pruned
   from them if too many of its shingles are exclusive to its own component; this bound is exact.
4. The remaining nodes are compared in tiles of bounded size, which emit only edges that merge two components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from atalaya.filesystem import materialize
from atalaya.llm.batches import (
    make_arrow_udf,
    split_ranges_by_size,
    from_binary,
    map_batches,
    slice_text_batches,
    to_binary,
)
from atalaya.llm.components import find_numeric_components, with_component
from atalaya.llm.parcels import MESSAGE_SCHEMA, Inbox, build_messages, deliver, records
from atalaya.llm.rows import filter_by_verdicts, id_key, row_key, select_texts_by_ids
from atalaya.llm.similarity import (
    SHINGLE_DTYPE,
    SimilarityConfig,
    isin_sorted,
    compute_set_digests,
    build_shingle_sets,
    decode_sketches,
    find_spanning_edges,
)
from atalaya.operators.groups import first_per_key
from atalaya.operators.joins import broadcast_if_small, lookup_join, salted_join

_OCCURRENCE_DTYPE = np.dtype(
    [("shingle", SHINGLE_DTYPE), ("node", "<i8"), ("component", "<i8")]
)
_MAX_OCCURRENCES_PER_BATCH = 64
_MULTIPLE_COMPONENTS = -1
# Fixed overhead added to each set's shingle count when sizing tiles. It bounds the number of sets per tile.
_SET_WEIGHT = 500


def _sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, set size, sketch and ``node``: the smallest ``row_no`` with the same non-empty set."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], config.shingle_words)
            registers = config.sketch.of_sets(shingles, offsets)
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_shingles": np.diff(offsets),
                    "digest": compute_set_digests(shingles, offsets),
                    "registers": to_binary(
                        registers, np.arange(len(offsets)) * registers.shape[1]
                    ),
                }
            )

    schema = "row_key struct<doc_id: long, hash: long>, n_shingles long, digest binary, registers binary"
    sketches = map_batches(docs.select(row_key(), "text"), compute_sketches, schema)
    rows = materialize(
        sketches.select(
            "*", "row_key.doc_id", monotonically_increasing_id().alias("row_no")
        )
    )
    digest_groups = (
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(expr("min(row_no) AS node"), expr("count(*) n"))
    )
    rows = lookup_join(
        rows, materialize(digest_groups.filter("n > 1").drop("n")), ["digest"], "left"
    )
    return rows.withColumn("node", coalesce("node", "row_no"))


def _find_lsh_bucket_members(
    sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` (the bucket's smallest node) for buckets with two or more nodes."""
    band_bytes = 2 * config.band_registers
    band_hashes = (
        f"xxhash64({band}, substring(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(config.bands)
    )
    members = sketches.selectExpr(
        "node", f"explode(array({', '.join(band_hashes)})) AS bucket"
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    return materialize(
        lookup_join(members, materialize(buckets.filter("n > 1").drop("n")), ["bucket"])
    )


def _with_shingles(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add the full shingle sets. Recomputing them from these nodes' texts is cheaper than storing every set."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, offsets = build_shingle_sets(batch["text"], config.shingle_words)
            yield pa.record_batch(
                {
                    "digest": compute_set_digests(shingles, offsets),
                    "shingles": to_binary(shingles, offsets),
                }
            )

    shingle_sets = map_batches(
        select_texts_by_ids(docs, sketches.select(id_key())),
        compute_shingles,
        "digest binary, shingles binary",
    )
    joined = first_per_key(shingle_sets, ["digest"], "digest").join(sketches, "digest")
    return materialize(joined.select("node", "n_shingles", "registers", "shingles"))


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return at most one verified edge per node, to the pivot with the highest estimated Jaccard similarity."""

    def estimate_jaccard(
        left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array
    ) -> pa.Array:
        sizes = left_size.to_numpy(), right_size.to_numpy()
        return pa.array(
            config.sketch.jaccard(decode_sketches(left), decode_sketches(right), *sizes)
        )

    def verify_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = (
            [np.frombuffer(value.as_py(), SHINGLE_DTYPE) for value in pair]
            for pair in zip(left, right)
        )
        return pa.array(
            [
                config.reached(isin_sorted(a, b).sum(), len(a) + len(b))
                for a, b in pairs
            ],
            pa.bool_(),
        )

    def with_pair_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        nodes = shingle_sets.select("node", *columns)
        pivots = nodes.toDF("pivot", *(f"pivot_{name}" for name in columns))
        return salted_join(pairs, pivots, ["pivot"]).join(nodes, "node")

    spark = members.sparkSession
    pairs = members.filter("node != pivot").select("node", "pivot").distinct()
    scored_pairs = with_pair_columns(pairs, "registers", "n_shingles").withColumn(
        "estimate",
        make_arrow_udf(spark, estimate_jaccard, "double")(
            "registers", "pivot_registers", "n_shingles", "pivot_n_shingles"
        ),
    )
    best_pivots = scored_pairs.groupBy("node").agg(
        max_by("pivot", "estimate").alias("pivot"), F.max("estimate").alias("best")
    )
    candidate_pairs = materialize(
        best_pivots.filter(col("best") >= config.least_estimate).drop("best")
    )
    is_verified = make_arrow_udf(spark, verify_pairs, "boolean")(
        "shingles", "pivot_shingles"
    )
    return (
        with_pair_columns(candidate_pairs, "shingles")
        .filter(is_verified)
        .select("node", "pivot")
    )


def _count_exclusive_shingles(
    shingle_sets: DataFrame, n_shards: int, batch_shingles: int
) -> DataFrame:
    """Return a lower bound (``private``) on how many shingles of each ``node`` occur in no other input component.

    A shingle that is frequent within a batch is emitted once and marked as shared, so neither
    boilerplate nor a very large component creates a hot key.
    """

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_ranges_by_size(
                batch["n_shingles"].to_numpy(), batch_shingles
            ):
                batch_slice = batch[start:stop]
                shingles, offsets = from_binary(batch_slice["shingles"], SHINGLE_DTYPE)
                owner_ids = (
                    np.repeat(batch_slice[name].to_numpy(), np.diff(offsets))
                    for name in ("node", "component")
                )
                unique_shingles, shingle_idx, counts = np.unique(
                    shingles, return_inverse=True, return_counts=True
                )
                is_frequent = counts > _MAX_OCCURRENCES_PER_BATCH
                rare_occurrences = records(_OCCURRENCE_DTYPE, shingles, *owner_ids)[
                    ~is_frequent[shingle_idx]
                ]
                occurrences = np.concatenate(
                    [
                        rare_occurrences,
                        records(
                            _OCCURRENCE_DTYPE,
                            unique_shingles[is_frequent],
                            _MULTIPLE_COMPONENTS,
                            _MULTIPLE_COMPONENTS,
                        ),
                    ]
                )
                yield from build_messages(
                    "uses", occurrences, occurrences["shingle"] % n_shards, 0
                ).to_batches()

    def count_exclusive(inbox: Inbox) -> Iterator[pa.Table]:
        occurrences = inbox.values("uses", _OCCURRENCE_DTYPE)
        unique_shingles, shingle_idx = np.unique(
            occurrences["shingle"], return_inverse=True
        )
        reference_component = np.empty(len(unique_shingles), np.int64)
        reference_component[shingle_idx] = occurrences["component"]
        is_shared = (
            np.bincount(
                shingle_idx,
                occurrences["component"] != reference_component[shingle_idx],
            )
            > 0
        )
        nodes, exclusive_counts = np.unique(
            occurrences["node"][~is_shared[shingle_idx]], return_counts=True
        )
        yield pa.table({"node": nodes, "private": exclusive_counts})

    messages = map_batches(
        shingle_sets.select("node", "component", "n_shingles", "shingles"),
        emit_occurrences,
        MESSAGE_SCHEMA,
    )
    counts = deliver(messages, n_shards, count_exclusive, "node long, private long")
    return counts.groupBy("node").agg(F.sum("private").alias("private"))


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with the smallest component id as ``first``."""
    component_ranges = members.groupBy("bucket").agg(
        F.min("component").alias("first"), F.max("component").alias("last")
    )
    return materialize(
        salted_join(
            members, component_ranges.filter("first != last").drop("last"), ["bucket"]
        )
    )


def _assign_tiles(
    shingle_sets: DataFrame, families: DataFrame, tile_shingles: int
) -> DataFrame:
    """Partition each family (components connected through shared buckets) into a grid of tiles.

    Every set is assigned to one grid column. Sets outside the family's largest (``major``) component
    also probe from one grid row, so members of that component are never compared with each other.
    """
    weights = shingle_sets.groupBy("component").agg(
        F.sum(col("n_shingles") + _SET_WEIGHT).alias("weight")
    )
    weights = weights.join(families.toDF("component", "family"), "component")
    grids = weights.groupBy("family").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("rows"),
        ceil(F.sum("weight") / tile_shingles).alias("columns"),
    )
    sets_with_grid = lookup_join(
        shingle_sets, materialize(weights.join(grids, "family")), ["component"]
    )
    common_cols = [
        "family",
        "node",
        "component",
        "registers",
        "shingles",
        "component = largest AS major",
    ]
    build_side = sets_with_grid.selectExpr(
        *common_cols,
        "false AS probing",
        "explode(sequence(0, rows - 1)) AS y",
        "pmod(xxhash64(node), columns) AS x",
    )
    probe_side = sets_with_grid.filter("component != largest").selectExpr(
        *common_cols,
        "true AS probing",
        "pmod(xxhash64(node), rows) AS y",
        "explode(sequence(0, columns - 1)) AS x",
    )
    return build_side.unionByName(probe_side)


def _find_remaining_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Find edges between components that share a bucket and contain near duplicates the pivot pass missed."""
    unresolved = _filter_multi_component_buckets(members).drop("first")
    nodes = materialize(unresolved.select("node", "component").distinct())
    shingle_sets = shingle_sets.join(broadcast_if_small(nodes), "node")
    n_shards = (
        1 + (shingle_sets.select(F.sum("n_shingles")).first()[0] or 0) // tile_shingles
    )
    sets_with_counts = shingle_sets.join(
        _count_exclusive_shingles(shingle_sets, n_shards, tile_shingles), "node", "left"
    )
    can_meet_threshold = (
        f"100 * (n_shingles - zeroifnull(private)) >= {config.percent} * n_shingles"
    )
    candidates = materialize(sets_with_counts.filter(can_meet_threshold))
    candidate_members = _filter_multi_component_buckets(
        unresolved.join(candidates, "node", "semi")
    )
    families = find_numeric_components(
        candidate_members.select("component", "first").distinct(), tile_shingles
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(list(find_spanning_edges(tile, config)), np.int64).reshape(
            -1, 2
        )
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    tiles = _assign_tiles(candidates, families, tile_shingles)
    return tiles.groupBy("family", "y", "x").applyInArrow(
        find_tile_edges, "one long, other long"
    )


def _cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    rows = _sketch_documents(docs, config)
    distinct_sets = rows.filter("node = row_no AND n_shingles > 0")
    members = _find_lsh_bucket_members(distinct_sets, config)
    candidates = materialize(
        distinct_sets.join(members.select("node").distinct(), "node", "semi")
    )
    shingle_sets = _with_shingles(docs, candidates, config)
    pivot_components = find_numeric_components(
        _find_pivot_edges(members, shingle_sets, config), tile_shingles
    )
    labelled_members = with_component(members.drop("pivot"), "node", pivot_components)
    merged_components = find_numeric_components(
        _find_remaining_edges(labelled_members, shingle_sets, config, tile_shingles),
        tile_shingles,
    )

    rows = rows.select("row_key", "doc_id", "row_no", "n_shingles", "node")
    rows = materialize(
        with_component(
            with_component(rows, "node", pivot_components),
            "component",
            merged_components,
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "row_no")
    groups = rows.groupBy("component").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("size")
    )
    canonical = coalesce("keeper", sort_key)
    return lookup_join(
        rows, materialize(groups.filter("size > 1")), ["component"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        canonical["doc_id"].alias("component_id"),
        (canonical["row_no"] == col("row_no")).alias("kept"),
        coalesce("size", lit(1)).alias("group_size"),
        "row_key",
    )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size`` for each row.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. Transitively connected near duplicates
    form a group, in which exactly one row is kept: the one with the smallest ``doc_id``, reported as
    ``component_id``. Each task holds about twice ``tile_shingles`` shingles, or as many edge endpoints.

    A text that is null or has no words forms its own group. Texts are never truncated. Null ids sort last.
    Among tied rows, including fully identical ones, one is kept. Sharing an id does not connect dissimilar
    texts. Other columns are ignored. An empty input gives an empty result.
    """
    return _cluster_near_duplicates(docs, config, tile_shingles).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 2**20,
) -> DataFrame:
    """Return the original rows that :func:`find_near_duplicates` keeps."""
    return filter_by_verdicts(
        docs,
        _cluster_near_duplicates(docs, config, tile_shingles).filter("group_size > 1"),
    )
