"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Pieces are randomly partitioned into leaf groups of bounded size, each packed with best-fit decreasing.
Nearly full bins are finalized. Underfilled bins are promoted to the parent group and repacked as
single items, repeating up to the root. Packing uses only lengths; token ids are joined back at the end.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from atalaya.filesystem import materialize
from atalaya.llm.batches import add_package_to_worker_path
from atalaya.llm.rows import with_random_keys

_PLACEMENT_SCHEMA = "row_no long, ticket long, length long, bin long, offset long, group long, final boolean"
_BIN_BITS = 32


@dataclass(frozen=True)
class PackingTreeConfig:
    """Packing tree settings: pieces per leaf, children per parent, and the fill ratio that finalizes a bin."""

    leaf_pieces: int = 100_000
    fan_in: int = 8
    nearly_full: float = 0.99


def pack_best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return each item's bin id and offset."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    bins, offsets, num_bins = [], [], 0
    for size in sizes:
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def _pack_group(
    pieces: pa.Table,
    node_id: int,
    capacity: int,
    config: PackingTreeConfig,
    is_root: bool,
) -> pa.Table:
    """Repack a group's bins into new bins for this tree node, treating each input bin as one item."""
    pieces = pieces.sort_by("ticket")
    lengths = pieces["length"].to_numpy()
    _, first_piece_idx, item_idx = np.unique(
        pieces["bin"].to_numpy(), return_index=True, return_inverse=True
    )
    sizes = np.bincount(item_idx, lengths).astype(np.int64)
    largest_first = np.lexsort((first_piece_idx, -sizes))
    item_bins = np.empty_like(sizes)
    item_offsets = np.empty_like(sizes)
    item_bins[largest_first], item_offsets[largest_first] = pack_best_fit(
        sizes[largest_first].tolist(), capacity
    )

    # Promote the emptiest bins, which gain most from repacking. Cap promotions to keep the parent leaf-sized.
    bins = item_bins[item_idx]
    bin_sizes = np.bincount(bins, lengths)
    emptiest_first = np.argsort(bin_sizes, kind="stable")
    piece_counts = np.bincount(bins)[emptiest_first]
    within_quota = (
        np.cumsum(piece_counts) - piece_counts < config.leaf_pieces / config.fan_in
    )
    is_final = np.ones(len(bin_sizes), bool)
    if not is_root:
        is_final[
            emptiest_first[
                within_quota
                & (bin_sizes[emptiest_first] < config.nearly_full * capacity)
            ]
        ] = False
    return pa.table(
        {
            "row_no": pieces["row_no"],
            "ticket": pieces["ticket"],
            "length": lengths,
            "bin": (node_id << _BIN_BITS) + bins,
            "offset": pieces["offset"].to_numpy() + item_offsets[item_idx],
            "group": pieces["group"].to_numpy() // config.fan_in,
            "final": is_final[bins],
        }
    )


def _pack_level(
    placements_df: DataFrame,
    first_node_id: int,
    capacity: int,
    config: PackingTreeConfig,
    is_root: bool,
) -> DataFrame:
    def pack(pieces: pa.Table) -> pa.Table:
        return _pack_group(
            pieces,
            first_node_id + pieces["group"][0].as_py(),
            capacity,
            config,
            is_root,
        )

    return materialize(
        placements_df.groupBy("group").applyInArrow(pack, _PLACEMENT_SCHEMA)
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    config: PackingTreeConfig = PackingTreeConfig(),
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding each row's ``sequence_id`` and ``offset``.

    Pieces are never split, and each sequence is filled contiguously from offset 0. Ties in length are
    broken by a hash of ``keys``, so the result is independent of input partitioning. Rows with null keys
    and duplicate rows are each placed separately. A null length is treated as 0; a length that is
    negative or exceeds ``capacity`` raises ``ValueError``. Existing ``sequence_id`` and ``offset``
    columns are replaced. Empty input returns an empty DataFrame.
    """
    if config.fan_in < 2:
        raise ValueError("a parent needs at least two children")
    add_package_to_worker_path(pieces_df.sparkSession)
    keyed_df = with_random_keys(
        materialize(pieces_df.drop("sequence_id", "offset")), keys, seed=0
    )
    length = zeroifnull(col("record.length").cast("long"))
    items_df = materialize(
        keyed_df.withColumns(
            {"row_no": monotonically_increasing_id(), "length": length}
        )
    )
    num_pieces, num_invalid = items_df.select(
        count("*"), count_if(~col("length").between(0, capacity))
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}")

    num_groups = max(1, math.ceil(num_pieces / config.leaf_pieces))
    first_node_id = 0
    pending_df = items_df.selectExpr(
        "row_no",
        "ticket",
        "length",
        "row_no AS bin",
        "0L AS offset",
        f"pmod(ticket, {num_groups}) AS group",
    )
    finalized_dfs = []
    while True:
        packed_df = _pack_level(
            pending_df, first_node_id, capacity, config, is_root=num_groups == 1
        )
        finalized_dfs.append(
            packed_df.filter("final").select("row_no", "bin", "offset")
        )
        if num_groups == 1:
            break
        pending_df = packed_df.filter("NOT final")
        first_node_id = first_node_id + num_groups
        num_groups = math.ceil(num_groups / config.fan_in)
    placements_df = reduce(DataFrame.unionByName, finalized_dfs)
    return items_df.join(placements_df, "row_no").select(
        "record.*", col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
