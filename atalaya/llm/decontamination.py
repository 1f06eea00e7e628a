"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al. 2006, Xiao et al. 2008).

Each window of a benchmark item is a set of positional shingles. A document that contains the required
fraction of them must contain one of the window's rarest shingles (its prefix), so only those are joined.
Each match gives a candidate position for the window. Length and position filters prune candidates that
don't fit, and the rest are verified by comparing the document's words with the window's.

The corpus is scanned twice, to count shingle frequencies and to extract probes, and is never shuffled. A
fixed-size Bloom filter drops nearly all of its shingles before the join, and the benchmark can be any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
)

from atalaya.filesystem import materialize
from atalaya.llm.batches import map_batches, sizes_to_offsets, spans, slice_text_batches
from atalaya.llm.rows import filter_by_verdicts, row_key
from atalaya.llm.words import SPACE_AND_PUNCTUATION, Words
from atalaya.operators.joins import lookup_join


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching benchmark passages.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. It matches
    where a document has ``percent`` of its shingles at the same relative positions: 100 requires an exact
    match, and lower values allow word substitutions. The Bloom filter has ``2 ** sieve_bits`` bits; its
    size affects only performance.
    """

    window_words: int = 10
    shingle_words: int = 3
    percent: int = 100
    sieve_bits: int = 26

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.window_words
            and 0 < self.percent <= 100
            and self.sieve_bits >= 6
        ):
            raise ValueError(
                "a shingle must fit into a window, percent lie in 1 to 100, and sieve_bits be 6 or more"
            )


@dataclass(frozen=True)
class _Sieve:
    """A single-hash Bloom filter over shingles, with no false negatives and few false positives."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame, config: ContaminationConfig) -> "_Sieve":
        """Build the filter from ``shingle`` and ``width`` rows. The driver collects at most one row per 64 bits."""
        bit_positions = shingles.selectExpr(
            f"shingle & {2**config.sieve_bits - 1} AS place"
        )
        blocks = bit_positions.groupBy(expr("place div 64 AS cell")).agg(
            expr("bit_or(shiftleft(1L, int(place % 64)))")
        )
        block_indices, masks = (
            column.to_numpy() for column in blocks.toArrow().columns
        )
        bits = np.zeros(2**config.sieve_bits // 64, "<i8")
        bits[block_indices] = masks
        return cls(
            bits.view(np.uint8),
            shingles.select(collect_set("width")).first()[0] or [config.shingle_words],
        )

    def sift(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and starting word indices of the shingles that pass the filter, ordered by index."""
        hashes, starts = [], []
        for width in self.widths:
            shingles = words.grams(width).view(np.int64)
            bit_positions = shingles & (8 * len(self.bits) - 1)
            candidates = np.flatnonzero(self.bits[bit_positions >> 3])
            is_match = (
                self.bits[bit_positions[candidates] >> 3]
                >> (bit_positions[candidates] & 7)
                & 1
                == 1
            ) & (words.remaining[candidates] >= width)
            hashes.append(shingles[candidates[is_match]])
            starts.append(candidates[is_match])
        order = np.argsort(np.concatenate(starts))
        return np.concatenate(hashes)[order], np.concatenate(starts)[order]


def _to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _build_window_shingles(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return a row per shingle of each distinct window: ``item_id``, ``words``, ``width``, ``offset``, ``shingle``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"], SPACE_AND_PUNCTUATION)
            size = np.minimum(words.counts, config.window_words)[words.owners]
            width = np.minimum(size, config.shingle_words)
            shingles_by_width = np.stack(
                [words.grams(i + 1) for i in range(config.shingle_words)]
            )
            shingles = shingles_by_width[width - 1, np.arange(len(width))].view(
                np.int64
            )
            starts = np.flatnonzero(words.remaining >= size)
            size, width = size[starts], width[starts]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(words.owners[starts]),
                    "words": _to_list_array(
                        sizes_to_offsets(size), words.spelled(spans(starts, size))
                    ),
                    "width": width.astype(np.int32),
                    "shingles": _to_list_array(
                        sizes_to_offsets(size - width + 1),
                        shingles[spans(starts, size - width + 1)],
                    ),
                }
            )

    items = benchmark.select(col("item_id").cast("string"), "text")
    windows = map_batches(
        items,
        extract_windows,
        "item_id string, words array<binary>, width int, shingles array<long>",
    )
    return windows.distinct().selectExpr(
        "item_id", "words", "width", "posexplode(shingles) AS (offset, shingle)"
    )


def _count_corpus_shingles(docs: DataFrame, bloom_filter: _Sieve) -> DataFrame:
    """Count the corpus-wide occurrences (``uses``) of each ``shingle`` that passes the Bloom filter."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, _ = broadcast_filter.value.sift(
                Words.of(batch["text"], SPACE_AND_PUNCTUATION)
            )
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "uses"]
            )

    counts = map_batches(docs.select("text"), count_shingles, "shingle long, uses long")
    return materialize(counts.groupBy("shingle").agg(F.sum("uses").alias("uses")))


def _select_prefix_shingles(
    shingles: DataFrame, counts: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Select each window's rarest shingles, one more than the number a match is allowed to miss."""
    rarest_first = Window.partitionBy("item_id", "words").orderBy(
        asc_nulls_first("uses"), "shingle", "offset"
    )
    ranked = (
        lookup_join(shingles, counts, ["shingle"], "left")
        .withColumn("set_size", F.size("words") - col("width") + 1)
        .withColumn("required", expr(f"(set_size * {config.percent} + 99) div 100"))
        .withColumn("rank", row_number().over(rarest_first))
    )
    return materialize(
        ranked.filter("rank <= set_size - required + 1 AND uses > 0").drop(
            "rank", "uses"
        )
    )


def _extract_probe_shingles(
    docs: DataFrame, bloom_filter: _Sieve, config: ContaminationConfig
) -> DataFrame:
    """Return each row's ``n_words`` and ``probes``: the shingles that pass the filter, with their context words."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"], SPACE_AND_PUNCTUATION)
            shingles, starts = broadcast_filter.value.sift(words)
            position = starts - words.offsets[words.owners[starts]]
            words_before = np.minimum(
                position, config.window_words - config.shingle_words
            )
            context_size = words_before + np.minimum(
                words.remaining[starts], config.window_words
            )
            context = _to_list_array(
                sizes_to_offsets(context_size),
                words.spelled(spans(starts - words_before, context_size)),
            )
            fields = {
                "shingle": shingles,
                "position": position,
                "before": words_before,
                "context": context,
            }
            probes = _to_list_array(
                np.searchsorted(starts, words.offsets),
                pa.record_batch(fields).to_struct_array(),
            )
            yield pa.record_batch(
                {"row_key": batch["row_key"], "n_words": words.counts, "probes": probes}
            )

    schema = """row_key struct<doc_id: long, hash: long>, n_words long,
        probes array<struct<shingle: long, position: long, before: long, context: array<binary>>>"""
    doc_probes = map_batches(docs.select(row_key(), "text"), extract_probes, schema)
    return materialize(doc_probes.withColumn("row_no", monotonically_increasing_id()))


def _find_window_matches(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``row_no``, ``item_id`` and the word ``span`` of every verified window match."""
    candidates = lookup_join(
        doc_probes.selectExpr("row_no", "n_words", "inline(probes)"),
        prefixes,
        ["shingle"],
    )
    in_bounds = candidates.filter("size(words) <= n_words").filter(
        "position - offset BETWEEN 0 AND n_words - size(words)"
    )
    match_predicate = (
        "n -> slice(words, n, width) = slice(context, int(before - offset + n), width)"
    )
    verified = in_bounds.filter(
        f"size(filter(sequence(1, set_size), {match_predicate})) >= required"
    )
    span_expr = "named_struct('start', position - offset, 'stop', position - offset + size(words)) AS span"
    return verified.selectExpr("row_no", "item_id", span_expr)


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    shingles = materialize(_build_window_shingles(benchmark, config))
    prefixes = _select_prefix_shingles(
        shingles, _count_corpus_shingles(docs, _Sieve.of(shingles, config)), config
    )
    doc_probes = _extract_probe_shingles(docs, _Sieve.of(prefixes, config), config)
    matches = (
        _find_window_matches(doc_probes, prefixes)
        .groupBy("row_no")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_set("span")).alias("spans"),
        )
    )
    covered_words_expr = """
        aggregate(spans, named_struct('words', 0L, 'reach', 0L),
                  (so_far, span) -> named_struct(
                      'words', so_far.words + greatest(span.stop - greatest(span.start, so_far.reach), 0),
                      'reach', greatest(span.stop, so_far.reach))).words"""
    return doc_probes.join(matches, "row_no", "left").selectExpr(
        "row_key.doc_id",
        "n_words",
        f"zeroifnull({covered_words_expr}) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
        "spans IS NOT NULL AS contaminated",
        "row_key",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each row.

    ``benchmark`` must have ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lowercased. ``spans`` holds the window matches as zero-based word positions
    with an exclusive ``stop``; ``n_hit`` counts the words covered by any span; ``item_ids`` holds the
    distinct ids of the matched items, as sorted strings.

    A null or empty text has no words, in either input. Texts are never truncated. An item with a null id
    still flags contamination but isn't listed, and duplicate items count once. Each row is evaluated
    independently, even if its id is null or duplicated. Other columns are ignored. An empty benchmark
    flags no rows, and an empty ``docs`` gives an empty result.
    """
    return _compute_contamination(docs, benchmark, config).drop("row_key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags and return the rest unchanged."""
    contaminated = _compute_contamination(docs, benchmark, config).filter(
        "contaminated"
    )
    return filter_by_verdicts(
        docs, contaminated.select("row_key", lit(False).alias("kept"))
    )
