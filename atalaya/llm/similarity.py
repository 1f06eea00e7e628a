"""Compare word shingle sets within a task: filter candidates by sketch, then verify them exactly."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from atalaya.llm.batches import from_binary, sizes_to_offsets, run_start_mask, spans
from atalaya.llm.setsketch import REGISTER_DTYPE, SetSketch
from atalaya.llm.words import GOLDEN_RATIO_64, Words

SHINGLE_DTYPE = "<u8"

# Pairs whose estimate is up to this many standard errors below the threshold are still verified.
_TOLERANCE = 5.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Two sets are a candidate pair if they match in all registers of any LSH band. With the defaults, the
    false negative probability is below one in a million at the threshold, and far lower for more
    similar pairs. A lower ``percent`` needs narrower bands to keep the same recall.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_registers: int = 5

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.band_registers)

    @property
    def least_estimate(self) -> float:
        threshold = self.percent / 100
        return threshold - _TOLERANCE * math.sqrt(
            threshold * (1 - threshold) / self.sketch.registers
        )

    def reached(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given its intersection size and summed set sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, with per-text offsets.

    A text with fewer than ``shingle_words`` words has a single shingle of all its words. One with no words has none.
    """
    words = Words.of(texts)
    shingles = words.grams(shingle_words)
    is_valid = words.remaining >= shingle_words
    for word_count in range(1, shingle_words):
        if len(text_starts := words.offsets[:-1][words.counts == word_count]):
            shingles[text_starts], is_valid[text_starts] = (
                words.grams(word_count)[text_starts],
                True,
            )
    shingles = shingles[is_valid]
    offsets = sizes_to_offsets(is_valid)[words.offsets]
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[offsets < len(shingles)]] = True
    return shingles[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]


def compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute a 128-bit digest of each shingle set."""
    return pa.array(
        [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
    )


def isin_sorted(shingles: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, shingles), mode="clip")
        == shingles
    )


def decode_sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary(column, REGISTER_DTYPE)[0].reshape(len(column), -1)


def find_spanning_edges(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges connecting the components with near-duplicates across a tile's two sides.

    Each set on the ``probing`` side is compared with the sets on the other side that share a band with it
    and are not yet known to be in its component. Two sets that each probe in some tile are compared only once.
    """
    shingles, offsets = from_binary(tile["shingles"], SHINGLE_DTYPE)
    sizes = np.diff(offsets)
    sketches = decode_sketches(tile["registers"])
    band_weights = np.cumprod(np.full(config.band_registers, GOLDEN_RATIO_64))
    band_hashes = sketches.reshape(len(tile), config.bands, -1) @ band_weights
    nodes, is_probe, is_major = (
        tile[name].to_numpy() for name in ("node", "probing", "major")
    )
    roots = tile["component"].to_numpy().copy()
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            ~is_probe & (roots != roots[probe]) & (is_major | (nodes > nodes[probe]))
        )
        candidates = candidates[
            (band_hashes[candidates] == band_hashes[probe]).any(axis=1)
        ]
        estimates = config.sketch.jaccard(
            sketches[[probe]], sketches[candidates], sizes[[probe]], sizes[candidates]
        )
        candidates = candidates[estimates >= config.least_estimate]
        if not len(candidates):
            continue
        is_shared = isin_sorted(
            shingles[spans(offsets[candidates], sizes[candidates])],
            shingles[offsets[probe] : offsets[probe + 1]],
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matched_roots = np.unique(
            roots[
                candidates[
                    config.reached(intersection_sizes, sizes[probe] + sizes[candidates])
                ]
            ]
        )
        yield from ((int(roots[probe]), root) for root in matched_roots.tolist())
        roots[np.isin(roots, matched_roots)] = roots[probe]
