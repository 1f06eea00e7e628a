"""Vectorized tokenization and 64-bit word hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from atalaya.llm.batches import (
    from_binary,
    sizes_to_offsets,
    offsets_to_segment_ids,
    spans,
    to_binary,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SPACE_AND_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 that decorrelates similar inputs."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def _hash_words(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks. ``data`` needs at least 7 bytes of padding after the last range."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_indices = np.flatnonzero(sizes > 8)
    if len(long_indices):
        extra_blocks = (sizes[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_blocks)
        byte_offsets = 8 * spans(np.ones_like(extra_blocks), extra_blocks)
        blocks = (
            uint64_view[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(blocks - byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(extra_blocks)[:-1],
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts in flat arrays. The words of text ``i`` span ``offsets[i]:offsets[i + 1]``.

    Words are compared by their bytes in ``folded``, which by default is ``data`` with ASCII letters lowercased.
    """

    data: bytes
    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True
    ) -> "Words":
        """Tokenize texts on runs of ASCII ``separators``, which must include the space. Nulls yield no words."""
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        content, text_offsets = from_binary(padded_texts, "u1")
        data = b"".join([b" ", content.data, b" " * 7])
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            data.lower() if fold_case else data,
            starts,
            ends,
            np.searchsorted(starts, text_offsets + 1),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return _hash_words(self.folded, self.starts, self.ends - self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the ``folded`` bytes of the words at ``indices``."""
        bounds = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        separators_and_words = to_binary(np.frombuffer(self.folded, np.uint8), bounds)
        return separators_and_words.take(2 * indices + 1)

    def grams(self, n: int, token_hashes: np.ndarray | None = None) -> np.ndarray:
        """Hash the n-gram starting at each word, using ``token_hashes`` instead of the word hashes if given.

        The hash is invalid wherever :attr:`remaining` is less than ``n``.
        """
        token_hashes = self.hashes if token_hashes is None else token_hashes
        hashes = token_hashes + np.uint64(n)
        for shift in range(1, n):
            hashes *= _MIX_MULTIPLIERS[1]
            hashes[:-shift] += token_hashes[shift:]
        return mix64(hashes)
