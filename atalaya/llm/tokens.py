"""Tokenize documents and split their token ids into pieces that fit in a training sequence."""

from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from atalaya.llm.batches import (
    from_binary,
    map_batches,
    sizes_to_offsets,
    offsets_to_segment_ids,
    spans,
    slice_text_batches,
    to_binary,
)
from atalaya.llm.words import Words

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_TOKEN_ID_DTYPE = "<u4"
_SLICE_BYTES = 2**20
_CACHE_BYTES = 64 * 2**20
_WORDS_PER_CALL = 256
_WORD_MARK = "\x01"


class TextEncoder:
    """Encodes texts with a ``tokenizers`` definition. It is broadcast, so each worker builds its tokenizer once."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text) for text in texts]
        return np.fromiter(
            chain.from_iterable(encoded), _TOKEN_ID_DTYPE
        ), sizes_to_offsets([len(ids) for ids in encoded])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, with per-text offsets."""
        return self._encode_each(texts.to_pylist())


class WordEncoder(TextEncoder):
    """Encodes each distinct word once using a size-bounded cache. Requires a tokenizer that drops whitespace.

    The cache is keyed by the sorted 64-bit word ``hashes``. ``numbers`` maps each hash to its segment
    of ``ids``.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids, self.offsets = np.empty(0, _TOKEN_ID_DTYPE), np.zeros(1, np.int64)

    @cached_property
    def mark_ids(self) -> list[int]:
        return self._ids(_WORD_MARK)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one tokenizer call with a separator after each, which is much cheaper than a call per word."""
        ids = np.array(self._ids(f" {_WORD_MARK} ".join([*words, ""])), _TOKEN_ID_DTYPE)
        separator_indices = (
            np.flatnonzero(ids == self.mark_ids[0]) if len(self.mark_ids) == 1 else []
        )
        if len(separator_indices) != len(words):
            return self._encode_each(words)
        return np.delete(ids, separator_indices), np.concatenate(
            [[0], separator_indices - np.arange(len(separator_indices))]
        )

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = [
            self._encode_words(list(batch)) for batch in batched(words, _WORDS_PER_CALL)
        ]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in encoded])
        insert_indices = np.searchsorted(self.hashes, hashes)
        self.numbers = np.insert(
            self.numbers, insert_indices, len(self.hashes) + np.arange(len(hashes))
        )
        self.hashes = np.insert(self.hashes, insert_indices, hashes)
        self.offsets = np.concatenate([self.offsets, len(self.ids) + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in encoded)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            sum(
                array.nbytes
                for array in (self.hashes, self.numbers, self.ids, self.offsets)
            )
            > _CACHE_BYTES
        ):
            self._forget()
        words = Words.of(texts, fold_case=False)
        word_codes, hashes = pd.factorize(words.hashes, sort=True)
        representative_indices = np.empty(len(hashes), np.int64)
        representative_indices[word_codes] = np.arange(len(word_codes))
        is_cache_miss = np.searchsorted(self.hashes, hashes) == np.searchsorted(
            self.hashes, hashes, side="right"
        )
        if is_cache_miss.any():
            self._learn(
                hashes[is_cache_miss],
                words.spelled(representative_indices[is_cache_miss])
                .cast(pa.string())
                .to_numpy(False)
                .tolist(),
            )
        cache_indices = self.numbers[np.searchsorted(self.hashes, hashes)]
        starts = self.offsets[cache_indices]
        sizes = self.offsets[cache_indices + 1] - self.offsets[cache_indices]
        ids_by_word = to_binary(self.ids[spans(starts, sizes)], sizes_to_offsets(sizes))
        ids, word_offsets = from_binary(ids_by_word.take(word_codes), _TOKEN_ID_DTYPE)
        return ids, word_offsets[words.offsets]


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_piece_tokens: int,
    eos_id: int,
    drops_white_space: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the ids into rows of at most ``max_piece_tokens``.

    Each row has ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``, and
    ``ids`` as little-endian unsigned 32-bit integers. Only a document's last piece can be shorter.
    Set ``drops_white_space`` if the tokenizer encodes each word independently of its context, which
    enables a much faster path that produces the same ids.

    A null or empty text yields one piece containing only ``eos_id``. Rows are tokenized independently,
    even with null or duplicate ids. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    definition = Tokenizer.from_file(tokenizer_path).to_str()
    encoder = docs.sparkSession.sparkContext.broadcast(
        (WordEncoder if drops_white_space else TextEncoder)(definition)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids, offsets = encoder.value.encode(batch["text"].fill_null(""))
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = sizes_to_offsets(-(-doc_lengths // max_piece_tokens))
            doc_indices = offsets_to_segment_ids(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            piece_lengths = np.minimum(
                max_piece_tokens,
                doc_lengths[doc_indices] - piece_indices * max_piece_tokens,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_piece_tokens,
                    "length": piece_lengths,
                    "ids": to_binary(ids, sizes_to_offsets(piece_lengths)),
                }
            )

    return map_batches(
        docs.select(col("doc_id").cast("long"), make_valid_utf8("text").alias("text")),
        tokenize_batches,
        PIECE_SCHEMA,
    )
