"""Store a corpus as blocks of dictionary-encoded words, so a model is queried once per distinct word per block."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from atalaya.filesystem import materialize
from atalaya.llm.batches import map_batches, slice_text_batches
from atalaya.llm.words import Words

# End-of-document token. It is also the context for the next document's first word.
END = np.uint64(0)

_BLOCK_SCHEMA = "size long, doc_ids array<long>, learn array<boolean>, lengths array<long>, words binary, tokens binary"


def _encode_block(
    metadata_batches: list[pa.RecordBatch], hashes: list[np.ndarray]
) -> pa.RecordBatch:
    tokens, vocabulary = pd.factorize(np.concatenate(hashes))
    byte_planes = tokens.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    metadata = pa.concat_batches(metadata_batches)
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(metadata)], metadata[name])
        for name in metadata.column_names
    }
    binary_columns = {
        "words": [vocabulary.tobytes()],
        "tokens": [zstandard.compress(byte_planes, 1)],
    }
    return pa.record_batch({"size": [len(tokens)], **list_columns, **binary_columns})


def build_token_blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """Encode rows of ``doc_id``, ``learn`` and ``text`` into materialized blocks of whole documents."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        metadata_batches, hashes = [], []
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            hashes.append(np.insert(words.hashes, words.offsets[1:], END))
            columns = {
                "doc_ids": batch["doc_id"],
                "learn": batch["learn"],
                "lengths": words.counts + 1,
            }
            # Concatenation copies the columns so that they don't keep the batch's texts in memory.
            metadata_batches.append(pa.concat_batches([pa.record_batch(columns)]))
            if sum(map(len, hashes)) >= block_tokens:
                yield _encode_block(metadata_batches, hashes)
                metadata_batches, hashes = [], []
        if metadata_batches:
            yield _encode_block(metadata_batches, hashes)

    blocks = map_batches(docs, encode, _BLOCK_SCHEMA)
    return materialize(blocks.withColumn("address", monotonically_increasing_id()))


class TokenBlock:
    """A decoded row of :func:`build_token_blocks`. ``tokens`` are indices into ``words``, its distinct word hashes."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, index: int = 0):
        self.address = rows["address"][index].as_py()
        self.doc_ids = rows["doc_ids"][index].values
        self.learn = rows["learn"][index].values
        self.lengths = rows["lengths"][index].values.to_numpy()
        self.words = np.frombuffer(rows["words"][index].as_py(), "<u8")
        byte_planes = np.frombuffer(
            zstandard.decompress(rows["tokens"][index].as_buffer()), np.uint8
        )
        self.tokens = np.column_stack(byte_planes.reshape(4, -1)).view("<u4").ravel()

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The context and word of each distinct bigram, and the index of the bigram ending at each token."""
        keys, bigram_indices = np.unique(
            np.roll(self.tokens, 1).astype(np.int64) << 32 | self.tokens,
            return_inverse=True,
        )
        return keys >> 32, keys & 0xFFFFFFFF, bigram_indices

    def training_counts(self, ids: np.ndarray, num_ids: int) -> np.ndarray:
        """Count the occurrences of each of ``num_ids`` ids in the training documents, given one id per token."""
        train_mask = np.repeat(self.learn.to_numpy(zero_copy_only=False), self.lengths)
        return np.bincount(ids[train_mask], minlength=num_ids)
