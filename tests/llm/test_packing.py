"""Tests for tokenization and sequence packing, checked against the reference tokenizer and naive best-fit packing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from atalaya.llm.packing import (
    PackingTreeConfig,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from atalaya.llm.queries import TOKENIZER_FILE, packed_sequences
from atalaya.llm.tokens import WordEncoder, tokenize_pieces
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import read_table_records


def get_tokenizer_path(file_name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def expected_pieces(rows, max_length, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            yield doc_id, piece_index, start, len(
                token_ids[start : start + max_length]
            ), token_ids[start : start + max_length].tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that every sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    sizes = random.Random(0).choices(range(1, 101), k=500)
    bin_loads = defaultdict(int)
    for size, bin_id, offset in zip(sizes, *pack_best_fit(sizes, 100)):
        assert (
            offset
            == max(
                (load for load in bin_loads.values() if load + size <= 100), default=0
            )
            == bin_loads[bin_id]
        )
        bin_loads[bin_id] += size


def test_word_encoder_matches_reference_tokenizer():
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    fragments = [
        "It's",
        "ΟΔΟΣ",
        "12",
        "?!",
        "<|endoftext|>",
        *"e\u0301  \n\xa0\x1cİ😀\x01",
    ]
    encoder = WordEncoder(tokenizer.to_str())
    for fragment_pool in (fragments[:-1], fragments):
        texts = [
            "".join(rng.choices(fragment_pool, k=rng.randrange(12))) for _ in range(500)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_merges_underfilled_bins_across_leaves_regardless_of_partitioning(spark):
    lengths = random.Random(1).choices(range(1, 60), k=3000)
    tree_config = PackingTreeConfig(leaf_pieces=100, fan_in=4)
    packed_rows = sorted(
        pack_pieces(make_pieces_df(spark, lengths), 256, tree_config).collect()
    )
    assert [row.length for row in packed_rows] == lengths
    assert validate_and_count_sequences(packed_rows, 256) <= sum(lengths) / 256 + 8
    assert packed_rows == sorted(
        pack_pieces(
            make_pieces_df(spark, lengths).repartition(3), 256, tree_config
        ).collect()
    )


def test_handles_null_lengths_and_column_collisions_and_rejects_out_of_range_lengths(
    spark,
):
    packed_rows = pack_pieces(
        with_clashing_columns(make_pieces_df(spark, [None, 0, 8, 4, 4])), 8
    ).collect()
    assert (
        len(packed_rows) == 5
        and validate_and_count_sequences(packed_rows, 8) == 2
        and {row.ticket for row in packed_rows} == {"theirs"}
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_pieces_df(spark, [9, -1, 3]), 8)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packed_sequences(spark, name):
    pieces_df = tokenize_pieces(
        make_edge_case_documents(spark),
        get_tokenizer_path(name),
        512,
        1,
        name == TOKENIZER_FILE,
    )
    packed_df = pack_pieces(pieces_df, 512)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    unpacked_pieces = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    ]
    assert Counter(unpacked_pieces) == Counter(
        expected_pieces(make_edge_case_rows(), 512, name)
    )
    assert validate_and_count_sequences(rows, 512) == len(sequences)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_pieces(documents(spark, []), get_tokenizer_path(), 512, 1), 512
        ).collect()
        == []
    )


def test_query_produces_near_optimal_packing(spark, sample_dir):
    rows = packed_sequences(spark, sample_dir).collect()
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table_records(sample_dir, "documents")
    ]
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(docs, 4096)
    )
    assert (
        validate_and_count_sequences(rows, 4096)
        <= sum(row.length for row in rows) / 4096 + 2
    )
