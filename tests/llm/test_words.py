"""Tests for word hashing, shingle sets, set sketches and message batching. These run without Spark."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from atalaya.llm.parcels import Inbox, build_messages
from atalaya.llm.setsketch import SetSketch
from atalaya.llm.similarity import SimilarityConfig, build_shingle_sets
from atalaya.llm.words import Words, mix64
from tests.llm.corpora import spaced_words

TEXTS = st.lists(st.none() | st.text("aAbñÑ😀\x00 \n\x0b\xa0", max_size=60), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in spaced_words(text)]
    assert words.counts.tolist() == [len(spaced_words(text)) for text in texts]
    assert words.spelled(np.arange(len(expected))).to_pylist() == expected
    assert (
        len(set(expected))
        == len(set(words.hashes))
        == len(set(zip(expected, words.hashes)))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingle_set_overlap_matches_word_ngram_overlap(texts):
    shingles, offsets = build_shingle_sets(pa.array(texts, pa.string()), 3)
    actual = [set(part) for part in np.split(shingles, offsets[1:])[:-1]]
    expected = [
        {tuple(words[n : n + 3]) for n in range(max(len(words) - 2, 1)) if words}
        for words in map(spaced_words, texts)
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))


def sketch_ranges(*ranges):
    elements = mix64(
        np.concatenate(
            [np.arange(start, stop, dtype=np.uint64) for start, stop in ranges]
        )
    )
    return SetSketch().of_sets(
        elements, np.cumsum([0, *(stop - start for start, stop in ranges)])
    )


@pytest.mark.parametrize("size", [2, 300, 300_000])
def test_union_sketch_equals_elementwise_maximum(size):
    left, right, union, empty = sketch_ranges(
        (0, size // 2), (size // 3, size), (0, size), (0, 0)
    )
    assert (
        np.array_equal(np.maximum(left, right), union)
        and union.all()
        and not empty.any()
    )
    assert np.array_equal(sketch_ranges((0, size))[0], union)


@pytest.mark.parametrize(
    ("own", "shared", "other"), [(1, 4, 0), (50, 400, 50), (300, 300, 0)]
)
def test_estimates_and_lsh_band_collisions_track_jaccard_similarity(own, shared, other):
    starts = range(0, 400_000, 1000)
    similarity = shared / (own + shared + other)
    left = sketch_ranges(*((start, start + own + shared) for start in starts))
    right = sketch_ranges(
        *((start + own, start + own + shared + other) for start in starts)
    )
    estimates = SetSketch().jaccard(
        left, right, np.full(400, own + shared), np.full(400, shared + other)
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() < 1.15 * (similarity * (1 - similarity) / 200) ** 0.5
    band_matches = (left == right).reshape(400, 40, 5).all(axis=2)
    assert band_matches.mean() == pytest.approx(similarity**5, abs=0.02)
    if similarity >= 0.8:
        assert (
            band_matches.any(axis=1).all()
            and estimates.min() > SimilarityConfig().least_estimate
        )


def test_responses_preserve_request_order():
    request_values = np.array([50, 7, 301, 7, 12, 300])
    requests = build_messages(
        "question", request_values, request_values % 300, origin=9
    )
    responses = []
    for row_index in reversed(range(len(requests))):
        inbox = Inbox(requests.slice(row_index, 1))
        values, origins = inbox.questions("question", request_values.dtype)
        responses.append(inbox.send("answer", -values, origins))
    assert (
        Inbox(pa.concat_tables(responses))
        .answers("answer", request_values.dtype, request_values % 300)
        .tolist()
        == (-request_values).tolist()
    )
