"""Compression-based language identification: a text compresses best with its own language's dictionary.

Each dictionary is raw sample text that Zstandard uses for back-references. The model consists only of
those samples, so it needs no word list and works for any script.
"""

import string
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from atalaya.filesystem import materialize
from atalaya.llm.batches import make_text_udf
from atalaya.operators.groups import top_per_group
from atalaya.operators.joins import get_broadcast_limit, lookup_join

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# A compressor is only an approximate model, so each saved byte counts as one bit of evidence rather than eight.
_ODDS_PER_BYTE = 2.0
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and remove digits and punctuation, which are common to all languages."""
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(bytes.maketrans(b"\t\n\r", b"   "), _DIGITS_AND_PUNCTUATION)
    )


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content dictionary per language. Compression levels below 5 skip the short, most informative matches."""

    dictionaries: dict[str, bytes]
    level: int = 5

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(level=self.level)
            return zstandard.ZstdCompressor(level=self.level, dict_data=dictionary)

        return [build_compressor(content) for content in self.dictionaries.values()]

    def compressed_sizes(self, text: bytes, chunk_size: int = 8192) -> list[int]:
        """Return the text's compressed size with each dictionary.

        The text is compressed in chunks. Otherwise, later parts of a long text would reference only the
        text itself rather than the dictionary, and the beginning alone would determine the result.
        """
        text = _normalize_text(text)
        chunks = [
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        ]
        return [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in self._compressors
        ]

    def rank(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's best language, its confidence score, and its relative margin over the runner-up."""
        sizes = np.array(
            [
                self.compressed_sizes(text or b"")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
        sorted_sizes = np.sort(sizes, axis=1).astype(float)
        extra_bytes = sorted_sizes - sorted_sizes[:, :1]
        margin = (
            extra_bytes[:, 1] / np.maximum(sorted_sizes[:, 1], 1)
            if len(self.dictionaries) > 1
            else np.ones(len(texts))
        )
        best_lang = pa.array(list(self.dictionaries)).take(sizes.argmin(axis=1))
        score = 1 / (_ODDS_PER_BYTE**-extra_bytes).sum(axis=1)
        return pa.StructArray.from_arrays(
            [best_lang, score, margin], ["best_lang", "score", "margin"]
        )


def prefilter_sample_candidates(candidates: DataFrame, sample_size: int) -> DataFrame:
    """Return a small superset of the ``sample_size`` rows per ``lang`` with the smallest ``draw``.

    ``draw`` is a random 64-bit number. Rows are counted map-side by its order of magnitude, and only the
    lowest magnitudes are kept. That leaves up to about twice ``sample_size`` rows per language, however
    common the language is.
    """
    bucketed = candidates.withColumn(
        "magnitude", length(F.bin(shiftright("draw", 1) + 2**62))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("magnitude")
    ) - col("count")
    selected_buckets = (
        bucketed.groupBy("lang", "magnitude")
        .count()
        .withColumn("below", preceding_count)
        .filter(col("below") < sample_size)
    )
    return lookup_join(
        bucketed, materialize(selected_buckets), ["lang", "magnitude"], "semi"
    ).drop("magnitude")


def train_language_model(
    docs: DataFrame, max_passages: int = 500, passage_chars: int = 200
) -> LanguageModel:
    """Train on ``text`` and ``lang``, building each language's dictionary from a random sample of passages.

    Each text contributes one passage of ``passage_chars`` characters at an offset derived from its hash,
    and at most ``max_passages`` distinct passages are sampled per language. Duplicate texts therefore
    count once. Rows with a null language and passages with no letters are ignored.
    """
    n_offsets = greatest(length("text") - passage_chars + 1, lit(1))
    passage = col("text").substr(
        (pmod(xxhash64("text"), n_offsets) + 1).cast("int"), lit(passage_chars)
    )
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", explode(array(passage)).alias("passage")
    )
    candidates = (
        labelled.filter(col("passage").rlike(_LETTER_PATTERN))
        .distinct()
        .withColumn("draw", xxhash64("passage"))
    )
    prefiltered = prefilter_sample_candidates(materialize(candidates), max_passages)
    sample = materialize(
        top_per_group(prefiltered, ["lang"], ["draw", "passage"], max_passages, "rank")
    )
    if sample.select(zeroifnull(F.sum(octet_length("passage")))).first()[
        0
    ] > get_broadcast_limit(docs.sparkSession):
        raise ValueError(
            "the dictionaries exceed the broadcast limit; take fewer passages per language"
        )
    passages_by_lang = defaultdict(list)
    for lang, _, text in sorted(sample.select("lang", "rank", "passage").collect()):
        passages_by_lang[lang].append(text)
    # Zstandard ignores a dictionary of fewer than eight bytes.
    return LanguageModel(
        {
            lang: _normalize_text(" ".join(passages).encode()).rjust(8)
            for lang, passages in passages_by_lang.items()
        }
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Return ``doc_id``, ``best_lang``, ``score`` (0 to 1), ``margin``, ``rejected`` and ``lang`` for each row.

    ``margin`` is the fraction of bytes that the best dictionary saves over the runner-up. Below
    ``min_margin`` the prediction is ``rejected``, and ``lang`` is ``und`` instead of ``best_lang``. Ties
    go to the language that sorts first, with margin 0. A text that is null or has no letters gets
    ``und`` in both columns with score 0, as does every text if the model has no languages. Texts are
    never truncated. Each row is evaluated independently, even if its id is null or duplicated. Other
    columns are ignored. An empty input gives an empty result.
    """
    prediction = expr(
        f"named_struct('best_lang', '{UNDETERMINED}', 'score', 0D, 'margin', 0D)"
    )
    if model.dictionaries:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            LanguageModel(model.dictionaries, model.level)
        )
        result_type = "best_lang string, score double, margin double"
        rank_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.rank(texts),
            result_type,
        )
        prediction = when(
            col("text").rlike(_LETTER_PATTERN), rank_udf("text")
        ).otherwise(prediction)
    scored = docs.select("doc_id", prediction.alias("ranking")).select(
        "doc_id", "ranking.*"
    )
    is_rejected = col("margin") < min_margin
    lang = when(is_rejected, UNDETERMINED).otherwise(col("best_lang"))
    return scored.withColumns({"rejected": is_rejected, "lang": lang})
