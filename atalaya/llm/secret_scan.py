"""Secret detection: a high-recall regex finds candidates, and a random forest filters out false positives.

The forest is trained on labelled findings. Its features cover a candidate's length, character class
transition rate and dictionary coverage, the document's path, and the neighbouring words. Only built-in
Spark functions are used.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
    xxhash64,
)

from atalaya.llm.forest import RandomForest, ForestConfig, train_random_forest
from atalaya.llm.rows import row_key

# Matches a quoted value in an assignment, or a long run of characters commonly used in keys.
CANDIDATE_PATTERN = (
    r"""(?<=["'])(?<=[:=] ?.)[^\s"']{8,}+(?=["'])|[A-Za-z0-9_+/-]{16,}+={0,2}"""
)

# Keywords that indicate a credential or a benign identifier, respectively.
SECRET_KEYWORD_PATTERN = "api|auth|bearer|credential|key|pass|private|pwd|secret|token"
BENIGN_KEYWORD_PATTERN = (
    "build|checksum|commit|digest|etag|example|hash|md5|order|revision|sha|uuid|version"
)
# Path substrings where matches are usually real credentials or false positives, respectively.
SENSITIVE_PATH_PATTERN = "config|credential|deploy|env|prod|secret|settings"
BENIGN_PATH_PATTERN = "doc|example|fixture|lock|mock|readme|sample|test|vendor"

CONTEXT_CHARS = 60
_NEIGHBOURS = 2
_NGRAM_CHARS = 4
_CHAR_CLASS_RUN_PATTERN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"


@dataclass(frozen=True)
class SecretModel:
    """The character 4-grams of the dictionary words and the trained random forest."""

    fragments: tuple[str, ...]
    forest: RandomForest


def get_most_common_words(docs: DataFrame, size: int = 5000) -> list[str]:
    """Return the ``size`` most frequent words of 4 to 24 ASCII letters, for use as a dictionary."""
    words = docs.select(
        explode_outer(regexp_extract_all("text", lit("[A-Za-z]{4,}+"), 0)).alias("word")
    )
    counts = (
        words.groupBy(lower("word").alias("word"))
        .count()
        .filter("nvl(length(word), 25) <= 24")
    )
    return [
        row.word for row in counts.orderBy(desc("count"), "word").limit(size).collect()
    ]


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return ``doc_id``, ``path``, ``start`` (0-based character offset) and ``value`` per ``CANDIDATE_PATTERN`` match.

    ``before`` and ``after`` hold the surrounding context, truncated at the adjacent candidate or ``CONTEXT_CHARS``.
    """
    matches = docs.select(
        row_key(),
        col(path_col).cast("string").alias("path"),
        "text",
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0).alias("found"),
    ).withColumn(
        "gaps",
        explode(array(when(F.size("found") > 0, split("text", CANDIDATE_PATTERN)))),
    )
    candidates_expr = f"""
        inline_outer(transform(found, (value, n) -> named_struct(
            'n', n, 'value', value, 'stride', length(gaps[n]) + length(value),
            'before', right(gaps[n], {CONTEXT_CHARS}), 'after', left(gaps[n + 1], {CONTEXT_CHARS}))))"""
    candidates = (
        matches.filter("gaps IS NOT NULL")
        .selectExpr("row_key", "path", candidates_expr)
        .distinct()
    )
    end_offset = F.sum("stride").over(
        Window.partitionBy("row_key", "path").orderBy("n")
    )
    return candidates.select(
        "row_key.doc_id",
        "path",
        (end_offset - F.length("value")).alias("start"),
        "value",
        "before",
        "after",
    )


def _build_feature_columns(dictionary_ngrams: tuple[str, ...]) -> dict[str, Column]:
    """Build the model's features from the columns ``value``, ``before``, ``after`` and ``path``."""
    value, before, after, path = (
        coalesce(name, lit("")) for name in ("value", "before", "after", "path")
    )

    def safe_ratio(count: Column, total: Column) -> Column:
        return F.round(count / greatest(total, lit(1)), 2)

    def matches_pattern(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}").cast("int")

    length = F.length(value)
    value_ngrams = regexp_extract_all(
        lower(value), lit(f"(?=(.{{{_NGRAM_CHARS}}}))"), 1
    )
    ngram_literals = ", ".join(f"'{ngram}'" for ngram in ("", *dictionary_ngrams))
    words_before = regexp_extract(
        before, rf"(?:(?<!\w)\w++\W*+){{1,{_NEIGHBOURS}}}\z", 0
    )
    words_after = regexp_extract(after, rf"\A(?:\W*+\w++){{1,{_NEIGHBOURS}}}", 0)
    context_words = concat_ws(" ", words_before, words_after)
    dictionary_hits = F.size(
        call_function(
            "filter", value_ngrams, expr(f"fragment -> fragment IN ({ngram_literals})")
        )
    )
    return {
        "length": length,
        "transitions": safe_ratio(
            regexp_count(value, lit(_CHAR_CLASS_RUN_PATTERN)) - 1, length - 1
        ),
        "digit_share": safe_ratio(
            length - F.length(regexp_replace(value, "[0-9]+", "")), length
        ),
        "dictionary_coverage": safe_ratio(dictionary_hits, length - _NGRAM_CHARS + 1),
        "sensitive_path": matches_pattern(path, SENSITIVE_PATH_PATTERN),
        "harmless_path": matches_pattern(path, BENIGN_PATH_PATTERN),
        "assigned": matches_pattern(before, r"""[:=]\s*["']?\z"""),
        "secret_cue": matches_pattern(
            words_before,
            rf"(?:{SECRET_KEYWORD_PATTERN})(?:word|wd|orization|s)?(?![a-z])",
        ),
        "harmless_cue": matches_pattern(
            context_words, rf"(?<![a-z])(?:{BENIGN_KEYWORD_PATTERN})(?![a-z])"
        ),
    }


def train_secret_model(
    findings: DataFrame,
    dictionary: list[str],
    forest_config: ForestConfig = ForestConfig(),
) -> SecretModel:
    """Train on labelled findings, which have the columns of :func:`find_candidates` and a boolean ``is_secret``.

    Null texts and paths are treated as empty, and unlabelled findings are skipped.
    """
    dictionary_ngrams = tuple(
        sorted(
            set(
                re.findall(
                    f"(?=([a-z]{{{_NGRAM_CHARS}}}))", " ".join(dictionary).lower()
                )
            )
        )
    )
    features = _build_feature_columns(dictionary_ngrams)
    finding_id = xxhash64("value", "before", "after", "path").alias("finding")
    examples = findings.select(
        finding_id,
        "is_secret",
        *(column.alias(name) for name, column in features.items()),
    )
    return SecretModel(
        dictionary_ngrams,
        train_random_forest(examples, list(features), "is_secret", forest_config),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """Score every secret candidate in ``docs``, returning one row per candidate.

    The columns are ``doc_id``, ``path``, ``start``, ``length``, ``preview``, ``probability`` and ``is_secret``.
    The preview is limited to the first three characters to avoid leaking secrets. A model trained on no
    findings flags every candidate.

    Null and empty texts have no candidates, and texts of any length are scanned in full. Null ids and
    paths are passed through. Rows are deduplicated on id, text and path. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    features = find_candidates(docs, path_col).withColumns(
        _build_feature_columns(model.fragments)
    )
    # A generator stops the optimiser from inlining a feature's expression into every tree node that tests it.
    features = features.select(inline(array(struct("*"))))
    probability = model.forest.probability().alias("probability")
    scored = features.select(
        "doc_id",
        "path",
        "start",
        "length",
        expr("left(value, 3) AS preview"),
        probability,
    )
    return scored.withColumn("is_secret", col("probability") >= min_probability)
