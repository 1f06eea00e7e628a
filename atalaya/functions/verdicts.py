"""Expressions that classify a post from its words and lexicon matches.

``words_col`` names an array column with the words of the cleaned text. ``hits_col`` names the column
added by :func:`atalaya.operators.matching.with_term_hits`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, col, count_if, expr, lit, size, when

from atalaya import wordlists
from atalaya.functions.expressions import quote_sql_strings
from atalaya.functions.numbers import round_score

OTHER_TOPIC = "otros"
POLARIZATION_THRESHOLD = 0.3


@dataclass(frozen=True)
class ClassifierRules:
    """Classifier word lists and weights that aren't part of the lexicon."""

    positive_words: Sequence[str] = wordlists.POSITIVE_WORDS
    negative_words: Sequence[str] = wordlists.NEGATIVE_WORDS
    negations: Sequence[str] = wordlists.NEGATIONS
    terruco_groups: Sequence[Sequence[str]] = wordlists.TERRUCO_GROUPS
    hate_weight: float = 0.4
    terruco_weight: float = 0.3
    weight_per_category: float = 0.05
    negativity_weight: float = 0.1
    review_above: float = 0.5


DEFAULT_RULES = ClassifierRules()


def _build_in_predicate(value_sql: str, words: Sequence[str]) -> str:
    return (
        f"{value_sql} IN ({', '.join(quote_sql_strings(words))})" if words else "false"
    )


def terruco_matches(words_col: str, rules: ClassifierRules = DEFAULT_RULES) -> Column:
    """Return every occurrence of a terruco (terrorist-labelling) term, ordered by group and then by position."""
    variants = [variant for group in rules.terruco_groups for variant in group]
    group_filters_sql = ", ".join(
        f"filter(found, word -> {_build_in_predicate('word', group)})"
        for group in rules.terruco_groups or [()]
    )
    return expr(
        f"""
        transform(array(filter({words_col}, word -> {_build_in_predicate("word", variants)})),
                  found -> IF(size(found) < 2, found, concat({group_filters_sql})))[0]"""
    )


def sentiment(words_col: str, rules: ClassifierRules = DEFAULT_RULES) -> Column:
    """Return ``struct<score, label>``, where the score is twice the mean word polarity, clamped to ±1."""
    sign_sql = f"IF({_build_in_predicate(f'get({words_col}, position - 1)', rules.negations)}, -1, 1)"
    score_sql = (
        f"greatest(-1D, least(1D, 2 * balance / greatest(size({words_col}), 1)))"
    )
    return expr(f"""
        aggregate(
            transform({words_col}, (word, position) -> CASE
                WHEN {_build_in_predicate("word", rules.positive_words)} THEN {sign_sql}
                WHEN {_build_in_predicate("word", rules.negative_words)} THEN -{sign_sql}
                ELSE 0 END),
            0,
            (balance, value) -> balance + value,
            balance -> named_struct(
                'score', round({score_sql}, 3),
                'label', CASE WHEN {score_sql} > 0.1D THEN 'positivo' WHEN {score_sql} < -0.1D THEN 'negativo'
                              ELSE 'neutro' END))""")


def matched_terms(hits_col: str, kind: str) -> Column:
    """Return the distinct matched terms of the given kind, preserving lexicon spelling and order."""
    return expr(
        f"array_distinct(filter({hits_col}, hit -> {_build_in_predicate('hit.kind', [kind])}).term)"
    )


def matched_labels(hits_col: str, kind: str) -> Column:
    """Return the distinct labels of matched terms of the given kind, in lexicon order."""
    return expr(
        f"""
        array_distinct(sort_array(transform(filter({hits_col}, hit -> {_build_in_predicate("hit.kind", [kind])}),
                                            hit -> struct(hit.label_order, hit.label))).label)"""
    )


def topics(hits_col: str) -> Column:
    """Return the matched political topics, or the fallback topic if there are no hits."""
    return when(size(hits_col) > 0, matched_labels(hits_col, "topic")).otherwise(
        array(lit(OTHER_TOPIC))
    )


def political_classification(hits_col: str) -> Column:
    """Return the dominant political side and its margin as ``struct<label, scores, polarization_index>``."""

    def build_score_sql(side: str) -> str:
        return f"bigint(size(array_distinct(filter({hits_col}, hit -> hit.kind = 'side' AND hit.label = '{side}').term)))"

    return expr(
        f"""
        transform(
            array(named_struct('izquierda', {build_score_sql("izquierda")}, 'derecha', {build_score_sql("derecha")})),
            s -> named_struct(
                'label', CASE WHEN s.izquierda + s.derecha = 0 THEN 'neutro'
                              WHEN s.izquierda >= s.derecha THEN 'izquierda' ELSE 'derecha' END,
                'scores', s,
                'polarization_index',
                round(abs(s.izquierda - s.derecha) / greatest(s.izquierda + s.derecha, 1), 3)))[0]"""
    )


def toxicity_score(rules: ClassifierRules = DEFAULT_RULES) -> Column:
    """Return the weighted sum of a post's other classification results, rounded to three decimals."""
    return round_score(expr(f"""
            double({rules.hate_weight}) * int(is_hate_speech)
            + double({rules.terruco_weight}) * int(is_terruco)
            + double({rules.weight_per_category}) * size(discrimination_types)
            + double({rules.negativity_weight}) * greatest(0D, -sentiment.score)"""))


def is_toxic() -> Column:
    """Return whether a classified post is hate speech or labels someone a terrorist."""
    return expr("is_hate_speech IS TRUE OR is_terruco IS TRUE")


def is_polarized() -> Column:
    """Return whether a classified post's polarisation index exceeds the threshold."""
    return col("political_classification.polarization_index") > POLARIZATION_THRESHOLD


def toxic_count_aggs() -> list[Column]:
    """Return the ``hate_count`` and ``terruco_count`` aggregates for classified posts. Null flags count as false."""
    return [
        expr("count_if(is_hate_speech) AS hate_count"),
        expr("count_if(is_terruco) AS terruco_count"),
    ]


def detection_count_aggs() -> list[Column]:
    """Return :func:`toxic_count_aggs` followed by the ``discrimination_count`` and ``political_count`` aggregates."""
    return [
        *toxic_count_aggs(),
        expr("count_if(size(discrimination_types) > 0) AS discrimination_count"),
        count_if(is_polarized()).alias("political_count"),
    ]
