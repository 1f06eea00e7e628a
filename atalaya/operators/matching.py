"""Lexicon term matching on text columns.

Terms of the requested kinds are compiled into a single trie-based regex. Matching is therefore a
projection that works in both batch and streaming, with a cost nearly independent of the number of terms.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    expr,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
)

from atalaya.functions.expressions import bind, typed_literal, build_literal_lookup
from atalaya.functions.text import WORD_CHARACTERS, fold_accents
from atalaya.schemas import LEXICON

_HIT_FIELDS = ("entry_id", "kind", "label", "term", "label_order")
_HITS_TYPE = f"array<struct<{LEXICON}, label_order bigint>>"
_NON_WORD_PATTERN = f"[^{WORD_CHARACTERS}]"
# Up to this many substrings, a byte search for each is faster than a combined regex.
_SUBSTRING_SCAN_THRESHOLD = 40


class Lexicon:
    """Terms categorized by kind and label, ordered by ``entry_id``.

    The entries are embedded in every task's query plan, so tables with more than ``max_entries`` are rejected.
    """

    def __init__(self, table: DataFrame, max_entries: int = 200_000):
        self.table = table.select(
            "entry_id",
            "kind",
            "label",
            "term",
            fold_accents(lower("term")).alias("folded"),
        )
        self.entries = sorted(self.table.take(max_entries + 1))
        if len(self.entries) > max_entries:
            raise ValueError(
                f"the lexicon has more than {max_entries} entries; raise max_entries if memory allows"
            )

    @classmethod
    def of(cls, spark: SparkSession, **kinds: Mapping[str, Sequence[str]]) -> Lexicon:
        """Build a lexicon from term lists, e.g. ``Lexicon.of(spark, topic={"economia": ["deuda"]})``."""
        terms = [
            (kind, label, term)
            for kind, labels in kinds.items()
            for label in labels
            for term in labels[label]
        ]
        return cls(
            spark.createDataFrame(
                [(entry_id, *term) for entry_id, term in enumerate(terms, 1)], LEXICON
            )
        )


@dataclass(frozen=True)
class MatchRule:
    """Options for matching terms in text that the caller has already normalized."""

    # Character class required on both sides of the term, or None for substring matching.
    separator: str | None
    # Whether to lowercase terms and strip their accents before matching.
    fold_terms: bool
    endings: tuple[str, ...] = ("",)

    def occurrences(self, text_col: str, pattern: str) -> Column:
        """Extract all matches of ``pattern`` at valid term boundaries, including overlapping matches."""
        if self.separator is None:
            return regexp_extract_all(text_col, lit(f"(?s)(?=({pattern}))"))
        padded = expr(f"concat(' ', `{text_col}`, ' ')")
        return regexp_extract_all(
            padded, lit(f"(?s){self.separator}(?=({pattern}){self.separator})")
        )

    def can_end_before(self, next_char: str) -> bool:
        """Return whether a term may end before ``next_char``. An empty string means end of input."""
        if self.separator is None or next_char in ("", " "):
            return True
        return self.separator == _NON_WORD_PATTERN and not (
            next_char.isalnum() or next_char == "_"
        )


# Whole-word matches, singular or plural, in cleaned and accent-folded text.
CLEANED_WORDS = MatchRule(" ", fold_terms=True, endings=("", "s", "es"))
# Whole-word matches in lowercased and accent-folded text that retains its punctuation.
FOLDED_WORDS = MatchRule(_NON_WORD_PATTERN, fold_terms=True)
# Whole-word and substring matches that use the exact lexicon spelling.
EXACT_WORDS = MatchRule(_NON_WORD_PATTERN, fold_terms=False)
SUBSTRINGS = MatchRule(None, fold_terms=False)


def with_term_hits(
    df: DataFrame,
    text_col: str,
    lexicon: Lexicon,
    kinds: Sequence[str],
    rule: MatchRule,
    output_col: str,
) -> DataFrame:
    """Add an array of the distinct entries of the given kinds found in ``text_col``, sorted by ``entry_id``.

    A hit is ``struct<entry_id, kind, label, term, label_order>``, where ``label_order`` is the
    label's first ``entry_id``. The array is never null.
    """
    hits = _build_hits_expr(
        text_col, [entry for entry in lexicon.entries if entry.kind in kinds], rule
    )
    return df.withColumn(
        output_col, coalesce(hits, expr(f"CAST(array() AS {_HITS_TYPE})"))
    )


def _build_hits_expr(text_col: str, entries: Sequence[Row], rule: MatchRule) -> Column:
    label_order: dict[tuple[str, str], int] = {}
    hits_by_form = defaultdict(list)
    for entry in entries:
        order = label_order.setdefault((entry.kind, entry.label), entry.entry_id)
        hit = dict(
            zip(
                _HIT_FIELDS,
                (entry.entry_id, entry.kind, entry.label, entry.term, order),
            )
        )
        stem = entry.folded if rule.fold_terms else entry.term
        for suffix in rule.endings if stem else ():
            hits_by_form[stem + suffix].append(hit)
    if rule == SUBSTRINGS and len(entries) <= _SUBSTRING_SCAN_THRESHOLD:
        hits = typed_literal(
            [hit for form_hits in hits_by_form.values() for hit in form_hits],
            _HITS_TYPE,
        )
        return sort_array(
            bind(
                text_col,
                lambda text: F.filter(hits, lambda hit: text.contains(hit["term"])),
            )
        )
    # The regex returns only the longest match at each position, so include the hits for its valid prefixes.
    hits_with_prefixes = {
        form: [
            hit
            for end in range(1, len(form) + 1)
            if rule.can_end_before(form[end : end + 1])
            for hit in hits_by_form.get(form[:end], ())
        ]
        for form in hits_by_form
    }
    lookup_hits = build_literal_lookup(hits_with_prefixes, _HITS_TYPE)
    matched_forms = rule.occurrences(text_col, _build_trie_regex(hits_with_prefixes))
    return sort_array(array_distinct(flatten(transform(matched_forms, lookup_hits))))


def _build_trie_regex(forms: Iterable[str]) -> str:
    """Build a regex that matches any of ``forms``, preferring the longest and factoring out common prefixes."""
    forms = sorted(forms, reverse=True)
    if not forms:
        return "(?!)"
    prefix = commonprefix(forms)
    escaped_prefix = "".join(
        char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in prefix
    )
    if len(forms) == 1:
        return escaped_prefix
    branches = groupby(
        (form[len(prefix) :] for form in forms), key=lambda suffix: suffix[:1]
    )
    return f"{escaped_prefix}(?:{'|'.join(_build_trie_regex(branch) for _, branch in branches)})"
