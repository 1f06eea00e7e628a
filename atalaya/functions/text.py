"""Text normalisation. Whitespace and word characters follow Unicode definitions unless stated otherwise."""

import html
import re
import unicodedata
from collections.abc import Sequence
from functools import cache
from html.entities import html5

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    btrim,
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    left,
    lit,
    lower,
    make_valid_utf8,
    md5,
    nullif,
    pandas_udf,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    trim,
    when,
)

from atalaya.functions.expressions import (
    bind,
    typed_literal,
    build_literal_lookup,
    quote_sql_strings,
)
from atalaya.wordlists import ENGLISH_MARKERS, SPANISH_MARKERS

# For use inside a character class. Java's \w would also match combining marks; a-z is a fast path.
WORD_CHARACTERS = r"a-z\p{L}\p{N}_"

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MAX_POST_LENGTH = 600

_LINK_START_PATTERN = r"(?:http|www)\S"
_MENTION_PATTERN = rf"@(?:(?!{_LINK_START_PATTERN})[{WORD_CHARACTERS}])++"
_HASH_SIGN_PATTERN = rf"#(?=[{WORD_CHARACTERS}])"
# Removes all three in one pass; the leading lookahead rejects most positions with a single check.
_MARKUP_PATTERN = (
    rf"(?U)(?=[hw@#])(?:{_LINK_START_PATTERN}+|{_MENTION_PATTERN}|{_HASH_SIGN_PATTERN})"
)
_HTML_ENTITY_PATTERN = re.compile(
    r"&(?:#([0-9]++)|#[xX]([0-9a-fA-F]++)|[A-Za-z][A-Za-z0-9]*+);?"
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def fill_unknown(text: Column | str) -> Column:
    """Replace null or an empty string with 'unknown'."""
    return coalesce(empty_to_null(text), lit("unknown"))


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to one space and trim. The regex skips single spaces."""
    return trim(regexp_replace(text, r"(?U)\s(?:\s+|(?<! ))", " "))


def clean_text(text: Column | str) -> Column:
    """Lowercase text, remove links, mentions, hash signs and punctuation, and join words with single spaces."""
    without_markup = regexp_replace(lower(null_to_empty(text)), _MARKUP_PATTERN, "")
    return trim(regexp_replace(without_markup, f"[^{WORD_CHARACTERS}]+", " "))


@cache
def _get_unicode_decompositions() -> dict[str, str]:
    """Map each character with a canonical decomposition in the Unicode database to its NFD form."""
    decomposable_chars = (
        char
        for char in map(chr, range(0x80, 0x30000))
        if unicodedata.decomposition(char)
    )
    return {
        char: decomposed
        for char in decomposable_chars
        if (decomposed := unicodedata.normalize("NFD", char)) != char
    }


def _decompose_hangul(syllable: Column) -> Column:
    """Decompose a Hangul syllable into two or three jamo using the Unicode algorithm; null for other characters."""

    def get_jamo(base: int, count: int, index: Column) -> Column:
        return get(
            typed_literal(
                [chr(base + offset) for offset in range(count)], "array<string>"
            ),
            index.cast("int"),
        )

    syllable_index = F.ascii(syllable) - 0xAC00
    lead = get_jamo(0x1100, 19, syllable_index / 588)
    vowel = get_jamo(0x1161, 21, syllable_index % 588 / 28)
    return when(
        syllable_index.between(0, 19 * 588 - 1),
        concat_ws("", lead, vowel, get_jamo(0x11A8, 27, syllable_index % 28 - 1)),
    )


def fold_accents(text: Column | str) -> Column:
    """Decompose canonically and drop nonspacing marks, so ñ becomes n and ß is unchanged. Null becomes empty.

    Spark SQL has no normalisation function, and calling into Java would block predicate pushdown.
    Instead, each of a string's few distinct non-ASCII characters is looked up and replaced.
    """
    lookup_decomposition = build_literal_lookup(_get_unicode_decompositions(), "string")

    def decompose_char(acc: Column, char: Column) -> Column:
        return replace(
            acc,
            char,
            coalesce(lookup_decomposition(char), _decompose_hangul(char), char),
        )

    def decompose_text(value: Column) -> Column:
        non_ascii_chars = array_distinct(
            split(regexp_replace(value, r"[\x00-\x7F]+", ""), "")
        )
        return aggregate(non_ascii_chars, value, decompose_char)

    return regexp_replace(bind(null_to_empty(text), decompose_text), r"\p{Mn}+", "")


def preview(text: Column | str, length: int) -> Column:
    """Return the first ``length`` characters, for display in feeds."""
    return substring(null_to_empty(text), 1, length)


def truncate_text(
    normalized_text: Column | str, limit: int = MAX_POST_LENGTH
) -> Column:
    """Truncate whitespace-normalised text over ``limit`` characters at a word boundary and append an ellipsis."""
    whole_words = regexp_replace(
        substring(normalized_text, 1, limit - 3), r" [^ ]*+\z", ""
    )
    return coalesce(
        when(F.length(normalized_text) > limit, concat(whole_words, lit("…"))),
        normalized_text,
    )


def text_hash(normalized_text: Column | str) -> Column:
    """Return a case-insensitive MD5 hash of whitespace-normalised text."""
    return md5(lower(normalized_text))


def html_to_text(markup: Column | str) -> Column:
    """Replace tags with spaces, decode entities once and collapse whitespace. Null becomes empty.

    Entity names must match in full, so unknown ones are left unchanged. Out-of-range code points become
    U+FFFD, as in a browser. The standard library provides HTML's roughly 2,000 named entities. Only values
    containing an ampersand are sent to Python, in Arrow batches and with tags already stripped.
    """

    def decode_entity(match: re.Match) -> str:
        decimal, hexadecimal = match.groups()
        if not (decimal or hexadecimal):
            return html5.get(match[0][1:], match[0])
        # Eight significant digits already exceed the Unicode range, so the rest can be dropped.
        digits = (decimal or hexadecimal).lstrip("0")[:8]
        return html.unescape(f"&#{'' if decimal else 'x'}0{digits};")

    @pandas_udf("string")
    def decode_entities(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: _HTML_ENTITY_PATTERN.sub(decode_entity, text),
            na_action="ignore",
        )

    # No tag ends after the last '>'. Searching there would take quadratic time on a run of '<'.
    markup = null_to_empty(markup)
    tail = substring_index(markup, ">", -1)
    without_tags = concat(
        regexp_replace(
            left(markup, F.length(markup) - F.length(tail)), "<[^>]++>", " "
        ),
        tail,
    )
    with_entities = when(markup.contains("&"), make_valid_utf8(without_tags))
    return collapse_whitespace(coalesce(decode_entities(with_entities), without_tags))


def count_language_markers(
    text_col: str,
    spanish: Sequence[str] = SPANISH_MARKERS,
    english: Sequence[str] = ENGLISH_MARKERS,
) -> Column:
    """Return ``struct<spanish_markers, english_markers, is_spanish>`` for the named text column.

    Text is classified as Spanish if it contains at least two Spanish markers and at least as many as English ones.
    """

    def build_count_sql(markers: Sequence[str]) -> str:
        return " + ".join(
            f"int(contains(padded, {marker}))" for marker in quote_sql_strings(markers)
        )

    return expr(
        f"""
        transform(
            transform(array(concat(' ', lower(coalesce(`{text_col}`, '')), ' ')),
                      padded -> named_struct('es', {build_count_sql(spanish)}, 'en', {build_count_sql(english)})),
            found -> named_struct('spanish_markers', found.es, 'english_markers', found.en,
                                  'is_spanish', found.es >= greatest(2, found.en)))[0]"""
    )
