"""Test text functions against known examples and against Python reference implementations on random strings."""

import random
import re
import unicodedata
from itertools import batched

import pytest

from atalaya.functions import text
from atalaya.plans.cleaning import clean_html_pages
from tests.brute_force import strip_html
from tests.support import assert_same_rows, evaluate, read_table_records

# Fragments concatenated at random to generate deliberately messy test strings.
FRAGMENTS = [
    *"http HTTP:// www w h @ # _ . , ' a é Ñ ß ü İ Σ ½ 7 한 日 😂 e\u0301 \u0303".split(),
    *" \t\n\u00a0\u2003\u0085",
]


@pytest.fixture(scope="module")
def messy_texts():
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]


def reference_clean_text(lowercase_text):
    for pattern, replacement in (
        (r"(http|www)\S+", ""),
        (r"@\w+", ""),
        (r"#(?=\w)", ""),
    ):
        lowercase_text = re.sub(pattern, replacement, lowercase_text)
    return " ".join(re.findall(r"\w+", lowercase_text))


def test_clean_text_removes_urls_mentions_and_punctuation(spark):
    examples = {
        "Él niño #Perú @juan http://x.example/a  año—‘raro’ ß 50% _x": "él niño perú año raro ß 50 _x",
        "cafe\u0301s": "cafe s",
        "awww. www": "a www",
        None: "",
    }
    assert evaluate(spark, examples, text.clean_text("value")) == list(
        examples.values()
    )


def test_clean_text_matches_reference_implementation(spark, messy_texts):
    lowercase_texts = [value.lower() for value in messy_texts]
    assert evaluate(spark, lowercase_texts, text.clean_text("value")) == [
        reference_clean_text(value) for value in lowercase_texts
    ]


def test_fold_accents_matches_nfd_without_nonspacing_marks(spark, messy_texts):
    composed_chars = [
        char
        for char in map(chr, range(0x30000))
        if not unicodedata.is_normalized("NFD", char)
    ]
    values = [
        *messy_texts,
        *map(" ".join, batched(composed_chars, 50)),
        "".join(map(chr, range(0xC0, 0x500))),
        "ﬁ ø Ł",
    ]
    nonspacing_marks = {
        code: None for code in range(0x30000) if unicodedata.category(chr(code)) == "Mn"
    }
    expected = [
        unicodedata.normalize("NFD", value).translate(nonspacing_marks)
        for value in values
    ]
    assert evaluate(spark, values, text.fold_accents("value")) == expected
    assert evaluate(spark, expected, text.fold_accents("value")) == expected


def test_collapse_and_trim_handle_unicode_whitespace(spark, messy_texts):
    values = [
        *messy_texts,
        text.WHITE_SPACE + "a" + text.WHITE_SPACE + "\u200b" + text.WHITE_SPACE,
    ]
    assert evaluate(spark, values, text.collapse_whitespace("value")) == [
        " ".join(value.split()) for value in values
    ]
    assert evaluate(spark, values, text.trim_whitespace("value")) == [
        value.strip() for value in values
    ]


def test_truncate_text_respects_word_boundaries_and_is_idempotent(spark):
    values = ["😂" * 600, "😂" * 601, "palabra " * 100]
    expected = ["😂" * 600, "😂" * 597 + "…", "palabra " * 73 + "palabra…"]
    assert evaluate(spark, values, text.truncate_text("value")) == expected
    assert evaluate(spark, expected, text.truncate_text("value")) == expected


def test_language_markers_count_each_marker_once(spark):
    actual = evaluate(
        spark,
        ["El año de la de la", "the and you é la", "la,de", None],
        text.count_language_markers("value"),
    )
    assert [tuple(row.values()) for row in actual] == [
        (5, 0, True),
        (2, 3, False),
        (0, 0, False),
        (0, 0, False),
    ]


def test_language_markers_support_special_characters(spark):
    marker_counts = text.count_language_markers(
        "value", spanish=["l'", "\\"], english=["x"]
    )
    assert evaluate(spark, ["l'a \\"], marker_counts) == [
        {"spanish_markers": 2, "english_markers": 0, "is_spanish": True}
    ]


def test_html_entities_are_decoded_once_after_stripping_tags(spark):
    examples = {
        "<p>&lt;b&gt;</p><p>&amp;lt;</p>": "<b> &lt;",
        "<style>p {}</style>a&nbsp;&ntilde;&#241;&#xF1; &inventada;": "p {} a ñññ &inventada;",
        "sin<br\n/>entidades": "sin entidades",
        None: "",
    }
    assert evaluate(spark, examples, text.html_to_text("value")) == list(
        examples.values()
    )


def test_html_to_text_decodes_only_exact_entity_matches_and_tolerates_malformed_input(
    spark,
):
    # Synthetic adversarial markup.
    examples = {
        "&notaref; &copyright; &copy; &copy &ampx": "&notaref; &copyright; © © &ampx",
        f"a&#{'9' * 4400};b &#x{'f' * 4400}": "a\ufffdb \ufffd",
        f"&#{'0' * 4400}65; &#0; &#xD800; &#; &#x;": "A \ufffd \ufffd &#; &#x;",
        "<b>a</b>" + "<" * 300_000: "a " + "<" * 300_000,
    }
    assert evaluate(spark, examples, text.html_to_text("value")) == list(
        examples.values()
    )


def test_clean_html_pages(spark, data_dir):
    pages = read_table_records(data_dir, "pages")
    expected = [
        {"page_id": page["page_id"], "text": strip_html(page["html"])} for page in pages
    ]
    assert_same_rows(clean_html_pages(spark, data_dir), expected)
