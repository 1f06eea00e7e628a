"""The classifier and the term matching under it. The insults here are made up for the tests."""

import random
import re

import pytest

from atalaya.functions.verdicts import ClassifierRules
from atalaya.operators import matching
from atalaya.operators.classify import (
    FLAT_VERDICT_COLUMNS,
    classify,
    find_party_mentions,
    with_topics,
)
from atalaya.operators.matching import Lexicon, with_term_hits
from atalaya.plans.text_analysis import classify_posts
from atalaya.plans.text_analysis_sql import CLASSIFY_POSTS_SQL
from atalaya.sources.tables import read_table, stream_table
from tests.support import assert_matches_sql, records


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.of(
        spark,
        hate={"hate": ["brucaño", "zorlos", "zorlo", "zorlo de barro"]},
        category={"racial": ["brucaño"], "regional": ["brucaño", "lomerizo"]},
        side={
            "izquierda": ["expropiar", "gremio"],
            "derecha": ["libre mercado", "Inversión"],
        },
        topic={"medioambiente": ["río"], "seguridad": ["robo"]},
        party={"Alianza": ["app"], "Faro": ["union del faro"]},
    )


def posts(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "number int, text string")


def verdicts(spark, lexicon, text, rules=ClassifierRules()):
    return records(
        classify(posts(spark, text), lexicon, rules)
        .selectExpr(*FLAT_VERDICT_COLUMNS)
        .drop("text_preview")
    )[0]


def test_toxic_post_populates_all_verdict_columns(spark, lexicon):
    assert verdicts(
        spark,
        lexicon,
        "Este brucaño comunista quiere expropiar todo, terruco de mierda",
    ) == {
        "is_hate_speech": True,
        "hate_words": ["brucaño"],
        "is_terruco": True,
        "terruco_matches": ["terruco", "comunista"],
        "sentiment_score": -0.222,
        "sentiment_label": "negativo",
        "political_label": "izquierda",
        "polarization_index": 1.0,
        "discrimination_types": ["racial", "regional"],
        "toxicity_score": 0.822,
        "needs_review": True,
    }


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            None,
            {
                "hate_words": [],
                "sentiment_label": "neutro",
                "political_label": "neutro",
                "toxicity_score": 0.0,
            },
        ),
        (
            "el libre mercado y la inversion",
            {"political_label": "derecha", "polarization_index": 1.0},
        ),
        (
            "gremio gremio e inversiones",
            {"political_label": "izquierda", "polarization_index": 0.0},
        ),
        (
            "Gracias a todos por el esfuerzo, trabajemos juntos por el país",
            {"sentiment_score": 0.182},
        ),
        ("No, bueno", {"sentiment_score": -1.0, "toxicity_score": 0.1}),
        (
            "zorlo de barro, ZORLOS y #brucanos",
            {"hate_words": ["brucaño", "zorlos", "zorlo", "zorlo de barro"]},
        ),
        (
            "zorlollo @zorlo www.zorlo.example caviares narcoterrorista",
            {"toxicity_score": 0.0},
        ),
        ("brucaño", {"toxicity_score": 0.5, "needs_review": False}),
        ("relleno " * 50_000 + "zorlo", {"hate_words": ["zorlo"]}),
    ],
    ids=lambda value: str(value)[:20],
)
def test_classification_edge_cases(spark, lexicon, text, expected):
    actual = verdicts(spark, lexicon, text)
    assert {name: actual[name] for name in expected} == expected


def test_classifier_rules_are_configurable(spark, lexicon):
    rules = ClassifierRules(
        negative_words=["gris"],
        negations=[],
        terruco_groups=[],
        negativity_weight=0.5,
        review_above=0.2,
    )
    actual = verdicts(spark, lexicon, "no gris terruco mal", rules)
    assert (
        actual["terruco_matches"],
        actual["toxicity_score"],
        actual["needs_review"],
    ) == ([], 0.25, True)


def test_topics_match_whole_words_but_not_plurals(spark, lexicon):
    tagged_df = with_topics(
        posts(spark, "barrios, robot, robos", "@ROBO en el ri\u0301o", None), lexicon
    )
    assert [row.topics for row in tagged_df.collect()] == [
        ["otros"],
        ["medioambiente", "seguridad"],
        ["otros"],
    ]


def test_party_terms_match_substrings_and_are_accent_sensitive(spark, lexicon):
    mentions_df = find_party_mentions(
        posts(spark, "Happy", "la APP.", "Unión del Faro"), lexicon
    )
    assert mentions_df.select("number", "party", "whole_word").collect() == [
        (0, "Alianza", False),
        (1, "Alianza", True),
    ]


@pytest.mark.parametrize(
    ("rule", "pattern"),
    [
        (matching.CLEANED_WORDS, r"(?<![^ ]){}(e?s)?(?![^ ])"),
        (matching.EXACT_WORDS, r"(?<!\w){}(?!\w)"),
        (matching.SUBSTRINGS, "{}"),
    ],
    ids=["plural words", "words", "substrings"],
)
def test_overlapping_terms_all_match(spark, rule, pattern):
    rng = random.Random(3)
    alphabet = "aaess  .😂\\\n"
    terms = ["".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(80)]
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(400)),
    ]
    lexicon_df = spark.createDataFrame(
        [(n, "kind", "label", term) for n, term in enumerate(terms)], matching.LEXICON
    )
    hits_df = with_term_hits(
        posts(spark, *texts), "text", Lexicon(lexicon_df), ["kind"], rule, "hits"
    )
    expected = {
        index: [
            n
            for n, term in enumerate(terms)
            if re.search(pattern.format(re.escape(term)), text or "")
        ]
        for index, text in enumerate(texts)
    }
    assert dict(hits_df.select("number", "hits.entry_id").collect()) == expected


@pytest.mark.parametrize("entries", [0, 2000, 2001, 20_000])
def test_batch_and_streaming_verdicts_match_for_any_lexicon_size(
    spark, awkward_dir, tmp_path, entries
):
    lexicon_df = read_table(spark, awkward_dir, "lexicon")
    padding_df = spark.range(max(entries - lexicon_df.count(), 0))
    lexicon = Lexicon(
        lexicon_df.union(
            padding_df.selectExpr("id + 100000", "'hate'", "'hate'", "md5(string(id))")
        )
    )
    assert_matches_sql(
        classify_posts(spark, awkward_dir, lexicon), CLASSIFY_POSTS_SQL, awkward_dir
    )
    classified_df = classify(stream_table(spark, awkward_dir, "raw_posts"), lexicon)
    writer = classified_df.selectExpr(
        "msg_id", "post_id", *FLAT_VERDICT_COLUMNS
    ).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), CLASSIFY_POSTS_SQL, awkward_dir
    )


def test_search_excludes_terms_of_other_kinds(spark, capsys):
    lexicon = Lexicon.of(
        spark,
        hate={"hate": [f"unrelated{n}" for n in range(3000)]},
        party={"Alianza": ["app"]},
    )
    find_party_mentions(posts(spark, "la app"), lexicon).explain()
    plan = capsys.readouterr().out
    assert "unrelated" not in plan and "Join" not in plan
    with pytest.raises(ValueError, match="max_entries"):
        Lexicon(lexicon.table, max_entries=3000)
