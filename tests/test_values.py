"""Test timestamp, rounding and JSON functions."""

import json
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, lit

from atalaya.functions.numbers import exact_mean, percent, round_score
from atalaya.functions.records import parse_json_object, format_timestamp, to_json_line
from atalaya.functions.times import parse_timestamp, period_start, utc_date
from tests import awkward
from tests.support import evaluate


def round_half_up(numerator, denominator, precision):
    return float(
        (Decimal(numerator) / denominator).quantize(Decimal(precision), ROUND_HALF_UP)
    )


def test_timestamps_are_normalized_to_utc(spark):
    timestamps = [
        "2024-01-02T03:04:05.5",
        "2024-01-02T03:04:05.500Z",
        "2024-01-01T22:04:05.500000-05:00",
    ]
    assert set(evaluate(spark, timestamps, parse_timestamp("value"))) == {
        datetime(2024, 1, 2, 3, 4, 5, 500_000)
    }
    assert set(
        evaluate(spark, timestamps, format_timestamp(parse_timestamp("value")))
    ) == {"2024-01-02T03:04:05.500000Z"}


def test_invalid_timestamps_parse_to_null(spark):
    assert set(evaluate(spark, awkward.INVALID_TIMES, parse_timestamp("value"))) == {
        None
    }


def test_periods_and_dates_use_utc_before_and_after_epoch(spark):
    timestamps = ["1969-12-31T23:59:59.999999", "2025-03-10T00:00:00"]
    timestamp_col = parse_timestamp("value")
    assert evaluate(spark, timestamps, utc_date(timestamp_col)) == [
        date(1969, 12, 31),
        date(2025, 3, 10),
    ]
    expected_starts = [datetime(1969, 12, 31, 23, 59, 30), datetime(2025, 3, 10)]
    assert (
        evaluate(spark, timestamps, period_start(timestamp_col, 30)) == expected_starts
    )


def test_percent_rounds_half_up(spark):
    rows = (
        spark.range(20_000)
        .select("id", percent("id", lit(20_000)), percent("id", lit(0)))
        .collect()
    )
    assert all(
        rate == round_half_up(100 * count, 20_000, "0.01")
        and zero_total_rate == 100 * count
        for count, rate, zero_total_rate in rows
    )


def test_round_score_tolerates_floating_point_error(spark):
    rows = (
        spark.range(1001)
        .select("id", round_score(lit(0.4) + 0.3 + col("id") / 1000 * 0.1))
        .collect()
    )
    assert all(
        score == round_half_up(7000 + step, 10_000, "0.001") for step, score in rows
    )


def test_exact_mean_preserves_precision_over_many_rows(spark):
    scores_df = spark.range(400_000).selectExpr(
        "IF(id % 2 = 0, 0.701D, 0.702D) AS score"
    )
    assert scores_df.select(round_score(exact_mean("score"))).first()[0] == 0.702


def test_malformed_json_parses_to_null(spark):
    assert not any(
        evaluate(
            spark,
            [None, *awkward.MALFORMED_JSON],
            parse_json_object("value", "post_id string"),
        )
    )


def test_truncated_json_parses_to_null(spark):
    payload = json.dumps({"a": "x]}", "b": {"c": [1, {"d": None}]}, "n": 12})
    prefixes = [payload[:end] for end in range(len(payload) + 1)]
    *truncated, complete = evaluate(
        spark, prefixes, parse_json_object("value", "a string, n int")
    )
    assert not any(truncated) and complete == {"a": "x]}", "n": 12}


def test_json_object_validation_matches_stdlib(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Synthetic malformed and adversarial payloads.
    rng = random.Random(5)
    fragments = [
        *'{}[],:" 1',
        '{"a":"b"}',
        '{"n":"x"}',
        "{}",
        '"a":',
        '"n":',
        '],"x":[',
        "]}",
        '{"n":',
        "null",
        "true",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(20_000)
    ]
    texts += [
        '{"a":"b"}],"x":[1',
        '{"a":"a"}],"closed":true}',
        '{"a":"a"},{"a":"b"}',
        '{"a":"a"}]}',
    ]
    valid_flags = evaluate(
        spark, texts, parse_json_object("value", "a string, n int").isNotNull()
    )
    assert [
        text
        for text, is_valid in zip(texts, valid_flags)
        if is_valid != is_json_object(text)
    ] == []


def test_exact_mean_ignores_null_and_invalid_scores(spark):
    scores_df = spark.sql(
        "SELECT explode(array(0.9D, double('NaN'), double('inf'), 1e17, NULL)) AS score"
    )
    assert scores_df.select(exact_mean("score")).first()[0] == 0.9


def test_field_type_mismatch_does_not_invalidate_record(spark):
    texts = ['{"n": "x", "tags": {"k": 1}, "a": 5}', "{}"]
    actual = evaluate(
        spark, texts, parse_json_object("value", "a string, n int, tags array<string>")
    )
    assert actual == [
        {"a": "5", "n": None, "tags": None},
        {"a": None, "n": None, "tags": None},
    ]


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    numbers = ["1.50", "-0.0", "1e3", "2.5E-7", "12345678.9012345678901", "70"]
    texts = [
        f'{{"score": 1.50, "text" : {number} , "about": {{"label":{number}}}}}'
        for number in numbers
    ]
    text_with_json = 'it says {"text": 1.50}'
    # Synthetic payloads with malformed numeric literals.
    malformed = [
        f'{{"text": {number}}}' for number in ("1.", "01.5", "1.5e", "1.5.2", ".5")
    ]
    parsed_col = parse_json_object(
        "value", "text string, score double, about struct<label string>"
    )
    assert evaluate(
        spark, [*texts, json.dumps({"text": text_with_json}), *malformed], parsed_col
    ) == [
        *(
            {"text": number, "score": 1.5, "about": {"label": number}}
            for number in numbers
        ),
        {"text": text_with_json, "score": None, "about": None},
        *[None] * len(malformed),
    ]


def test_json_lines_round_trip_all_characters(spark):
    texts = [text for text in awkward.TEXTS if text is not None]
    lines = evaluate(spark, texts, to_json_line("value"))
    assert [json.loads(line)["value"] for line in lines] == texts
    assert "\n" not in "".join(lines) and "niño" in "".join(lines)
