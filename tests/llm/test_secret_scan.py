"""The random forest and the secret scan. Every credential here is made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import avg, col, expr, lit

from atalaya.llm.forest import ForestConfig, train_random_forest
from atalaya.llm.secret_scan import (
    CANDIDATE_PATTERN,
    get_most_common_words,
    find_candidates,
    scan_secrets,
    train_secret_model,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def finding(number):
    digest = hashlib.sha256(str(number).encode()).hexdigest()
    identifier = generate_text(number, 9).replace(" ", "_")
    prefix, value, path, is_secret = [
        ('api_token = "', digest[:40], "config/app.py", True),
        ("Bearer ", digest[:32], "notes.txt", True),
        ('api_token = "', digest[:40], "tests/fixtures.py", False),
        ("commit ", digest[:40], "notes.txt", False),
        ('api_token = "', identifier, "config/app.py", False),
    ][number % 5]
    return (
        value,
        f"{generate_text(-number, 5)} {prefix}",
        f'" {generate_text(number, 4)}',
        path,
        is_secret,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, None, None, None, False), (*finding(0)[:4], None)]
    findings_df = spark.createDataFrame(
        [*map(finding, range(300)), *edge_case_rows], FINDINGS_SCHEMA
    ).coalesce(2)
    return train_secret_model(
        findings_df,
        get_most_common_words(
            documents(spark, [(1, generate_text(0, 3000)), (2, None)])
        ),
    )


def test_random_forest_learns_feature_interaction_despite_noise(spark):
    rng = random.Random(0)
    points = [(n, rng.random(), rng.random(), rng.random()) for n in range(3000)]
    examples_df = spark.createDataFrame(
        points, "n long, x double, y double, noise double"
    ).coalesce(2)
    examples_df = examples_df.withColumn("truth", expr("(x > 0.25) = (y > 0.75)"))
    train_df = examples_df.filter("n < 2000").withColumn(
        "label", expr("truth != (n % 12 = 0)")
    )
    forest = train_random_forest(
        train_df, ["x", "y", "noise"], "label", ForestConfig(trees=9, depth=4)
    )
    assert len(set(forest.trees)) == 9
    is_correct = (forest.probability() >= 0.5) == col("truth")
    assert (
        examples_df.filter("n >= 2000").select(avg(is_correct.cast("int"))).first()[0]
        > 0.95
    )


def test_rejects_false_positives_in_unseen_documents(spark, model):
    cases = {number: finding(number) for number in range(1000, 1100)}
    rows = [
        (doc_id, before + value + after, path)
        for doc_id, (value, before, after, path, _) in cases.items()
    ]
    findings_df = scan_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), model
    )
    assert {row.doc_id: row.is_secret for row in findings_df.collect()} == {
        doc_id: case[-1] for doc_id, case in cases.items()
    }
    assert "Python" not in get_executed_plan(
        findings_df
    ) and "Arrow" not in get_executed_plan(findings_df)


def test_candidates_include_offsets_and_context(spark):
    text = f"{'a' * 16} 😀 ñ pwd = 'p@ss.w0rd!' short {'b' * 20}==\n{generate_text(1, 5000)} {'a' * 16}"
    docs_df = documents(spark, [(1, text)] * 2).withColumn("source", lit("p"))
    candidates = find_candidates(docs_df).orderBy("start").collect()
    assert [(row.start, row.value) for row in candidates] == [
        (match.start(), match[0])
        for match in re.finditer(CANDIDATE_PATTERN.replace("[:=] ?.", "= ."), text)
    ]
    assert (candidates[1].before, candidates[1].after) == (" 😀 ñ pwd = '", "' short ")


def test_scan_handles_edge_case_and_empty_input(spark, model):
    docs_df = make_edge_case_documents(spark).withColumn("source", lit(None))
    assert scan_secrets(docs_df, model).drop("probability").collect() == [
        (5, None, 0, 50_000, "xxx", False)
    ]
    assert scan_secrets(docs_df.limit(0), model).collect() == []


def test_flags_every_candidate_without_training_data(spark):
    untrained_model = train_secret_model(
        spark.createDataFrame([], FINDINGS_SCHEMA),
        get_most_common_words(documents(spark, [])),
    )
    docs_df = documents(spark, [(None, "a" * 20)]).withColumn("source", lit("p"))
    assert scan_secrets(docs_df, untrained_model).collect() == [
        (None, "p", 0, 20, "aaa", 0.5, True)
    ]
