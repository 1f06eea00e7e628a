"""ML models that complement the lexicon: a hate speech classifier and theme clustering of hate posts."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, exists, expr, min_by, unwrap_udt

from atalaya.filesystem import Location, checkpoint, materialize, resolve_output_dir
from atalaya.functions.text import preview
from atalaya.operators import naive_bayes, tfidf
from atalaya.operators.classify import PREVIEW_LENGTH, with_cleaned_text
from atalaya.operators.groups import top_per_group
from atalaya.operators.joins import broadcast_join
from atalaya.operators.layout import repartition_if_small
from atalaya.plans.keywords import hate_posts
from atalaya.sources.corpus_files import parse_annotated_records
from atalaya.sources.stores import StoredTable
from atalaya.sources.tables import read_table

QUALITY_FILE = "hate_model_quality.json"
THEMES = 8
WORDS_PER_THEME = 10
_THEME_FEATURES = 2**14

# Hold out 3/16 of the texts. Splitting on a hash of the text keeps duplicates from leaking into the test set.
_TRAIN_TEST_SPLIT_EXPR = (
    "IF(left(md5(lower(text)), 1) IN ('0', '1', '2'), 'test', 'train')"
)


def hate_model_table(base_path: Location) -> StoredTable:
    """Return the model table written by :func:`hate_text_model`; apply it to new posts with ``naive_bayes.score``."""
    return StoredTable(base_path / "hate_model", naive_bayes.MODEL_SCHEMA)


def evaluate_holdout(predictions: DataFrame) -> dict:
    """Compute accuracy, precision, recall and ROC AUC. Undefined metrics are None."""
    metrics = predictions.selectExpr(
        "count(*) AS examples",
        "count_if(label) AS hateful",
        "avg(int(predicted = label)) AS accuracy",
        "avg(int(label)) FILTER (WHERE predicted) AS precision",
        "avg(int(predicted)) FILTER (WHERE label) AS recall",
    ).first()
    auc = None
    if 0 < metrics.hateful < metrics.examples:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        auc = evaluator.evaluate(
            predictions.selectExpr("probability", "double(label) AS label")
        )
    return metrics.asDict() | {"area_under_roc": auc}


def hate_text_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a hate speech classifier on hand-labelled tweets and score both the training and test sets.

    Saves the model as ``hate_model`` and writes its test set metrics to a JSON file.
    """
    output_path = resolve_output_dir(spark, out_dir)
    records = parse_annotated_records(
        repartition_if_small(read_table(spark, data_dir, "annotated_lines"), "line_id")
    )
    examples = materialize(
        records.selectExpr(
            "line_id",
            "text",
            f"{_TRAIN_TEST_SPLIT_EXPR} AS fold",
            "is_hate_speech AS label",
        )
    )
    examples = examples.filter("text IS NOT NULL")
    model = hate_model_table(output_path)
    model.replace(naive_bayes.fit(examples.filter("fold = 'train'")))
    predictions = naive_bayes.score(
        examples, model.read(), ["line_id", "fold", "label"]
    )
    predictions = materialize(
        predictions.selectExpr("*", "probability > 0.5 AS predicted")
    )
    (output_path / QUALITY_FILE).write_text(
        json.dumps(evaluate_holdout(predictions.filter("fold = 'test'")))
    )
    return predictions


def with_theme(posts: DataFrame, themes: int, seed: int) -> DataFrame:
    """Add a ``theme`` cluster ID using spherical k-means on the TF-IDF vectors of ``words``.

    ``theme`` is null for posts with a zero vector, i.e. those sharing no informative word with another post.
    """
    if posts.isEmpty():
        return posts.selectExpr("*", "int(NULL) AS theme")
    term_freqs = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=_THEME_FEATURES
    ).transform(posts)
    idf_model = IDF(
        inputCol="counts", outputCol="features", minDocFreq=tfidf.MIN_DOC_FREQ
    ).fit(term_freqs)
    vectorized = materialize(idf_model.transform(term_freqs).drop("counts"))
    is_nonzero_vector = exists(
        unwrap_udt("features")["values"], lambda weight: weight > 0
    )
    clusterable = vectorized.filter(is_nonzero_vector)
    unclustered = vectorized.filter(~is_nonzero_vector).selectExpr(
        *posts.columns, "int(NULL) AS theme"
    )
    if clusterable.isEmpty():
        return unclustered
    kmeans = KMeans(
        k=themes, distanceMeasure="cosine", maxIter=15, seed=seed, predictionCol="theme"
    )
    return (
        kmeans.fit(clusterable)
        .transform(clusterable)
        .select(*posts.columns, "theme")
        .unionByName(unclustered)
    )


def hate_theme_clusters(
    spark: SparkSession, data_dir: str, themes: int = THEMES, seed: int = 1
) -> DataFrame:
    """Return up to ``themes`` clusters of hate posts, each with its size, most distinctive words and an example.

    Unclustered posts are reported in an additional row with a null ``theme``.
    """
    texts = hate_posts(read_table(spark, data_dir, "classified_posts"))
    posts = materialize(
        with_cleaned_text(texts).select(
            "post_id",
            preview("text", PREVIEW_LENGTH).alias("preview"),
            tfidf.extract_keywords("folded").alias("words"),
        )
    )
    total = max(posts.count(), 1)
    clustered = with_theme(posts, themes, seed)
    sizes = checkpoint(
        clustered.groupBy("theme").agg(
            count("*").alias("posts"),
            F.min("post_id").alias("example_post_id"),
            min_by("preview", "post_id").alias("example_preview"),
        )
    )
    doc_freqs = (
        clustered.selectExpr("theme", "explode(array_distinct(words)) AS word")
        .groupBy("theme", "word")
        .count()
    )
    # A word is distinctive if its relative document frequency in the theme is high and well above the overall rate.
    contrast = f"count / posts * ln(count / posts / (sum(count) OVER (PARTITION BY word) / {total})) AS contrast"
    scored = broadcast_join(
        doc_freqs, sizes.select("theme", "posts"), ["theme"]
    ).selectExpr("theme", "word", contrast)
    by_theme = top_per_group(
        scored, ["theme"], [desc("contrast"), "word"], WORDS_PER_THEME, "place"
    ).groupBy("theme")
    top_words = by_theme.agg(
        expr("sort_array(collect_list(struct(place, word))).word AS top_words")
    )
    return broadcast_join(sizes, top_words, ["theme"], "left").selectExpr(
        "theme",
        "posts",
        f"posts / {total} AS share",
        "coalesce(top_words, array()) AS top_words",
        "example_post_id",
        "example_preview",
    )
