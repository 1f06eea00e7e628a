"""Breakdowns of the classified history by topic, party, political leaning and discrimination type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, expr, unix_date

from atalaya.functions.numbers import percent
from atalaya.functions.text import fill_unknown
from atalaya.functions.times import utc_date
from atalaya.functions.verdicts import is_polarized, toxic_count_aggs
from atalaya.operators.classify import with_parties, with_topics
from atalaya.operators.windows import with_valid_timestamp
from atalaya.sources.classified import Step, load_log_history
from atalaya.sources.tables import load_lexicon

_WEEK_DAYS = 7


def _load_dated_posts(spark: SparkSession, data_dir: str, *steps: Step) -> DataFrame:
    return with_valid_timestamp(
        load_log_history(spark, data_dir).posts(*steps)
    ).withColumn("report_date", utc_date("processed_at"))


def topic_toxicity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post counts, detection counts and mean toxicity per UTC day and political topic."""
    lexicon = load_lexicon(spark, data_dir)
    return (
        _load_dated_posts(
            spark, data_dir, lambda records: with_topics(records, lexicon)
        )
        .withColumn("topic", explode("topics"))
        .groupBy("report_date", "topic")
        .agg(
            count("*").alias("posts"),
            *toxic_count_aggs(),
            avg("toxicity_score").alias("avg_toxicity"),
        )
    )


def party_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per party and UTC day, with daily and rolling seven-day negativity rates."""
    lexicon = load_lexicon(spark, data_dir)
    daily_counts = (
        _load_dated_posts(
            spark, data_dir, lambda records: with_parties(records, lexicon)
        )
        .withColumn("party", explode("parties"))
        .groupBy("party", "report_date")
        .agg(
            count("*").alias("mentions"),
            expr("count_if(sentiment.label = 'negativo') AS negative"),
        )
    )
    window_7d = (
        Window.partitionBy("party")
        .orderBy(unix_date("report_date"))
        .rangeBetween(1 - _WEEK_DAYS, 0)
    )
    return daily_counts.withColumns(
        {
            "negativity_rate": percent("negative", "mentions"),
            "negativity_rate_7d": percent(
                F.sum("negative").over(window_7d), F.sum("mentions").over(window_7d)
            ),
        }
    )


def polarization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count left, right and polarized posts per UTC day and platform, with the mean polarization of partisan posts."""
    label_col = "political_classification.label"
    partisan_index = f"IF({label_col} IN ('izquierda', 'derecha'), political_classification.polarization_index, NULL)"
    return (
        _load_dated_posts(spark, data_dir)
        .groupBy("report_date", fill_unknown("source").alias("source"))
        .agg(
            count("*").alias("posts"),
            expr(f"count_if({label_col} = 'izquierda') AS left_posts"),
            expr(f"count_if({label_col} = 'derecha') AS right_posts"),
            count_if(is_polarized()).alias("polarized_posts"),
            expr(f"avg({partisan_index}) AS avg_polarization"),
        )
    )


def discrimination_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post and author counts, share of platform posts and mean toxicity by platform and discrimination type."""
    posts = (
        load_log_history(spark, data_dir)
        .posts()
        .withColumn("source", fill_unknown("source"))
    )
    # Also count every post under a null category to get the platform total in the same pass.
    categories = (
        "array_union(array(string(NULL)), coalesce(discrimination_types, array()))"
    )
    return (
        posts.selectExpr(
            "source", "author", "toxicity_score", f"explode({categories}) AS category"
        )
        .groupBy("source", "category")
        .agg(
            count("*").alias("posts"),
            expr(
                "count(DISTINCT IF(category IS NOT NULL AND author != '', author, NULL)) AS authors"
            ),
            avg("toxicity_score").alias("avg_toxicity"),
        )
        .withColumn(
            "share", col("posts") / F.max("posts").over(Window.partitionBy("source"))
        )
        .filter("category IS NOT NULL")
        .select("source", "category", "posts", "authors", "share", "avg_toxicity")
    )
