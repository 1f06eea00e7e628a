"""Author analytics: profiles, daily distinct counts and the top authors of each burst."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, hll_sketch_agg, when

from atalaya.filesystem import materialize
from atalaya.functions.times import period_start, add_seconds, utc_date
from atalaya.functions.verdicts import is_toxic
from atalaya.operators.authors import DEFAULT_RISK_WEIGHTS, RiskWeights, profile_authors
from atalaya.operators.groups import top_per_group
from atalaya.operators.ordering import with_rank
from atalaya.operators.windows import BURST_SECONDS, burst_alerts, with_valid_timestamp
from atalaya.sources.classified import load_log_history
from atalaya.sources.tables import read_table

AUTHORS_PER_BURST = 3
# Sketches with 2^14 registers have a standard error of 0.8% and take at most 16 kB.
_SKETCH_BITS = 14


def author_profiles(
    spark: SparkSession, data_dir: str, weights: RiskWeights = DEFAULT_RISK_WEIGHTS
) -> DataFrame:
    """Return each author's profile, risk score and global risk rank. Ties share a rank."""
    profiles = materialize(
        profile_authors(load_log_history(spark, data_dir).posts(), weights)
    )
    return with_rank(profiles, "risk_score", "risk_rank")


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of authors and toxic authors, per UTC day and overall (period 'all').

    Only HyperLogLog sketches are shuffled, and the overall estimates merge the daily sketches.
    """
    records = with_valid_timestamp(
        read_table(spark, data_dir, "classified_posts").filter("author != ''")
    )
    daily = records.groupBy(utc_date("processed_at").alias("day")).agg(
        count("*").alias("records"),
        hll_sketch_agg("author", _SKETCH_BITS).alias("authors"),
        hll_sketch_agg(when(is_toxic(), col("author")), _SKETCH_BITS).alias(
            "toxic_authors"
        ),
    )
    sketch_cols = "authors", "toxic_authors"
    overall = daily.selectExpr(
        "'all' AS period",
        "coalesce(sum(records), 0) AS records",
        *(f"hll_union_agg({sketch}, true) AS {sketch}" for sketch in sketch_cols),
    )
    periods = daily.selectExpr(
        "string(day) AS period", "records", *sketch_cols
    ).unionByName(overall)
    estimates = (f"hll_sketch_estimate({sketch}) AS {sketch}" for sketch in sketch_cols)
    return periods.selectExpr("period", "records", *estimates)


def burst_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three authors with the most toxic flags in each burst, with their share of its total."""
    toxic_posts = with_valid_timestamp(
        read_table(spark, data_dir, "classified_posts").filter(is_toxic())
    )
    window_end = add_seconds(
        period_start("processed_at", BURST_SECONDS), BURST_SECONDS
    ).alias("window_end")
    grouped = toxic_posts.filter("author != ''").groupBy(window_end, "author")
    counts = grouped.agg(
        expr("count_if(is_hate_speech) + count_if(is_terruco) AS author_toxic")
    )
    ranked = top_per_group(
        counts,
        ["window_end"],
        [desc("author_toxic"), "author"],
        AUTHORS_PER_BURST,
        "author_rank",
    )
    return ranked.join(burst_alerts(toxic_posts), "window_end").selectExpr(
        "window_end",
        "author_rank",
        "author",
        "author_toxic",
        "total_toxic",
        "author_toxic / total_toxic AS share",
    )
