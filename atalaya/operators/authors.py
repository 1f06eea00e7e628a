"""Author behaviour profiles and risk scores."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr

from atalaya.functions.numbers import exact_count, exact_sum, safe_mean, round_score
from atalaya.functions.times import parse_timestamp

PROFILE_FIELDS = (
    "author",
    "total_posts",
    "hate_posts",
    "terruco_posts",
    "avg_toxicity",
    "max_toxicity",
    "platforms_used",
    "first_seen",
    "last_seen",
    "risk_score",
)


@dataclass(frozen=True)
class RiskWeights:
    """Risk score weights for mean toxicity and the fractions of hate speech and terruco posts."""

    toxicity: float = 0.4
    hate: float = 0.35
    terruco: float = 0.25


DEFAULT_RISK_WEIGHTS = RiskWeights()


def aggregate_author_stats(posts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute mergeable statistics and ``extra_aggs`` per author, skipping null or empty authors."""
    authored_posts = posts.filter("author != ''").withColumn(
        "processed_at", parse_timestamp("processed_at")
    )
    return authored_posts.groupBy("author").agg(
        count("*").alias("total_posts"),
        count_if("is_hate_speech").alias("hate_posts"),
        count_if("is_terruco").alias("terruco_posts"),
        exact_sum("toxicity_score").alias("toxicity_sum"),
        exact_count("toxicity_score").alias("scored_posts"),
        F.max("toxicity_score").alias("max_toxicity"),
        F.min("processed_at").alias("first_seen"),
        F.max("processed_at").alias("last_seen"),
        *extra_aggs,
    )


def with_risk_score(
    author_stats: DataFrame, weights: RiskWeights = DEFAULT_RISK_WEIGHTS
) -> DataFrame:
    """Add ``avg_toxicity`` and ``risk_score``; both are null for an author without any toxicity score."""
    weighted_flag_rate = expr(
        f"(double({weights.hate}) * hate_posts + double({weights.terruco}) * terruco_posts) / total_posts"
    )
    avg_toxicity = safe_mean("toxicity_sum", "scored_posts")
    risk_score = round_score(avg_toxicity * weights.toxicity + weighted_flag_rate)
    return author_stats.withColumns(
        {"avg_toxicity": avg_toxicity, "risk_score": risk_score}
    )


def profile_authors(
    posts: DataFrame, weights: RiskWeights = DEFAULT_RISK_WEIGHTS
) -> DataFrame:
    """Return ``PROFILE_FIELDS`` for each non-empty author. Map-side aggregation limits skew from prolific authors."""
    author_stats = aggregate_author_stats(
        posts, count_distinct("source").alias("platforms_used")
    )
    return with_risk_score(author_stats, weights).select(*PROFILE_FIELDS)
