"""Five reports over the classified post history. Each produces a metrics table and a JSON document.

A document's bounded lists (per day, hour or party, and top-N lists) are collected into a single row.
Unbounded lists (per source and per pair of target terms) are streamed to the file in sorted order.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    to_json,
)

from atalaya.filesystem import Location, checkpoint, materialize, resolve_output_dir
from atalaya.functions.numbers import (
    exact_count,
    exact_mean,
    exact_sum,
    safe_mean,
    percent,
    round_score,
)
from atalaya.functions.records import JSON_WRITE_OPTIONS
from atalaya.functions.times import HOUR, parse_timestamp, period_number
from atalaya.functions.verdicts import toxic_count_aggs
from atalaya.operators import tfidf
from atalaya.operators.authors import PROFILE_FIELDS, profile_authors
from atalaya.operators.classify import with_parties, with_targets
from atalaya.operators.cooccurrence import count_cooccurrences
from atalaya.operators.graph import compute_degrees
from atalaya.operators.groups import top_rows
from atalaya.operators.matching import Lexicon
from atalaya.sources.classified import History, load_log_history
from atalaya.sources.tables import load_lexicon

TOP_KEYWORDS = 50
TOP_AUTHORS = 100
HIGH_RISK_ABOVE = 0.4


class ReportResult(NamedTuple):
    """Report output: the result rows, a single-row document and an optional named list of sorted entries."""

    rows: DataFrame
    document: DataFrame
    long_list: tuple[str, DataFrame] | None = None

    def json_pieces(self, provenance: str) -> Iterator[str]:
        """Yield the JSON document in chunks, fetching ``long_list`` to the driver one partition at a time."""

        def as_json(df: DataFrame, *prefix_cols: Column) -> DataFrame:
            return df.select(
                to_json(
                    struct(*prefix_cols, "*"),
                    {**JSON_WRITE_OPTIONS, "ignoreNullFields": "false"},
                )
            )

        yield as_json(self.document, lit(provenance).alias("data_source")).first()[
            0
        ].removesuffix("}")
        if self.long_list:
            name, entries = self.long_list
            yield f',"{name}":['
            for batch_index, batch in enumerate(
                batched(as_json(entries).toLocalIterator(), 10_000)
            ):
                yield ("," if batch_index else "") + ",".join(
                    entry for (entry,) in batch
                )
            yield "]"
        yield "}\n"


@dataclass(frozen=True)
class Report:
    """A report definition: its name, output file and computation."""

    name: str
    file_name: str
    # Input columns required by ``compute``.
    columns: tuple[str, ...]
    compute: Callable[[DataFrame], ReportResult]
    # Adds the required columns that are derived from the post text.
    prepare: Callable[[DataFrame, Lexicon], DataFrame] | None = None
    # True if ``compute`` scans the posts more than once, so they should be materialized first.
    rereads: bool = False

    def write(
        self, posts: DataFrame, provenance: str, output_path: Location
    ) -> DataFrame:
        """Compute the report from prepared posts, atomically overwrite its file and return its rows."""
        result = self.compute(posts)
        (output_path / self.file_name).write_text(result.json_pieces(provenance))
        return result.rows


def prepare_posts(
    history: History,
    lexicon: Lexicon | None,
    *reports: Report,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Load posts from the history, selecting the columns the reports need and any ``carried`` passthrough columns."""
    transforms = [
        lambda df, report=report: report.prepare(df, lexicon)
        for report in reports
        if report.prepare
    ]
    columns = [column for report in reports for column in report.columns]
    return history.posts(*transforms).select(*dict.fromkeys([*columns, *carried]))


def _collect_sorted_structs(
    name: str, fields: str, order_by: str, condition: str = "true"
) -> Column:
    """Aggregate ``fields`` of the rows matching ``condition`` into an array of structs sorted by ``order_by``."""
    items = f"collect_list(struct({order_by}, struct({fields}) AS item)) FILTER (WHERE {condition})"
    return expr(f"sort_array({items}).item AS {name}")


def _build_historical_report(posts: DataFrame) -> ReportResult:
    # Every section rolls up from this small per-source, per-hour table, so the posts are aggregated only once.
    hourly_stats = posts.groupBy(
        "source", period_number(parse_timestamp("processed_at"), HOUR).alias("hour")
    ).agg(
        count("*").alias("total"),
        *toxic_count_aggs(),
        exact_sum("toxicity_score").alias("toxicity_sum"),
        exact_count("toxicity_score").alias("scored"),
    )
    buckets = hourly_stats.selectExpr(
        """stack(4, 'overall', 'all',
                    'source', source,
                    'day', string(date_from_unix_date(int(floor(hour / 24)))),
                    'hour', lpad(string(pmod(hour, 24)), 2, '0')) AS (section, bucket)""",
        "* EXCEPT (source, hour)",
    )
    overall_placeholder = posts.sparkSession.sql(
        "SELECT 'overall' AS section, 'all' AS bucket"
    )
    mean = coalesce(
        safe_mean(F.sum("toxicity_sum"), F.sum("scored")),
        expr("IF(section = 'overall', 0D, NULL)"),
    )
    counts = (
        expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in ("total", "hate_count", "terruco_count")
    )
    sections = buckets.unionByName(
        overall_placeholder, allowMissingColumns=True
    ).groupBy("section", "bucket")
    rows = checkpoint(sections.agg(*counts, mean.alias("avg_toxicity")))

    metrics = "total, hate_count, terruco_count, avg_toxicity"
    document = rows.select(
        expr("max(total) FILTER (WHERE section = 'overall') AS total_records"),
        expr("max(hate_count) FILTER (WHERE section = 'overall') AS hate_speech_total"),
        expr("max(terruco_count) FILTER (WHERE section = 'overall') AS terruco_total"),
        expr(
            "max(avg_toxicity) FILTER (WHERE section = 'overall') AS avg_toxicity_global"
        ),
        _collect_sorted_structs(
            "daily_trend", f"bucket AS date, {metrics}", "bucket", "section = 'day'"
        ),
        _collect_sorted_structs(
            "hourly_distribution",
            f"try_cast(bucket AS int) AS hour, {metrics}",
            "bucket",
            "section = 'hour'",
        ),
    )
    sources = (
        rows.filter("section = 'source'")
        .drop("section")
        .withColumnRenamed("bucket", "source")
    )
    return ReportResult(rows, document, ("by_source", sources.orderBy("source")))


def _with_hate_text(posts: DataFrame, _: Lexicon | None) -> DataFrame:
    return posts.withColumn("hate_text", expr("IF(is_hate_speech, text, NULL)"))


def _build_keyword_report(posts: DataFrame) -> ReportResult:
    texts = posts.selectExpr("hate_text AS text")
    corpus_size, hate_docs = texts.selectExpr("count(*)", "count(text)").first()
    size_cols = expr(f"{corpus_size}L AS corpus_size"), expr(
        f"{hate_docs}L AS hate_docs"
    )
    hate_texts = texts.filter("text IS NOT NULL")
    keywords = hate_texts.select(explode(tfidf.extract_keywords("text")).alias("word"))
    counts = keywords.groupBy("word").agg(count("*").alias("occurrences"))
    top_keywords = top_rows(
        counts, [desc("occurrences"), "word"], TOP_KEYWORDS, "word_rank"
    )
    rows = checkpoint(
        top_keywords.select("word", "word_rank", "occurrences", *size_cols)
    )

    weights = tfidf.fit_idf(tfidf.count_hashed_features(hate_texts), hate_docs)
    document = rows.select(
        _collect_sorted_structs(
            "top_hate_keywords", "word, occurrences AS count", "word_rank"
        )
    ).select(
        *size_cols,
        lit(tfidf.NUM_FEATURES).alias("tfidf_num_features"),
        "top_hate_keywords",
        weights.select(_collect_sorted_structs("weights", "feature, idf", "feature"))
        .scalar()
        .alias("tfidf_weights"),
    )
    return ReportResult(rows, document)


def _build_cooccurrence_report(posts: DataFrame) -> ReportResult:
    edges = checkpoint(count_cooccurrences(posts.selectExpr("targets AS words")))
    nodes = compute_degrees(edges).selectExpr(
        "'node' AS element", "word AS word1", "'' AS word2", "degree AS weight"
    )
    rows = edges.selectExpr("'edge' AS element", "*").unionByName(nodes)
    document = nodes.select(
        _collect_sorted_structs(
            "nodes", "word1 AS id, word1 AS label, weight AS degree", "-weight, word1"
        )
    )
    sorted_edges = edges.withColumnRenamed("weight", "count").orderBy(
        desc("count"), "word1", "word2"
    )
    return ReportResult(rows, document, ("edges", sorted_edges))


def _build_party_sentiment_report(posts: DataFrame) -> ReportResult:
    by_party = posts.selectExpr(
        "explode(parties) AS party", "sentiment.label", "toxicity_score"
    ).groupBy("party")
    party_stats = by_party.agg(
        count("*").alias("total_mentions"),
        expr("count_if(label = 'positivo') AS positive"),
        expr("count_if(label = 'negativo') AS negative"),
        expr("count_if(label = 'neutro') AS neutral"),
        round_score(exact_mean("toxicity_score")).alias("avg_toxicity"),
    )
    rows = checkpoint(
        party_stats.withColumn("negativity_rate", percent("negative", "total_mentions"))
    )
    document = rows.select(
        expr("coalesce(sum(total_mentions), 0) AS total_mentions"),
        _collect_sorted_structs(
            "parties",
            ", ".join(rows.columns),
            "avg_toxicity IS NULL, -avg_toxicity, party",
        ),
    )
    return ReportResult(rows, document)


def _build_author_risk_report(posts: DataFrame) -> ReportResult:
    profiles = materialize(profile_authors(posts))
    total_users = lit(profiles.count()).cast("bigint")
    high_risk_authors = profiles.filter(col("risk_score") > HIGH_RISK_ABOVE)
    top_authors = high_risk_authors.orderBy(desc("risk_score"), "author").limit(
        TOP_AUTHORS
    )
    # Ranking after the limit still gives global ranks, because every higher-scoring author is also in the top N.
    rank = F.rank().over(Window.orderBy(desc("risk_score"))).cast("bigint")
    rows = checkpoint(
        top_authors.withColumns({"risk_rank": rank, "total_users": total_users})
    )
    document = rows.select(
        total_users.alias("total_users_analyzed"),
        _collect_sorted_structs(
            "high_risk_users",
            ", ".join([*PROFILE_FIELDS, "risk_rank"]),
            "risk_rank, author",
        ),
    )
    return ReportResult(rows, document)


_OUTCOME = ("source", "processed_at", "is_hate_speech", "is_terruco", "toxicity_score")

HISTORICAL = Report(
    "historical", "historical_hate_report.json", _OUTCOME, _build_historical_report
)
KEYWORDS = Report(
    "tfidf",
    "tfidf_keywords.json",
    ("hate_text",),
    _build_keyword_report,
    _with_hate_text,
    rereads=True,
)
COOCCURRENCE = Report(
    "graph",
    "cooccurrence_graph.json",
    ("targets",),
    _build_cooccurrence_report,
    with_targets,
)
PARTY_SENTIMENT = Report(
    "sentiment",
    "sentiment_by_party.json",
    ("parties", "sentiment", "toxicity_score"),
    _build_party_sentiment_report,
    with_parties,
)
AUTHOR_RISK = Report(
    "users", "user_profiles.json", ("author", *_OUTCOME), _build_author_risk_report
)

ALL_REPORTS = (HISTORICAL, KEYWORDS, COOCCURRENCE, PARTY_SENTIMENT, AUTHOR_RISK)


def _run_report(
    report: Report,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    lexicon: Lexicon | None = None,
) -> DataFrame:
    history = load_log_history(spark, data_dir)
    posts = prepare_posts(history, lexicon, report)
    if report.rereads:
        posts = materialize(posts)
    return report.write(posts, history.provenance, resolve_output_dir(spark, out_dir))


def historical_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report post counts, detection counts and mean toxicity overall and by source, UTC day and hour of day."""
    return _run_report(HISTORICAL, spark, data_dir, out_dir)


def keyword_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the 50 most frequent keywords in hate posts. The JSON document also includes the fitted IDF weights."""
    return _run_report(KEYWORDS, spark, data_dir, out_dir)


def cooccurrence_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the target term co-occurrence graph, with a post count per edge and a weighted degree per node."""
    return _run_report(
        COOCCURRENCE, spark, data_dir, out_dir, load_lexicon(spark, data_dir)
    )


def party_sentiment_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the sentiment and toxicity of posts that mention each party or its candidates."""
    return _run_report(
        PARTY_SENTIMENT, spark, data_dir, out_dir, load_lexicon(spark, data_dir)
    )


def author_risk_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the profiles of the top 100 high-risk authors, ranked by risk score."""
    return _run_report(AUTHOR_RISK, spark, data_dir, out_dir)
