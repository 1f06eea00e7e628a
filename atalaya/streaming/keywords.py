"""Streaming keyword analysis: approximate heavy hitters in bounded memory, and top TF-IDF words per post."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr

from atalaya.operators import tfidf
from atalaya.operators.groups import top_rows
from atalaya.operators.joins import choose_join
from atalaya.operators.layout import repartition_if_small
from atalaya.plans.keywords import tfidf_terms
from atalaya.plans.reports import TOP_KEYWORDS
from atalaya.sources.stores import StoredTable
from atalaya.sources.tables import stream_table
from atalaya.streaming.job import StreamJob, Workspace

COUNTERS = 2000
WORDS_PER_POST = 3


class FrequentKeywords(StreamJob):
    """Tracks the most frequent keywords in hate posts using a fixed number of counters.

    The counters are a Misra-Gries summary, merged with each batch's exact counts as in Agarwal et
    al., "Mergeable Summaries" (2012). After N keyword occurrences, estimates undercount by at most
    N / (counters + 1) and never overcount.
    """

    name = "frequent_keywords"

    def __init__(self, workspace: Workspace, counters: int = COUNTERS):
        super().__init__(workspace)
        self.counters = counters
        # "credit" determines eviction. "estimate" counts a word's occurrences since it last entered the summary.
        self.summary = workspace.table(
            self.name, "word string, credit bigint, estimate bigint, total_uses bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter("is_hate_speech").select(
            explode(tfidf.extract_keywords("text")).alias("word")
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if not self.summary.has_reached(batch_id):
            self.fan_out(batch.groupBy("word").count(), batch_id, self._merge)

    def _merge(self, batch_counts: DataFrame, batch_id: int) -> None:
        new_entries = batch_counts.selectExpr(
            "word", "count AS credit", "count AS estimate", "count AS new_uses"
        )
        entries = self.summary.read().unionByName(new_entries, allowMissingColumns=True)
        total_uses = entries.selectExpr(
            "coalesce(max(total_uses), 0) + sum(new_uses)"
        ).scalar()
        merged = entries.groupBy("word").agg(
            F.sum("credit").alias("credit"), F.sum("estimate").alias("estimate")
        )
        # Decrement every retained word's credit by the highest credit among the evicted words.
        top_words = top_rows(
            merged, [desc("credit"), "word"], self.counters + 1, "place"
        )
        decrement = expr(f"max(IF(place > {self.counters}, credit, 0)) OVER ()")
        decremented = top_words.withColumns(
            {"credit": col("credit") - decrement, "total_uses": total_uses}
        )
        self.summary.replace(
            decremented.filter(f"place <= {self.counters}").drop("place"),
            position=batch_id,
        )

    def top(self, limit: int = TOP_KEYWORDS) -> DataFrame:
        return (
            self.summary.read()
            .drop("credit")
            .orderBy(desc("estimate"), "word")
            .limit(limit)
        )


class CharacteristicWords(StreamJob):
    """Appends each raw post's top three words by TF-IDF, using stored IDF weights that new posts do not update."""

    name = "characteristic_words"

    def __init__(self, workspace: Workspace, weights: DataFrame):
        super().__init__(workspace)
        self.weights = weights
        self.join = choose_join(weights)
        self.words = workspace.log(
            self.name, "msg_id bigint, word_rank int, word string, weight double"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("msg_id", "text")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        words = tfidf.characteristic_words(
            repartition_if_small(batch, "msg_id"),
            "msg_id",
            self.weights,
            self.join,
            WORDS_PER_POST,
        )
        self.words.append(words, self.batch_name(batch_id))


def approx_top_keywords(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the 50 most frequent keywords in the classified stream's hate posts, using bounded memory."""
    return (
        FrequentKeywords(Workspace(spark, out_dir))
        .catch_up(stream_table(spark, data_dir, "classified_posts"))
        .top()
    )


def stream_tfidf_keywords(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each raw post's top TF-IDF words. The first run fits the IDF weights on historical hate posts."""
    workspace = Workspace(spark, out_dir)
    weights_table = StoredTable(
        workspace.folder / "word_weights", "word string, idf double"
    )
    if not weights_table.versions():
        weights_table.replace(
            tfidf_terms(spark, data_dir).filter("idf > 0").select("word", "idf")
        )
    job = CharacteristicWords(workspace, weights_table.read())
    return job.catch_up(stream_table(spark, data_dir, "raw_posts")).words.read()
