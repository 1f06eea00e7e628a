"""Keyword analysis of hate posts: TF-IDF scores, graph centrality and co-occurrence clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, count

from atalaya.filesystem import checkpoint, materialize
from atalaya.operators import graph, tfidf
from atalaya.operators.cooccurrence import count_repeated_cooccurrences
from atalaya.operators.joins import choose_join
from atalaya.sources.classified import deduplicate_posts
from atalaya.sources.tables import read_table

# Two keywords are connected if the Jaccard similarity of their post sets is at least 1 / this value.
TIE_SAMPLE_MODULUS = 5


def hate_posts(classified_log: DataFrame) -> DataFrame:
    """Return ``post_id`` and ``text`` for posts whose first record is hate speech and has non-null text."""
    # Null out non-hate text first to keep it out of the deduplication shuffle.
    records = classified_log.selectExpr(
        "record_id", "post_id", "IF(is_hate_speech, text, NULL) AS text"
    )
    return deduplicate_posts(records).filter("text IS NOT NULL").drop("record_id")


def _load_hate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hate_posts(read_table(spark, data_dir, "classified_posts"))


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term frequency, document frequency and TF-IDF score of each word in the hate posts."""
    posts = materialize(_load_hate_posts(spark, data_dir).select("text"))
    return tfidf.word_weights(posts, posts.count()).selectExpr(
        "*", "term_freq * idf AS score"
    )


def tfidf_features(
    spark: SparkSession, data_dir: str, num_features: int = tfidf.NUM_FEATURES
) -> DataFrame:
    """Return each hate post's sparse vector of hashed TF-IDF weights, one row per feature present in the post."""
    posts = materialize(_load_hate_posts(spark, data_dir))
    counts = tfidf.count_hashed_features(posts, num_features).drop("text")
    return tfidf.with_tfidf_weight(counts, tfidf.fit_idf(counts, posts.count()))


def keyword_graph_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute the weighted PageRank of keywords, which share an edge if they co-occur in at least two hate posts."""
    edges = count_repeated_cooccurrences(
        _load_hate_posts(spark, data_dir).select(
            tfidf.extract_keywords("text").alias("words")
        )
    )
    return graph.page_rank(materialize(edges), iterations)


def keyword_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of hate keywords that frequently co-occur, as in slogans and copy-pasted text."""
    posts = materialize(
        _load_hate_posts(spark, data_dir).select(
            array_distinct(tfidf.extract_keywords("text")).alias("words")
        )
    )
    doc_freqs = checkpoint(
        posts.selectExpr("explode(words) AS word")
        .groupBy("word")
        .count()
        .filter("count >= 2")
    )
    join = choose_join(doc_freqs)
    edges = count_repeated_cooccurrences(posts)
    for suffix in "12":
        edges = join(
            edges, doc_freqs.toDF(f"word{suffix}", f"posts{suffix}"), [f"word{suffix}"]
        )
    strong_edges = edges.filter(
        f"weight * {TIE_SAMPLE_MODULUS} >= posts1 + posts2 - weight"
    )
    strong_edges = checkpoint(strong_edges.select("word1", "word2", "weight"))

    components = graph.connected_components(strong_edges)
    component_sizes = components.groupBy("component").agg(
        count("*").alias("component_size")
    )
    with_sizes = join(components, component_sizes, ["component"])
    return with_sizes.join(graph.compute_degrees(strong_edges), "word").select(
        "word", "component", "component_size", "ties"
    )
