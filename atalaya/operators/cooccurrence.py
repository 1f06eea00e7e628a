"""Word co-occurrence counts across posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lit, size, sort_array

from atalaya.filesystem import materialize
from atalaya.operators.joins import choose_join

# Posts with at most this many distinct words are cheap enough to explode into pairs directly.
LONG_POST_WORDS = 256


def _deduplicate_word_sets(posts: DataFrame) -> DataFrame:
    """Count posts per distinct word set, so copy-pasted posts are exploded into pairs only once."""
    grouped = posts.groupBy(expr("sort_array(array_distinct(words)) AS words"))
    return grouped.agg(count("*").alias("copies"))


def _explode_pairs(word_sets: DataFrame) -> DataFrame:
    # Chained generators stream pairs into the partial aggregation without building an array of them.
    exploded = word_sets.selectExpr(
        "copies", "words", "posexplode_outer(words) AS (at, word1)"
    )
    return exploded.selectExpr(
        "copies", "word1", "explode(slice(words, at + 2, size(words))) AS word2"
    )


def explode_pairs_tiled(word_sets: DataFrame, tile_size: int) -> DataFrame:
    """Explode large sorted ``words`` sets into pairs, partitioning the work into square tiles of ``tile_size``."""
    num_partitions = int(
        word_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        word_sets.selectExpr(
            "*", f"explode(sequence(1, size(words), {tile_size})) AS y"
        )
        .selectExpr("*", f"explode(sequence(y, size(words), {tile_size})) AS x")
        .selectExpr(
            "copies",
            f"slice(words, y, {tile_size}) AS firsts",
            f"slice(words, x, {tile_size}) AS seconds",
        )
        .repartition(num_partitions, "firsts", "seconds")
        .selectExpr("copies", "seconds", "explode(firsts) AS word1")
        .selectExpr("copies", "word1", "explode(seconds) AS word2")
        .filter("word1 < word2")
    )


def _sum_pair_weights(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("word1", "word2").agg(F.sum("copies").alias("weight"))


def _count_pairs(word_sets: DataFrame, long_post_words: int) -> DataFrame:
    is_long = size("words") > long_post_words
    return _sum_pair_weights(
        _explode_pairs(word_sets.filter(~is_long)).unionByName(
            explode_pairs_tiled(word_sets.filter(is_long), max(long_post_words, 1))
        )
    )


def count_cooccurrences(posts: DataFrame) -> DataFrame:
    """Return each pair ``word1 < word2`` with its ``weight``, the number of rows whose ``words`` contain both.

    Intended for watchlist words, where the vocabulary bounds the number of pairs per post and overall.
    """
    return _sum_pair_weights(_explode_pairs(_deduplicate_word_sets(posts)))


def count_repeated_cooccurrences(
    posts: DataFrame, long_post_words: int = LONG_POST_WORDS
) -> DataFrame:
    """Like :func:`count_cooccurrences` for an open vocabulary, keeping only pairs found in at least two posts.

    Enumerating all pairs of a long post takes quadratic time, and most of them occur nowhere else.
    A repeated pair must also occur outside the longest post that contains it. Each word is
    therefore pruned from its longest post, and candidate pairs from the remaining words are then
    checked against the pruned posts. The weights are exact.
    """
    word_sets = materialize(_deduplicate_word_sets(posts))
    # Every pair in a duplicated post is repeated, so those posts can't be pruned.
    is_prunable = expr(f"size(words) > {long_post_words} AND copies = 1")
    if word_sets.filter(is_prunable).isEmpty():
        return _count_pairs(word_sets, long_post_words).filter("weight >= 2")

    post_key_sql = (
        "struct(size(words) AS size, sha2(to_json(words), 256) AS digest) AS post"
    )
    post_words = materialize(
        word_sets.filter(is_prunable)
        .selectExpr(post_key_sql, "words")
        .selectExpr("post", "explode(words) AS word")
    )
    join = choose_join(post_words)
    longest_posts = post_words.groupBy("word").agg(F.max("post").alias("longest"))
    retained_by_post = (
        join(post_words, longest_posts, ["word"])
        .filter("post != longest")
        .groupBy("post")
    )
    pruned_sets = retained_by_post.agg(
        sort_array(collect_list("word")).alias("words"), lit(1).alias("copies")
    )
    pairs = _count_pairs(
        word_sets.filter(~is_prunable).unionByName(pruned_sets.drop("post")),
        long_post_words,
    )

    for suffix in "12":
        pairs = join(
            pairs,
            longest_posts.toDF(f"word{suffix}", f"longest{suffix}"),
            [f"word{suffix}"],
            "left",
        )
    # Of the two posts that a pair's words were pruned from, only the shorter can contain both words.
    lookup_pairs = pairs.selectExpr(
        "word1",
        "word2",
        "weight",
        "least(longest1, longest2) AS post",
        "IF(longest2 IS NULL OR longest1 <= longest2, word2, word1) AS word",
    )
    checked_pairs = join(
        lookup_pairs, post_words.withColumn("found", lit(1)), ["post", "word"], "left"
    )
    return checked_pairs.selectExpr(
        "word1", "word2", "weight + coalesce(found, 0) AS weight"
    ).filter("weight >= 2")
