"""Algorithms on undirected word graphs, given as edge lists of ``word1``, ``word2`` and ``weight``.

A frequent word can be adjacent to every other word, which skews joins. Node values are therefore
joined to edges with a broadcast join if the measured vocabulary is small, and a salted join otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from atalaya.filesystem import checkpoint
from atalaya.operators.joins import Join, broadcast_join, choose_join

_ITERATIONS_PER_CHECKPOINT = 5


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "array(struct(word1 AS word, word2 AS neighbour), struct(word2 AS word, word1 AS neighbour))"
    return edges.selectExpr(f"inline({both_directions})", "* EXCEPT (word1, word2)")


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the weighted ``degree`` and the edge count (``ties``) of each ``word``."""
    return (
        _symmetrize_edges(edges)
        .groupBy("word")
        .agg(F.sum("weight").alias("degree"), count("*").alias("ties"))
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each word's ``degree`` and weighted PageRank ``centrality``. Scans ``edges`` more than once."""
    nodes = checkpoint(compute_degrees(edges).drop("ties"))
    num_nodes = max(nodes.count(), 1)
    join = choose_join(nodes)
    directed_edges = _symmetrize_edges(edges)
    if join is broadcast_join:
        # The small vocabulary bounds each node's in-degree. Partitioning by destination
        # co-locates incoming edges, so the iterations need no shuffle.
        directed_edges = directed_edges.repartition("neighbour")
    directed_edges.persist()
    try:
        ranks = nodes.withColumn("centrality", lit(1 / num_nodes))
        centrality = expr(
            f"{(1 - damping) / num_nodes!r}D + {damping!r}D * sum(share * weight) AS centrality"
        )
        for iteration in range(1, iterations + 1):
            contributions = join(
                directed_edges,
                ranks.selectExpr("word", "centrality / degree AS share"),
                ["word"],
            )
            updated_ranks = contributions.groupBy("neighbour").agg(
                expr("sum(weight) AS degree"), centrality
            )
            ranks = updated_ranks.withColumnRenamed("neighbour", "word")
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                ranks = checkpoint(ranks)
        return ranks
    finally:
        directed_edges.unpersist()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each word with its ``component``, identified by the smallest word in it.

    Uses the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of iterations grows with the logarithm of the graph's size rather
    than with its diameter, and the edge count never increases.
    """
    edges = checkpoint(
        edges.selectExpr(
            "greatest(word1, word2) AS word1", "least(word1, word2) AS word2"
        )
    )
    join = choose_join(_find_min_neighbours(_symmetrize_edges(edges)))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges, join)), join))
    members = edges.selectExpr("word1 AS word", "word2 AS component")
    return members.unionByName(
        edges.selectExpr("word2 AS word", "word2 AS component").distinct()
    )


def _find_min_neighbours(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.groupBy("word").agg(
        expr("least(word, min(neighbour)) AS smallest")
    )


def _large_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its closed neighbourhood, keeping ``word1 > word2``."""
    min_neighbours = _find_min_neighbours(_symmetrize_edges(edges)).withColumnRenamed(
        "word", "word2"
    )
    return join(edges, min_neighbours, ["word2"]).selectExpr(
        "word1", "smallest AS word2"
    )


def _small_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("word1").agg(F.min("word2").alias("smallest"))
    joined = join(edges, min_neighbours, ["word1"])
    return joined.selectExpr(
        "IF(word2 = smallest, word1, word2) AS word1", "smallest AS word2"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("word")
        .agg(expr("count(*) > 1 AND bool_or(neighbour < word) AS open"))
    )
    return nodes.filter("open").isEmpty()
