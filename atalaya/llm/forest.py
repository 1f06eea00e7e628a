"""A binary random forest classifier (Breiman, 2001), trained with aggregations and scored as one SQL expression.

All trees are trained together, one level per pass. Each pass aggregates the examples into a histogram per
node and feature and selects each node's best split from it. Only those splits are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    dense_rank,
    expr,
    get,
    lit,
    percentile,
    row_number,
    xxhash64,
    zeroifnull,
)

from atalaya.filesystem import materialize
from atalaya.functions.expressions import typed_literal

# The CDF of Poisson(1), which models how many times an example appears in a bootstrap sample.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(8)))


@dataclass(frozen=True)
class ForestConfig:
    """The number of trees, their maximum depth, the number of bins per feature, and the random seed."""

    trees: int = 24
    depth: int = 6
    bins: int = 16
    seed: int = 0


@dataclass(frozen=True)
class Split:
    """A decision node. Values up to ``threshold`` go to ``low``. A child is a split or a leaf's positive rate."""

    feature: str
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class RandomForest:
    trees: tuple[Split | float, ...]

    def probability(self) -> Column:
        """Return the positive-class probability computed from the feature columns, averaged over all trees."""

        def to_sql(node: Split | float) -> str:
            if isinstance(node, Split):
                return f"IF(`{node.feature}` > {node.threshold!r}D, {to_sql(node.high)}, {to_sql(node.low)})"
            return f"{node!r}D"

        return expr(" + ".join(map(to_sql, self.trees))) / len(self.trees)


def _draw_bootstrap_samples(
    examples: DataFrame,
    bin_edges: dict[str, list[float]],
    label_col: str,
    config: ForestConfig,
) -> DataFrame:
    """Return the total and positive bootstrap sample counts per ``tree`` and combination of ``bins``."""
    bins = array(
        *(
            zeroifnull(sum((col(name) > edge).cast("int") for edge in edges))
            for name, edges in bin_edges.items()
        )
    )
    binned = examples.select(
        bins.alias("bins"),
        col(label_col).alias("label"),
        xxhash64("*").alias("example"),
    )
    uniform_expr = (
        f"pmod(xxhash64({config.seed}, example, tree), {2**30}) / {2**30} AS chance"
    )
    poisson_expr = " + ".join(
        f"int(chance >= {cdf_value!r}D)" for cdf_value in _POISSON_CDF
    )
    return materialize(
        binned.selectExpr("*", f"explode(sequence(0, {config.trees - 1})) AS tree")
        .selectExpr("*", uniform_expr)
        .selectExpr("*", f"{poisson_expr} AS draws")
        .filter("draws > 0")
        .groupBy("tree", "bins")
        .agg(expr("sum(draws) AS total"), expr("sum(IF(label, draws, 0)) AS positive"))
    )


def _find_best_splits(
    samples: DataFrame,
    splits: dict[int, Row],
    level: int,
    max_features: int,
    config: ForestConfig,
) -> list[Row]:
    """For each node in a level, find the split with the lowest Gini impurity among ``max_features`` random features.

    The nodes of all trees are indexed as one binary heap: the roots are ``trees`` to ``2 * trees - 1``, and
    the children of ``n`` are ``2n`` and ``2n + 1``.
    """
    split_table = [
        [splits[n].feature, splits[n].bin] if n in splits else None
        for n in range(config.trees << level)
    ]
    rules = typed_literal(split_table, "array<array<int>>")
    node_samples = samples.withColumn("node", col("tree") + config.trees)
    for _ in range(level):
        node_samples = node_samples.withColumn("rule", get(rules, "node"))
        node_samples = node_samples.withColumn(
            "node", expr("2 * node + int(get(bins, rule[0]) > rule[1])")
        )
    histogram = (
        node_samples.selectExpr(
            "node",
            "total",
            "positive",
            "posexplode(IF(node IS NULL, NULL, bins)) AS (feature, bin)",
        )
        .groupBy("node", "feature", "bin")
        .agg(F.sum("total").alias("in_bin"), F.sum("positive").alias("positive_in_bin"))
        .repartition("node")
    )
    feature_window = Window.partitionBy("node", "feature")
    node_window = Window.partitionBy("node")
    split_counts = histogram.withColumns(
        {
            "low": F.sum("in_bin").over(feature_window.orderBy("bin")),
            "low_positive": F.sum("positive_in_bin").over(
                feature_window.orderBy("bin")
            ),
            "total": F.sum("in_bin").over(feature_window),
            "positive": F.sum("positive_in_bin").over(feature_window),
        }
    )
    valid_splits = split_counts.filter(
        "low < total AND positive BETWEEN 1 AND total - 1"
    ).selectExpr(
        "*",
        "low_positive / low AS low_share",
        "(positive - low_positive) / (total - low) AS high_share",
    )
    impurity = expr(
        "low * low_share * (1 - low_share) + (total - low) * high_share * (1 - high_share)"
    )
    feature_rank = dense_rank().over(
        node_window.orderBy(xxhash64(lit(config.seed), "node", "feature"))
    )
    split_rank = row_number().over(node_window.orderBy(impurity, "feature", "bin"))
    candidate_splits = valid_splits.withColumn("turn", feature_rank).filter(
        f"turn <= {max_features}"
    )
    return candidate_splits.withColumn("rank", split_rank).filter("rank = 1").collect()


def train_random_forest(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    config: ForestConfig = ForestConfig(),
) -> RandomForest:
    """Train a random forest on all examples, using numeric ``feature_cols`` and a boolean ``label_col``.

    A hash of all of an example's columns determines how often each tree samples it. Null features take the
    low branch, and examples with a null label are dropped. With no examples, the model always predicts 0.5.
    """
    examples = materialize(examples.filter(col(label_col).isNotNull()))
    quantile_levels = [i / config.bins for i in range(config.bins)]
    prior, *quantiles = examples.select(
        avg(col(label_col).cast("double")),
        *(percentile(name, quantile_levels) for name in feature_cols),
    ).first()
    if prior is None:
        return RandomForest((0.5,))
    bin_edges = {
        name: sorted(set(values or [0.0]))
        for name, values in zip(feature_cols, quantiles)
    }
    samples = _draw_bootstrap_samples(examples, bin_edges, label_col, config)
    splits: dict[int, Row] = {}
    for level in range(config.depth):
        level_splits = _find_best_splits(
            samples, splits, level, math.ceil(math.sqrt(len(feature_cols))), config
        )
        if not level_splits:
            break
        splits |= {split.node: split for split in level_splits}

    def build_subtree(node: int, positive_rate: float) -> Split | float:
        if node not in splits:
            return positive_rate
        split = splits[node]
        name = feature_cols[split.feature]
        children = build_subtree(2 * node, split.low_share), build_subtree(
            2 * node + 1, split.high_share
        )
        return Split(name, bin_edges[name][split.bin], *children)

    return RandomForest(
        tuple(build_subtree(config.trees + tree, prior) for tree in range(config.trees))
    )
