"""Random forests from distinct rows and how often each occurs.

Item features take few different values, so even a very large table has few
distinct rows.  A tree's bootstrap sample of the table is then a draw of how
often each distinct row occurs in it, which gives the same samples as
drawing from all rows one by one.  Trees do not depend on each other: Spark
deals them out, and each task grows some of them.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raterlens.functions.shipping import ship_module

ship_module(__name__)

TREES_PER_TASK = 10
#: A tree is a row; node i goes to ``left[i]`` if its feature is at most ``threshold``, else to the node after that.
#: ``shares`` holds the class shares of all nodes, one node after the other.
TREE = "tree int, feature array<int>, threshold array<double>, left array<int>, decrease array<double>, shares array<double>"
TREE_COLUMNS = ["tree", "feature", "threshold", "left", "decrease", "shares"]


@dataclass
class ForestModel:
    classes: list[int]
    n_features: int
    trees: pd.DataFrame

    def __post_init__(self):
        # Spark hands arrays over as lists if the session does not use Arrow.
        own = self.trees.sort_values("tree")
        self.trees = own.assign(**{name: own[name].map(np.asarray) for name in own.columns if name != "tree"})

    def rows(self) -> list[tuple]:
        """The trees as rows of a ``TREE`` table."""
        return [(int(number), *[np.asarray(values).tolist() for values in nodes]) for number, *nodes in self.trees[TREE_COLUMNS].itertuples(index=False)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The class with the highest mean share over all trees."""
        votes = np.zeros((len(x), len(self.classes)))
        for tree in self.trees.itertuples():
            node = np.zeros(len(x), dtype=np.int64)
            while len(rows := np.nonzero(tree.feature[node] >= 0)[0]):
                at = node[rows]
                node[rows] = tree.left[at] + (x[rows, tree.feature[at]] > tree.threshold[at])
            votes += tree.shares.reshape(-1, len(self.classes))[node]
        return np.asarray(self.classes)[votes.argmax(axis=1)]

    def importance(self) -> np.ndarray:
        """Share of each feature in a tree's decrease of impurity, averaged over the trees."""
        total = np.zeros(self.n_features)
        for tree in self.trees.itertuples():
            inner = tree.feature >= 0
            own = np.bincount(tree.feature[inner], tree.decrease[inner], self.n_features)
            total += own / (own.sum() or 1.0)
        return total / (total.sum() or 1.0)


def _best_cut(values: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """The lowest Gini impurity after one cut, as (purity, threshold); ``weights`` has a column per class."""
    order = np.argsort(values, kind="stable")
    values, left = values[order], weights[order].cumsum(axis=0)
    cuts = np.nonzero(values[1:] > values[:-1])[0]
    left, right = left[cuts], left[-1] - left[cuts]
    purity = (left ** 2).sum(axis=1) / left.sum(axis=1) + (right ** 2).sum(axis=1) / right.sum(axis=1)
    best = int(purity.argmax())
    low, high = values[cuts[best]], values[cuts[best] + 1]
    middle = (low + high) / 2
    return float(purity[best]), float(middle if low <= middle < high else low)


def _grow_tree(x: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> dict[str, list]:
    """One tree on a bootstrap sample, grown until no leaf can be divided; ``counts`` has a column per class."""
    n = counts.sum()
    drawn = rng.multinomial(int(n), (counts / n).ravel()).reshape(counts.shape)
    x, drawn = x[drawn.any(axis=1)], drawn[drawn.any(axis=1)].astype(float)
    tried = math.ceil(math.sqrt(x.shape[1]))
    tree = {"feature": [], "threshold": [], "left": [], "decrease": [], "shares": []}
    nodes = [np.arange(len(x))]
    for rows in nodes:  # grows while it is read
        own, total = drawn[rows], drawn[rows].sum(axis=0)
        feature, threshold, left, decrease = -1, 0.0, -1, 0.0
        varied = np.nonzero((x[rows] != x[rows[0]]).any(axis=0))[0] if np.count_nonzero(total) > 1 else []
        if len(varied):
            found = [(*_best_cut(x[rows, f], own), f) for f in rng.permutation(varied)[:tried]]
            purity, threshold, feature = max(found, key=lambda cut: cut[0])
            decrease, left = max(0.0, purity - float((total ** 2).sum() / total.sum())), len(nodes)
            below = x[rows, feature] <= threshold
            nodes += [rows[below], rows[~below]]
        for name, value in zip(tree, (int(feature), threshold, left, decrease), strict=False):
            tree[name].append(value)
        tree["shares"].extend(total / total.sum())
    return tree


def fit_forests(rows: DataFrame, classes: Mapping[int, list[int]], names: Mapping[int, Hashable], n_trees: int = 100, seed: int = 42) -> dict[Hashable, ForestModel]:
    """A forest per ``fit`` of the distinct (fit, x, label, w) rows, all grown side by side.

    Gini impurity, the square root of the number of features tried per
    split, no limit of depth.  Every task holds the distinct rows of one fit.
    """
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        fit, first = int(pdf["fit"].iloc[0]), int(pdf["first"].iloc[0])
        x, where = np.unique(np.stack(pdf["x"].to_numpy()), axis=0, return_inverse=True)  # in an order of their own
        counts = np.zeros((len(x), len(classes[fit])))
        np.add.at(counts, (where.ravel(), np.searchsorted(classes[fit], pdf["label"])), pdf["w"])
        trees = range(first, min(first + TREES_PER_TASK, n_trees))
        return pd.DataFrame([{"fit": fit, "tree": t, **_grow_tree(x, counts, np.random.default_rng([seed, t]))} for t in trees])

    firsts = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1), F.lit(TREES_PER_TASK))).alias("first")
    # A fixed number of partitions keeps small groups from being merged into one task.
    dealt = rows.select("fit", "x", "label", "w", firsts).repartition(len(names) * math.ceil(n_trees / TREES_PER_TASK), "fit", "first")
    grown = dealt.groupBy("fit", "first").applyInPandas(grow, f"fit int, {TREE}").toPandas()
    width = {fit: len(x) for fit, x in rows.groupBy("fit").agg(F.first("x")).collect()}
    return {names[fit]: ForestModel(classes[fit], width[fit], own.drop(columns="fit"))
            for fit, own in grown.groupby("fit")}
