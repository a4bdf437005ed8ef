"""Train one decision tree per label using grouped aggregations and window sums.

MLlib's learner densifies each sparse row, picks thresholds from a sample and trains on one label
at a time. A TF-IDF feature has few distinct values, so grouping the sparse entries by value
finds the exact best split, and one pass per level covers every label.

Node IDs start at 1 for the root; node k has left child 2k and right child 2k + 1.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from flamewatch.functions.columns import nested_literal, stack_rows
from flamewatch.functions.vectors import find_leaves
from flamewatch.operators.design import DEPLOYED_DESIGN, Design
from flamewatch.operators.features import IdfWeights
from flamewatch.operators.verdicts import MAX_MODELS, with_verdicts
from flamewatch.sources.tables import SCHEMAS, collect_at_most, create_local_df

ROOT = 1

_NODES_SCHEMA = """
    target string, node int, feature int, threshold double, n_negative bigint, n_positive bigint, prediction int"""


@dataclass(frozen=True)
class Node:
    """A decision tree node. A row goes left if its ``feature`` is at most ``threshold``; both are None for a leaf."""

    score: float
    n_negative: int = 0
    n_positive: int = 0
    feature: int | None = None
    threshold: float | None = None

    @classmethod
    def counted(cls, n_negative: int, n_positive: int, **split) -> Node:
        """Create a node from its training class counts, using the fraction of positives as its score."""
        return cls(
            n_positive / max(n_negative + n_positive, 1),
            n_negative,
            n_positive,
            **split,
        )

    @property
    def is_leaf(self) -> bool:
        """Whether this node has no split."""
        return self.feature is None

    @property
    def prediction(self) -> int:
        """The majority class, or 0 on a tie."""
        return int(self.score > 0.5)


Tree = dict[int, Node]


def tree_depth(tree: Tree) -> int:
    """Return the length of the longest root-to-leaf path."""
    return max(tree).bit_length() - 1


def prune(tree: Tree, max_depth: int, node_id: int = ROOT) -> Tree:
    """Truncate a tree at ``max_depth`` and merge sibling leaves with the same prediction, bottom-up."""
    leaf = {node_id: replace(tree[node_id], feature=None, threshold=None)}
    if max_depth == 0 or tree[node_id].is_leaf:
        return leaf
    descendants = prune(tree, max_depth - 1, 2 * node_id) | prune(
        tree, max_depth - 1, 2 * node_id + 1
    )
    if (
        len(descendants) == 2
        and descendants[2 * node_id].prediction
        == descendants[2 * node_id + 1].prediction
    ):
        return leaf
    return {node_id: tree[node_id]} | descendants


@dataclass(frozen=True)
class TreeModels:
    """One decision tree for each target of a ``Design``."""

    design: Design
    trees: dict[str, Tree]

    @classmethod
    def fit(
        cls, df: DataFrame, design: Design = Design(), max_depth: int = 2
    ) -> TreeModels:
        """Fit a tree for each target on its rated rows, greedily choosing the split with the highest Gini gain.

        Features must be non-negative. ``df`` is scanned once per level.
        """
        trees = {
            target: {ROOT: Node.counted(*sizes)}
            for target, sizes in design.class_sizes(df).items()
        }
        frontier = [(target, ROOT) for target in trees]
        for _ in range(max_depth):
            if not any(
                0 < trees[target][node_id].score < 1 for target, node_id in frontier
            ):
                break
            frontier = []
            for split in cls(design, trees)._best_splits(df):
                tree = trees[split.target]
                left = 2 * split.node
                right = 2 * split.node + 1
                parent = tree[split.node]
                tree[split.node] = replace(
                    parent, feature=split.feature, threshold=split.threshold
                )
                tree[left] = Node.counted(
                    parent.n_negative - split.negatives,
                    parent.n_positive - split.positives,
                )
                tree[right] = Node.counted(split.negatives, split.positives)
                frontier += [(split.target, left), (split.target, right)]
        return cls(design, trees).pruned(max_depth)

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, design: Design = Design(), max_nodes: int = 100_000
    ) -> TreeModels:
        """Load trees from a table in the ``to_table`` format. The table's targets override those of ``design``."""
        trees: dict[str, Tree] = {}
        for row in sorted(
            collect_at_most(nodes_df, max_nodes, "tree nodes"),
            key=lambda row: row.target,
        ):
            node = Node.counted(
                row.n_negative,
                row.n_positive,
                feature=row.feature,
                threshold=row.threshold,
            )
            if (row.feature or 0) >= design.width:
                raise ValueError(f"expected trees over {design.width} features")
            trees.setdefault(row.target, {})[row.node] = node
        return cls(replace(design, targets=tuple(trees)), trees)

    @classmethod
    def from_deployed(
        cls, deployed_df: DataFrame, design: Design = DEPLOYED_DESIGN
    ) -> TreeModels:
        """Load depth-2 trees from a ``deployed_trees`` table, which stores one tree per row."""
        trees = {}
        for row in sorted(
            collect_at_most(deployed_df, MAX_MODELS, "trees"),
            key=lambda row: row.target,
        ):
            tree = {
                ROOT: Node(
                    row.score_low_low, feature=row.root_bucket, threshold=row.root_limit
                )
            }
            for node_id, side in ((2, "low"), (3, "high")):
                bucket = row[f"{side}_bucket"]
                threshold = row[f"{side}_limit"]
                low = Node(row[f"score_{side}_low"])
                high = Node(row[f"score_{side}_high"])
                if bucket is None or threshold is None:
                    tree[node_id] = low
                else:
                    tree[node_id] = replace(low, feature=bucket, threshold=threshold)
                    tree[2 * node_id], tree[2 * node_id + 1] = low, high
            trees[row.target] = tree
        return cls(replace(design, targets=tuple(trees)), trees)

    def pruned(self, max_depth: int) -> TreeModels:
        """Return the trees pruned to ``max_depth``, equivalent to fitting with that lower depth limit."""
        return TreeModels(
            self.design,
            {target: prune(tree, max_depth) for target, tree in self.trees.items()},
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with its split, training class counts and prediction."""
        rows = [
            (
                target,
                node_id,
                node.feature,
                node.threshold,
                node.n_negative,
                node.n_positive,
                node.prediction,
            )
            for target, node_id, node in self._nodes()
        ]
        return create_local_df(spark, rows, _NODES_SCHEMA)

    def on_counts(self, idf: IdfWeights) -> TreeModels:
        """Convert to equivalent trees on raw ``counts``, placing each threshold halfway between two integers."""
        factors = np.append(idf.idf, np.ones(self.design.width - idf.num_features))

        def rescale_node(node: Node) -> Node:
            if node.is_leaf:
                return node
            # A weighted count may equal the threshold, so rounding error in the division could flip its branch.
            nearest_count = round(node.threshold / factors[node.feature])
            goes_left = nearest_count * factors[node.feature] <= node.threshold
            return replace(node, threshold=nearest_count + (0.5 if goes_left else -0.5))

        trees = {
            target: dict(zip(tree, map(rescale_node, tree.values())))
            for target, tree in self.trees.items()
        }
        return TreeModels(replace(self.design, column="counts"), trees)

    def to_deployed(self, spark: SparkSession) -> DataFrame:
        """Export as a ``deployed_trees`` table. The trees must use only raw ``counts`` and have depth at most 2."""
        if (
            self.design.column != "counts"
            or self.design.co_labels
            or any(node_id > 7 for _, node_id, _ in self._nodes())
        ):
            raise ValueError(
                "only trees of depth 2 at most on plain counts can be deployed"
            )
        rows = []
        for target, tree in self.trees.items():
            root = tree[ROOT]
            low, high = tree.get(2, root), tree.get(3, root)
            leaves = (
                tree.get(4, low),
                tree.get(5, low),
                tree.get(6, high),
                tree.get(7, high),
            )
            # The schema requires a root split, so a single-leaf tree gets a dummy one with equal scores on both sides.
            root_split = (0, 0.0) if root.is_leaf else (root.feature, root.threshold)
            child_splits = low.feature, low.threshold, high.feature, high.threshold
            rows.append(
                (target, *root_split, *child_splits, *(leaf.score for leaf in leaves))
            )
        return create_local_df(spark, rows, SCHEMAS["deployed_trees"])

    def shapes(self, spark: SparkSession) -> DataFrame:
        """Return ``(target, num_nodes, depth)`` per tree. ``num_nodes`` includes leaves."""
        rows = [
            (target, len(tree), tree_depth(tree)) for target, tree in self.trees.items()
        ]
        return create_local_df(spark, rows, "target string, num_nodes int, depth int")

    def score(self, df: DataFrame, output: str = "verdicts") -> DataFrame:
        """Add ``output``, an array column with each tree's verdict for the row, including its ``leaf`` ID."""
        return self.judge(df.withColumn(output, self._leaves()), output)

    def parameters(self) -> tuple[np.ndarray, list[int]]:
        """Return an array of each slot's pooled feature index, threshold and left child, plus the root slots."""
        slots = {
            (target, node_id): slot
            for slot, (target, node_id, _) in enumerate(self._nodes())
        }
        splits = np.zeros(
            len(slots),
            [("feature", np.int64), ("threshold", np.float64), ("left", np.int32)],
        )
        for slot, (target, node_id, node) in enumerate(self._nodes()):
            if not node.is_leaf:
                splits[slot] = (
                    self.design.pooled_index(target, node.feature),
                    node.threshold,
                    slots[target, 2 * node_id],
                )
        return splits, [slots[target, ROOT] for target in self.trees]

    def judge(self, df: DataFrame, column: str) -> DataFrame:
        """Convert a column of per-tree leaf slots into verdicts."""
        nodes = nested_literal(
            [
                {"number": node_id, "score": node.score}
                for _, node_id, node in self._nodes()
            ],
            "array<struct<number: int, score: double>>",
        )
        scores, node_ids = nodes["score"], nodes["number"]
        return with_verdicts(
            df,
            self.design,
            column,
            lambda slot: {"score": scores[slot], "leaf": node_ids[slot]},
        )

    def _nodes(self) -> list[tuple[str, int, Node]]:
        """Flatten the nodes of all trees into one list. A node's slot is its index in this list."""
        return [
            (target, node_id, node)
            for target, tree in self.trees.items()
            for node_id, node in sorted(tree.items())
        ]

    def _leaves(self) -> Column:
        """Return an array column with the slot of the leaf the row reaches in each tree."""
        splits, roots = self.parameters()
        return (
            F.lit(roots)
            if len(splits) == len(roots)
            else find_leaves(self.design.pooled_vector(), splits, roots)
        )

    def _histogram(self, df: DataFrame) -> DataFrame:
        """Count ``negatives`` and ``positives`` by leaf ``slot``, ``feature`` and non-zero ``value``.

        Most comments share the same combination of leaves and labels. Entries are pre-aggregated by that
        combination, so only the counts are expanded per target.
        """
        design, n = self.design, F.col("count")
        # Each cell encodes a row's slot and label for one target as 2 * slot + label, or null if the label is missing.
        cells = {
            f"cell_{i}": 2 * F.get("leaves", i) + design.label(target)
            for i, target in enumerate(self.trees)
        }
        counts_df = (
            df.withColumn("leaves", self._leaves())
            .withColumns(cells)
            .select(*cells, design.pooled_entries().explode("pooled", "value"))
            .filter("value > 0")
            .groupBy(*cells, "pooled", "value")
            .count()
        )
        by_target = stack_rows(
            {"cell": F.col(name), "feature": design.own_index(target, F.col("pooled"))}
            for name, target in zip(cells, self.trees, strict=True)
        )
        positives = F.sum(F.col("cell") % 2 * n)
        return (
            counts_df.select(by_target, "value", n)
            .dropna()
            .groupBy(F.shiftright("cell", 1).alias("slot"), "feature", "value")
            .agg(
                (F.sum(n) - positives).alias("negatives"), positives.alias("positives")
            )
        )

    def _best_splits(self, df: DataFrame) -> list[Row]:
        """Return the best split and its right child's class counts for each leaf that has a split with positive gain.

        Zero values are not in the histogram. They always go left, and left counts are parent minus right counts.
        """
        desc_window = Window.partitionBy("slot", "feature").orderBy(F.desc("value"))
        candidates_df = self._histogram(df).select(
            "slot",
            "feature",
            (
                (F.col("value") + F.lead("value", default=0.0).over(desc_window)) / 2
            ).alias("threshold"),
            F.sum("negatives").over(desc_window).alias("negatives"),
            F.sum("positives").over(desc_window).alias("positives"),
        )
        leaf = nested_literal(
            [
                {
                    "target": target,
                    "node": node_id,
                    "n": node.n_negative + node.n_positive,
                    "positives": node.n_positive,
                }
                for target, node_id, node in self._nodes()
            ],
            "array<struct<target: string, node: int, n: double, positives: double>>",
        )[F.col("slot")]

        # Within a leaf, the gain is proportional to the decrease in Gini impurity, and exactly 0 if there is none.
        n_right = F.col("negatives") + F.col("positives")
        imbalance = F.col("positives") * leaf["n"] - n_right * leaf["positives"]
        gain = F.try_divide(imbalance * imbalance, n_right * (leaf["n"] - n_right))
        best_split = F.min(
            F.struct(-gain, "feature", "threshold", "negatives", "positives")
        ).alias("best")
        best_splits_df = candidates_df.filter(gain > 0).groupBy("slot").agg(best_split)
        return best_splits_df.select(
            leaf["target"].alias("target"), leaf["node"].alias("node"), "best.*"
        ).collect()
