"""Decision trees that MLlib has trained, as Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A leaf, or a split that sends values up to ``threshold`` to the left."""

    value: float
    feature: int = -1
    threshold: float = 0.0
    left: Node | None = None
    right: Node | None = None


def read_tree(model) -> Node:
    """The nodes of one tree model, whose features are all continuous."""

    def read(node) -> Node:
        if not node.getClass().getSimpleName().startswith("Internal"):
            return Node(node.prediction())
        split = node.split()
        return Node(node.prediction(), split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild()))

    return read(model._call_java("rootNode"))


def tree_value(node: Node, feature: Callable[[int], Column]) -> Column:
    """The tree's prediction for a row whose features ``feature`` gives by position."""
    if node.left is None:
        return F.lit(node.value)
    return F.when(feature(node.feature) <= node.threshold, tree_value(node.left, feature)).otherwise(
        tree_value(node.right, feature)
    )


def boosted_probability(model, feature: Callable[[int], Column]) -> Column:
    """The probability of class 1 by a boosted-trees classifier."""
    margin = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        margin = margin + tree_value(read_tree(tree), feature) * weight
    return 1 / (1 + F.exp(-2 * margin))


#: A condition on one feature: its position, whether it must be above, and the threshold.
Condition = tuple[int, bool, float]


def tree_rules(node: Node, path: tuple[Condition, ...] = ()) -> set[tuple[Condition, ...]]:
    """The conjunctions of conditions that lead to each node below the root."""
    rules = {path} if path else set()
    if node.left is not None:
        rules |= tree_rules(node.left, (*path, (node.feature, False, node.threshold)))
        rules |= tree_rules(node.right, (*path, (node.feature, True, node.threshold)))
    return rules


def rule_column(rule: tuple[Condition, ...], feature: Callable[[int], Column]) -> Column:
    """1.0 where all conditions of ``rule`` hold, else 0.0."""
    holds = F.lit(True)
    for position, above, threshold in rule:
        holds = holds & ((feature(position) > threshold) if above else (feature(position) <= threshold))
    return F.when(holds, 1.0).otherwise(0.0)
