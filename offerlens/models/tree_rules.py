"""Convert fitted MLlib trees to SQL expressions that Spark can compile into the scoring query."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

from pyspark.ml.regression import DecisionTreeRegressionModel

# MLlib only exposes tree nodes to Python through the debug string.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Split(NamedTuple):
    """An internal node. Rows with `feature <= threshold` go to the left child."""

    feature: str
    threshold: float


class TreeRules(NamedTuple):
    """A decision tree's splits and leaf values, stored in preorder."""

    nodes: tuple[Split | float, ...]

    @classmethod
    def of(cls, tree: DecisionTreeRegressionModel, features: Sequence[str]) -> Self:
        """Parse a tree fitted on the given numeric features."""
        nodes = tuple(
            (
                float(leaf_value)
                if leaf_value
                else Split(features[int(feature_index)], float(threshold))
            )
            for feature_index, threshold, leaf_value in _NODE_PATTERN.findall(
                tree.toDebugString
            )
        )
        if len(nodes) != tree.numNodes:
            raise ValueError(
                f"Read {len(nodes)} of a tree's {tree.numNodes} nodes from its text"
            )
        return cls(nodes)

    @property
    def splits(self) -> list[Split]:
        """The internal nodes, in preorder."""
        return [node for node in self.nodes if isinstance(node, Split)]

    @property
    def leaf_values(self) -> list[float]:
        """The leaf predictions, from left to right."""
        return [node for node in self.nodes if not isinstance(node, Split)]

    def to_sql(self, leaf_outputs: Iterable[int | float]) -> str:
        """Build a SQL expression mapping each row to its leaf's output, given left to right."""
        nodes, leaf_outputs = iter(self.nodes), iter(leaf_outputs)

        def render_subtree() -> str:
            node = next(nodes)
            if isinstance(node, Split):
                return f"if(`{node.feature}` <= {_to_sql_literal(node.threshold)}, {render_subtree()}, {render_subtree()})"
            return _to_sql_literal(next(leaf_outputs))

        return render_subtree()


def _to_sql_literal(value: int | float) -> str:
    return f"{value!r}D" if isinstance(value, float) else str(value)
