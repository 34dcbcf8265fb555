"""Logistic regression on the features plus the leaves of boosted trees (He et al., ADKDD 2014)."""

from dataclasses import dataclass
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from offerlens.functions.numeric import sigmoid
from offerlens.models.evaluation import with_prediction
from offerlens.models.logistic import (
    DesignSpec,
    FoldAssignment,
    LogisticModel,
    RegularizationSearch,
    fit_logistic_cv,
)
from offerlens.models.trees import BoostedTrees


class LeafEncoding(StrEnum):
    """How tree leaves are encoded for the linear stage: as one-hot indicators or leaf indices."""

    ONE_HOT = "onehot"
    INDEX = "index"


def encode_leaves(
    df: DataFrame, trees: BoostedTrees, encoding: LeafEncoding = LeafEncoding.ONE_HOT
) -> tuple[DataFrame, DesignSpec]:
    """Return the rows with their leaf assignments, and the design spec for features and leaves."""
    if encoding == LeafEncoding.ONE_HOT:
        return trees.with_leaves(df), DesignSpec(trees.features, sum(trees.leaf_counts))
    indexed_df = trees.with_leaf_columns(df)
    return indexed_df, DesignSpec(
        (*trees.features, *indexed_df.columns[len(df.columns) :])
    )


@dataclass(frozen=True)
class HybridModel:
    """Fitted boosted trees and a logistic model that uses their leaves as features."""

    trees: BoostedTrees
    linear: LogisticModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add the view `probability` and binary `prediction` columns."""
        encoding = (
            LeafEncoding.ONE_HOT
            if self.linear.design.indicators
            else LeafEncoding.INDEX
        )
        if encoding == LeafEncoding.ONE_HOT and self.trees.is_compact:
            leaf_margin = self.trees.leaf_sum(self.linear.indicator_weights)
            return with_prediction(
                df, sigmoid(self.linear.feature_margin() + leaf_margin)
            )
        encoded_df, _ = encode_leaves(df, self.trees, encoding)
        return self.linear.score(encoded_df).select(
            *df.columns, "probability", "prediction"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save both stages to a directory, overwriting any existing model."""
        self.trees.save(spark, f"{path}/trees")
        self.linear.save(spark, f"{path}/linear")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        trees = BoostedTrees.load(spark, f"{path}/trees")
        return cls(trees, LogisticModel.load(spark, f"{path}/linear"))


def fit_hybrid(
    df: DataFrame,
    trees: BoostedTrees,
    search: RegularizationSearch = RegularizationSearch(),
    encoding: LeafEncoding = LeafEncoding.ONE_HOT,
    folds: FoldAssignment | None = None,
) -> HybridModel:
    """Fit the linear stage on top of fitted trees, tuning regularization by cross-validation."""
    encoded_df, design = encode_leaves(df, trees, encoding)
    return HybridModel(trees, fit_logistic_cv(encoded_df, design, search, folds))
