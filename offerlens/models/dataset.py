"""The dataset used for training and evaluation, with a single split shared by all models."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.features.labels import get_training_rows
from offerlens.features.model_table import NON_FEATURE_COLUMNS
from offerlens.operators.encoding import get_feature_names
from offerlens.operators.splits import (
    FIT,
    TEST,
    VALIDATION,
    holdout_split_column,
    stratified_split_column,
)
from offerlens.schemas import RECEIPT_KEY


def has_both_labels(df: DataFrame) -> bool:
    """Return whether the DataFrame contains both viewed and unviewed rows."""
    return df.select("label").distinct().count() == 2


@dataclass(frozen=True)
class Dataset:
    """A model table whose `split` column is 'fit', 'validation' or 'test'."""

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def from_model_table(
        cls,
        df: DataFrame,
        stratify: bool = True,
        validation_share: float = 0.3,
        seed: int = 0,
    ) -> Self:
        """Hold out training rows for validation. All columns except keys and labels are features.

        The table is not copied and every fit scans it, so it should already be materialized.
        """
        features = tuple(get_feature_names(df, NON_FEATURE_COLUMNS))
        # Only all-null features still contain nulls here, and none of the estimators accept nulls.
        df = df.fillna(0, features)
        if stratify:
            training_df = get_training_rows(df)
            training_split = stratified_split_column(
                training_df, RECEIPT_KEY, "label", validation_share, seed
            )
        else:
            training_split = holdout_split_column(RECEIPT_KEY, validation_share, seed)
        split = F.when(F.col("training_label") == 1, training_split).otherwise(TEST)
        return cls(df.withColumn("split", split), features)

    @property
    def fit(self) -> DataFrame:
        """The only rows that a model may be trained on."""
        return self.rows.filter(F.col("split") == FIT)

    @property
    def validation(self) -> DataFrame:
        """The training rows held out for model selection."""
        return self.rows.filter(F.col("split") == VALIDATION)

    @property
    def test(self) -> DataFrame:
        """The rows after each customer's cutoff."""
        return self.rows.filter(F.col("split") == TEST)

    def without(self, *features: str) -> Self:
        """Return a dataset with the same rows and split, excluding the given features."""
        return replace(
            self, features=tuple(f for f in self.features if f not in features)
        )
