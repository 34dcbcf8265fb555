"""L2-regularized logistic regression, with the regularization tuned by cross-validation.

The objective is C * (total log loss) + 0.5 * ||weights||^2. `strength` is C, so a higher value
means weaker regularization. Features are not standardized and the intercept is not penalized.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property
from statistics import fmean
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.numeric import binary_entropy, sigmoid
from offerlens.models import lbfgs, newton, penalty_path
from offerlens.models.evaluation import with_prediction
from offerlens.models.passes import FitState, pack_chunks
from offerlens.operators.splits import fold_column
from offerlens.schemas import RECEIPT_KEY
from offerlens.session import create_report_df
from offerlens.sources.files import read_json, write_json

# Ten log-spaced values of C from 0.0001 to 10000.
REGULARIZATION_STRENGTHS = tuple(10 ** (-4 + 8 * step / 9) for step in range(10))

# The Hessian is quadratic in the feature count. Wider designs use L-BFGS, at many more passes.
MAX_NEWTON_WIDTH = 6_500

# At or above this width, the folds of a strength share one Hessian, given enough rows per
# feature. With fewer rows, the folds differ too much to share it.
MIN_SHARED_WIDTH = 500
MIN_SHARED_ROWS_PER_POSITION = 10

# At or above this row count, the extra passes of a shared warm start cost less than fitting
# every fold from scratch.
MIN_SHARED_START_ROWS = 200_000

# Relative convergence tolerance for fits that are only used to rank the strengths.
RANKING_TOLERANCE = 1e-8

# Every pass relaunches all tasks, so smaller partitions are not worth the scheduling overhead.
MIN_ROWS_PER_TASK = 5_000

# Partial sums grow with the feature count, so wide designs need more rows to justify the shuffle.
MIN_ROWS_PER_POSITION = 15

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RegularizationSearch:
    """The strengths to compare, and the stratified folds to compare them on."""

    strengths: tuple[float, ...] = REGULARIZATION_STRENGTHS
    folds: int = 5
    seed: int = 0


class FoldAssignment(NamedTuple):
    """Fold expression for a set of receipts, with row counts per fold and the overall view rate.

    Computing these takes three scans, so reuse them across fits on the same receipts.
    """

    fold: Column
    sizes: dict[int, int]
    view_rate: float

    @classmethod
    def of(cls, rows: DataFrame, search: RegularizationSearch | None) -> Self:
        """The stratified folds of a search. Without one, all rows are in fold 0."""
        fold = F.lit(0)
        if search:
            fold = fold_column(rows, RECEIPT_KEY, search.folds, "label", search.seed)
        fold_stats_df = (
            rows.withColumn("fold", fold)
            .groupBy("fold")
            .agg(F.count("*"), F.sum("label"))
        )
        fold_stats = fold_stats_df.collect()
        sizes = {fold_id: size for fold_id, size, _ in fold_stats}
        return cls(
            fold,
            sizes,
            sum(views for _, _, views in fold_stats) / max(sum(sizes.values()), 1),
        )

    @property
    def row_count(self) -> int:
        """Total row count across all folds."""
        return sum(self.sizes.values())


@dataclass(frozen=True)
class DesignSpec:
    """Design matrix layout: numeric columns followed by `indicators` binary features.

    If there are indicators, the `active` array column holds the indices of those set to 1.
    """

    features: tuple[str, ...]
    indicators: int = 0

    @property
    def width(self) -> int:
        """Length of the feature vector."""
        return len(self.features) + self.indicators

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add the MLlib feature column `vector`, stored as sparse where that is smaller."""
        input_cols = ["_values"]
        values = array_to_vector(F.array(*self.features).cast("array<double>"))
        size_metadata = {"ml_attr": {"num_attrs": len(self.features)}}
        encoded_df = rows.select("*", values.alias("_values", metadata=size_metadata))
        if self.indicators:
            vocabulary = [str(index) for index in range(len(self.features), self.width)]
            encoder = CountVectorizerModel.from_vocabulary(
                vocabulary, "_positions", "_indicators"
            )
            tokens_df = encoded_df.withColumn(
                "_positions", F.col("active").cast("array<string>")
            )
            encoded_df = encoder.transform(tokens_df)
            input_cols.append("_indicators")
        assembler = VectorAssembler(inputCols=input_cols, outputCol="vector")
        return assembler.transform(encoded_df).select(*rows.columns, "vector")


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression, with one weight per feature and its final objective value."""

    design: DesignSpec
    strength: float
    intercept: float
    weights: tuple[float, ...]
    objective: float

    @property
    def indicator_weights(self) -> tuple[float, ...]:
        """Weights of the indicator features, which follow the numeric ones."""
        return self.weights[len(self.design.features) :]

    def feature_margin(self) -> Column:
        """Return the intercept plus the weighted sum of the numeric features."""
        terms = map("`{}` * {!r}D".format, self.design.features, self.weights)
        return F.expr(" + ".join(terms) or "0D") + self.intercept

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the view `probability` and binary `prediction` columns."""
        margin = self.feature_margin()
        if self.design.indicators:
            # One string sends thousands of weights in one JVM call. Spark constant-folds the cast.
            weights = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast(
                "array<double>"
            )
            margin += F.aggregate(
                "active", F.lit(0.0), lambda acc, index: acc + weights[index]
            )
        return with_prediction(rows, sigmoid(margin))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        write_json(spark, f"{path}/weights.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        saved = read_json(spark, f"{path}/weights.json")
        design = DesignSpec(
            tuple(saved["design"]["features"]), saved["design"]["indicators"]
        )
        return cls(**{**saved, "design": design, "weights": tuple(saved["weights"])})


@dataclass(frozen=True)
class CrossValidationScores:
    """Mean held-out log loss per strength and fold. None marks an empty fold."""

    strengths: tuple[float, ...]
    log_losses: list[list[float | None]]
    view_rate: float

    @cached_property
    def best_strength(self) -> float:
        """The strength with the lowest mean loss across folds. Ties go to the smaller strength."""
        valid_losses = [
            [loss for loss in fold_losses if loss is not None]
            for fold_losses in self.log_losses
        ]
        mean_losses = [fmean(losses) if losses else 0.0 for losses in valid_losses]
        return min(zip(mean_losses, self.strengths))[1]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per fold and strength. `ne` is normalized using the overall view rate."""
        rows = [
            (fold, strength_no, strength, loss, strength == self.best_strength)
            for strength_no, strength in enumerate(self.strengths)
            for fold, loss in enumerate(self.log_losses[strength_no])
        ]
        schema = "fold int, strength_no int, strength double, log_loss double, is_best boolean"
        ne = F.try_divide("log_loss", binary_entropy(F.lit(self.view_rate))).alias("ne")
        return create_report_df(spark, rows, schema).select(
            "fold", "strength_no", "strength", "log_loss", ne, "is_best"
        )


def fit_logistic(
    rows: DataFrame, design: DesignSpec, strength: float = 1.0
) -> LogisticModel:
    """Fit `label` with a fixed strength. Like all fits here, raises if it does not converge."""
    with _cached_training_data(rows, design) as training:
        return _fit_final_model(training, design, strength, np.zeros(design.width + 1))


def cross_validate(
    rows: DataFrame,
    design: DesignSpec,
    search: RegularizationSearch = RegularizationSearch(),
) -> CrossValidationScores:
    """Score every strength on every fold, without fitting a final model."""
    with _cached_training_data(rows, design, search) as training:
        return _cross_validate_strengths(training, design, search)[0]


def fit_logistic_cv(
    rows: DataFrame,
    design: DesignSpec,
    search: RegularizationSearch = RegularizationSearch(),
    folds: FoldAssignment | None = None,
) -> LogisticModel:
    """Select the strength by cross-validation, then refit on all rows.

    Pass `folds` precomputed for the same rows and search to avoid repeating their scans.
    """
    with _cached_training_data(rows, design, search, folds) as training:
        scores, fits = _cross_validate_strengths(training, design, search)
        best_coefficients = [
            fit.coefficients for fit in fits if fit.strength == scores.best_strength
        ]
        return _fit_final_model(
            training, design, scores.best_strength, np.mean(best_coefficients, axis=0)
        )


class _TrainingData(NamedTuple):
    """Packed solver input, with row counts per fold and the overall view rate."""

    rows: DataFrame
    fold_sizes: dict[int, int]
    view_rate: float


@contextmanager
def _cached_training_data(
    rows: DataFrame,
    design: DesignSpec,
    search: RegularizationSearch | None = None,
    folds: FoldAssignment | None = None,
) -> Iterator[_TrainingData]:
    """Pack and persist only the columns the solver needs, and unpersist them on exit."""
    fold, sizes, view_rate = folds or FoldAssignment.of(rows, search)
    rows = rows.withColumn("fold", fold)
    row_count = sum(sizes.values())
    if not row_count:
        logger.warning(
            "There are no rows to fit a logistic model on, so it will predict even odds"
        )

    rows_per_task = max(MIN_ROWS_PER_TASK, MIN_ROWS_PER_POSITION * design.width)
    active = F.col("active") if design.indicators else F.array().cast("array<int>")
    values = F.array(*design.features).cast("array<double>").alias("values")
    input_df = rows.select("label", "fold", values, active.alias("active"))
    chunks = pack_chunks(_resize_partitions(input_df, row_count // rows_per_task))
    try:
        yield _TrainingData(chunks.persist(), sizes, view_rate)
    finally:
        chunks.unpersist()


def _resize_partitions(rows: DataFrame, most: int) -> DataFrame:
    """Coalesce to `most` partitions, or repartition if too few input files leave cores idle."""
    parallelism = min(most, rows.sparkSession.sparkContext.defaultParallelism)
    if parallelism > 1 and rows.rdd.getNumPartitions() < parallelism:
        return rows.repartition(parallelism)
    # Avoid coalesce(1): with a known single partition, Spark runs all models of a pass in one task.
    return rows.coalesce(max(most, 2))


def _cross_validate_strengths(
    training: _TrainingData, design: DesignSpec, search: RegularizationSearch
) -> tuple[CrossValidationScores, list[FitState]]:
    start = np.zeros(design.width + 1)
    grid = [
        [
            FitState(strength, start, fold, RANKING_TOLERANCE)
            for fold in range(search.folds)
        ]
        for strength in search.strengths
    ]
    fits = [fit for fold_fits in grid for fit in fold_fits]
    _solve(training, design, fits)

    def mean_held_out_loss(fit: FitState) -> float | None:
        fold_size = training.fold_sizes.get(fit.held_out_fold)
        return float(fit.held_out_loss / fold_size) if fold_size else None

    losses = [[mean_held_out_loss(fit) for fit in fold_fits] for fold_fits in grid]
    return CrossValidationScores(search.strengths, losses, training.view_rate), fits


def _fit_final_model(
    training: _TrainingData, design: DesignSpec, strength: float, start: np.ndarray
) -> LogisticModel:
    fit = FitState(strength, start)
    _solve(training, design, [fit])
    intercept, *weights = fit.coefficients.tolist()
    return LogisticModel(design, strength, intercept, tuple(weights), fit.objective)


def _solve(
    training: _TrainingData, design: DesignSpec, fits: Sequence[FitState]
) -> None:
    row_count = sum(training.fold_sizes.values())
    has_enough_rows = row_count >= MIN_SHARED_ROWS_PER_POSITION * design.width
    if design.width > MAX_NEWTON_WIDTH:
        lbfgs.solve(training.rows, fits)
    elif design.width >= MIN_SHARED_WIDTH and has_enough_rows and len(fits) > 1:
        penalty_path.solve(training.rows, fits)
    elif row_count >= MIN_SHARED_START_ROWS and len(fits) > 1:
        newton.solve_folds(training.rows, fits)
    else:
        newton.solve(training.rows, fits)
