"""The modelling stage, and the end-to-end experiment from raw files to predictions."""

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerlens.features.campaign import MODEL_TABLE, CampaignPipeline
from offerlens.features.model_table import FeatureMode
from offerlens.models.dataset import Dataset
from offerlens.models.evaluation import ViewModel, evaluate_models, export_predictions
from offerlens.models.hybrid import HybridModel, LeafEncoding, fit_hybrid
from offerlens.models.logistic import (
    DesignSpec,
    FoldAssignment,
    LogisticModel,
    RegularizationSearch,
    fit_logistic_cv,
)
from offerlens.models.serving import ViewPredictor
from offerlens.models.trees import BoostedTrees, TreeSettings, fit_trees
from offerlens.models.tuning import TreeSearch, tune_trees
from offerlens.plans.cleaning import (
    CLEANED_DATASETS,
    CleanedTables,
    RawFiles,
    load_raw_files,
)
from offerlens.session import run_jobs_concurrently, run_together
from offerlens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingBudget:
    """Training and tuning settings. `trees` applies when no hyperparameter search is run."""

    trees: TreeSettings = TreeSettings()
    search: TreeSearch = TreeSearch()
    penalty: RegularizationSearch = RegularizationSearch()


FULL_BUDGET = TrainingBudget()

# A few shallow trees and a short search. Still uses all rows and the full regularization grid.
QUICK_BUDGET = TrainingBudget(
    trees=TreeSettings(trees=6, max_depth=3, learning_rate=0.8),
    search=TreeSearch(
        random_trials=3,
        guided_trials=1,
        folds=2,
        space={**FULL_BUDGET.search.space, "trees": (5, 8), "max_depth": (3, 4)},
    ),
)

BUDGETS = {"full": FULL_BUDGET, "quick": QUICK_BUDGET}

# Environment variable that selects one of `BUDGETS`, for example in a smoke test.
BUDGET_ENV_VAR = "OFFERLENS_BUDGET"


def resolve_budget(budget: TrainingBudget | None) -> TrainingBudget:
    """Return `budget` if given, else the one named by `BUDGET_ENV_VAR`, else the full budget."""
    return budget or BUDGETS[os.environ.get(BUDGET_ENV_VAR, "full")]


def train_hybrid(data: Dataset, budget: TrainingBudget = FULL_BUDGET) -> HybridModel:
    """Train the boosted trees and the logistic regression stage, both on the fit split."""
    folds = FoldAssignment.of(data.fit, budget.penalty)
    trees = fit_trees(data.fit, data.features, budget.trees, folds.row_count)
    return fit_hybrid(data.fit, trees, budget.penalty, folds=folds)


def fit_models(
    data: Dataset,
    tree_settings: TreeSettings,
    regularization: RegularizationSearch,
    encoding: LeafEncoding = LeafEncoding.ONE_HOT,
) -> dict[str, ViewModel]:
    """Train 'lr', 'gbdt' and 'hybrid' on the fit split. The hybrid reuses the 'gbdt' trees."""
    return _fit_models_concurrently(
        partial(fit_trees, data.fit, data.features, tree_settings),
        data,
        regularization,
        encoding,
    )


def _fit_models_concurrently(
    train_trees: Callable[[int], BoostedTrees],
    data: Dataset,
    regularization: RegularizationSearch,
    encoding: LeafEncoding,
) -> dict[str, ViewModel]:
    """Fit the logistic regression concurrently with the trees, as it does not depend on them.

    `train_trees` is called with the row count of the fit split.
    """
    folds = FoldAssignment.of(data.fit, regularization)

    def fit_linear() -> LogisticModel:
        return fit_logistic_cv(
            data.fit, DesignSpec(data.features), regularization, folds
        )

    def fit_stacked() -> HybridModel:
        return fit_hybrid(
            data.fit, train_trees(folds.row_count), regularization, encoding, folds
        )

    lr, hybrid = run_jobs_concurrently(data.rows.sparkSession, fit_linear, fit_stacked)
    return {"lr": lr, "gbdt": hybrid.trees, "hybrid": hybrid}


def compare_models(
    warehouse: Warehouse, budget: TrainingBudget = FULL_BUDGET
) -> DataFrame:
    """Train the three models on the saved model table and evaluate each on every split."""
    data = Dataset.from_model_table(warehouse.table(MODEL_TABLE))
    scores_df = evaluate_models(fit_models(data, budget.trees, budget.penalty), data)
    return scores_df.select("model", "split", "row_count", "viewed", "log_loss", "ne")


def run_experiment(
    spark: SparkSession,
    files: RawFiles,
    output_dir: str,
    mode: FeatureMode = FeatureMode.POINT_IN_TIME,
    budget: TrainingBudget = FULL_BUDGET,
    encoding: LeafEncoding = LeafEncoding.ONE_HOT,
    stratify: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline and return the normalized entropy per model and split.

    Cleans and labels the data, builds features, then tunes, fits and evaluates the models.

    Writes to `output_dir`: `tables` (every stage's output, the trial log, feature importances and
    scores), `predictions` (one CSV dataset per model) and `quarantine` (rejected lines). Unless
    the mode's features depend on the view event, it also writes `predictor`, the hybrid model
    ready for scoring. A rerun rebuilds all outputs.
    """
    warehouse = Warehouse(spark, f"{output_dir}/tables")
    quarantine_dir = f"{output_dir}/quarantine"
    cleaned = load_raw_files(spark, files, quarantine_dir, strict).with_unique_ids(
        quarantine_dir, strict
    )
    saved_tables = warehouse.save_all(dict(zip(CLEANED_DATASETS, cleaned)))
    campaign = CampaignPipeline(
        CleanedTables(*saved_tables), warehouse, mode, stepwise=True
    )
    campaign.publish(strict)
    data = Dataset.from_model_table(
        warehouse.save(campaign.model_table, MODEL_TABLE), stratify
    )

    def tune_and_fit_trees(row_count: int) -> BoostedTrees:
        trials = tune_trees(data.fit, data.features, budget.search)
        logger.info("Winning tree settings: %s", trials.winning_settings)
        trees = fit_trees(data.fit, data.features, trials.winning_settings, row_count)
        importance_df = trees.importance(spark)
        logger.info(
            "Splits per feature: %s",
            {r.feature: r.splits for r in importance_df.collect()},
        )
        warehouse.save_all(
            {"trials": trials.to_frame(spark), "feature_importance": importance_df}
        )
        return trees

    models = _fit_models_concurrently(
        tune_and_fit_trees, data, budget.penalty, encoding
    )
    run_together(
        spark,
        lambda name: export_predictions(
            models[name], data, f"{output_dir}/predictions/{name}"
        ),
        models,
    )
    if campaign.mode.can_predict:
        ViewPredictor(campaign.preparation, models["hybrid"]).save(
            spark, f"{output_dir}/predictor"
        )
    scores_df = evaluate_models(models, data).select(
        "model", "split", "row_count", "viewed", "ne"
    )
    return warehouse.save(scores_df, "scores")
