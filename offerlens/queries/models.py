"""Queries that train, evaluate and apply the view models on leakage-free model tables.

If `budget` is omitted, the queries train 100 trees and run the full hyperparameter searches,
unless the OFFERLENS_BUDGET environment variable is set to "quick".
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.features.campaign import MODEL_TABLE, CampaignPipeline
from offerlens.features.inputs import FolderInputs
from offerlens.features.labels import get_receipt_keys, get_training_rows
from offerlens.features.model_table import (
    LEAKING_FEATURE,
    NON_FEATURE_COLUMNS,
    FeatureMode,
    impute_from_all_rows,
)
from offerlens.models import baselines, diagnostics
from offerlens.models.dataset import Dataset, has_both_labels
from offerlens.models.evaluation import (
    ViewModel,
    compute_calibration,
    classification_report,
    evaluate_models,
    export_predictions,
    compute_normalized_entropy,
    roc_auc,
    score_models,
)
from offerlens.models.hybrid import HybridModel, LeafEncoding, encode_leaves, fit_hybrid
from offerlens.models.logistic import (
    DesignSpec,
    RegularizationSearch,
    cross_validate,
    fit_logistic_cv,
)
from offerlens.models.serving import ViewPredictor
from offerlens.models.trees import BoostedTrees, TreeFolds, TreeSettings, fit_trees
from offerlens.models.tuning import tune_trees
from offerlens.operators.encoding import add_level_indicators, get_feature_names
from offerlens.operators.imputation import fill_missing
from offerlens.operators.joins import union_with_source
from offerlens.plans import backtest, experiment, publishing, scoring, transfer
from offerlens.plans.experiment import TrainingBudget, resolve_budget, train_hybrid
from offerlens.schemas import RECEIPT_KEY
from offerlens.session import create_report_df, run_together
from offerlens.sources.csv_files import write_csv
from offerlens.sources.scratch import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)
from offerlens.sources.tables import LINE_RECORD_SCHEMAS, read_table
from offerlens.sources.warehouse import Warehouse


def baseline_normalized_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalized entropy for the overall, per-offer and per-customer training view rates."""
    metrics = baselines.evaluate_baselines(
        CampaignPipeline.from_tables(spark, data_dir).receipts
    )
    return metrics.select(
        "baseline", "split", "row_count", "view_rate", "log_loss", "ne"
    )


def baseline_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the test receipts with their offer's training view rate and export them as CSV."""
    predictions = baselines.predict_view_rate(
        CampaignPipeline.from_tables(spark, data_dir).receipts
    )
    folder = resolve_output_folder(spark, data_dir, "baseline_predictions", output)
    write_csv(predictions, f"{folder}/predictions/baseline")
    return predictions


def logistic_coefficients(
    spark: SparkSession, data_dir: str, strength: float = 1.0
) -> DataFrame:
    """Fit logistic regression on all training rows and return its coefficients and objective."""
    campaign = _load_safe_campaign(spark, data_dir)
    rows = []
    # The intercept has no finite optimum unless both classes are present.
    if has_both_labels(get_training_rows(campaign.joined)):
        model = scoring.fit_logistic_predictor(campaign, strength).model
        terms = {
            "intercept": model.intercept,
            **dict(zip(model.design.features, model.weights)),
        }
        rows = [
            (term, coefficient, model.objective) for term, coefficient in terms.items()
        ]
    return create_report_df(
        spark, rows, "term string, coefficient double, objective double"
    )


def logistic_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    search: RegularizationSearch = RegularizationSearch(),
) -> DataFrame:
    """Score all receipts with logistic regression, tuning regularization by cross-validation."""
    data = _load_dataset(spark, data_dir)
    model = fit_logistic_cv(data.fit, DesignSpec(data.features), search)
    folder = resolve_output_folder(spark, data_dir, "logistic_predictions", output)
    return _score_and_export("lr", model, data, folder, strength=model.strength)


def boosted_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: TrainingBudget | None = None,
) -> DataFrame:
    """Score all receipts with gradient-boosted trees."""
    data = _load_dataset(spark, data_dir)
    model = _train_trees(data, budget)
    folder = resolve_output_folder(spark, data_dir, "boosted_predictions", output)
    return _score_and_export("gbdt", model, data, folder, trees=len(model.leaf_counts))


def hybrid_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: TrainingBudget | None = None,
) -> DataFrame:
    """Score all receipts with logistic regression on the input features and encoded tree leaves."""
    data = _load_dataset(spark, data_dir)
    model = _train_hybrid_model(data, budget)
    hyperparams = {
        "trees": len(model.trees.leaf_counts),
        "strength": model.linear.strength,
    }
    folder = resolve_output_folder(spark, data_dir, "hybrid_predictions", output)
    return _score_and_export("hybrid", model, data, folder, **hyperparams)


def boosted_cv_curve(
    spark: SparkSession,
    data_dir: str,
    budget: TrainingBudget | None = None,
    folds: int = 5,
) -> DataFrame:
    """Return the boosted trees' held-out normalized entropy per fold and boosting round."""
    data = _load_dataset(spark, data_dir)
    budget = resolve_budget(budget)
    return TreeFolds(data.fit, data.features, folds).curve(budget.trees).to_frame(spark)


def boosted_learning_curve(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Return metrics for the fit, validation and test splits after each boosting round."""
    data = _load_dataset(spark, data_dir)
    return _train_trees(data, budget).learning_curve(data.rows)


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: TrainingBudget | None = None,
) -> DataFrame:
    """Run a Bayesian hyperparameter search, save the best settings for the final fit, return all trials."""
    data = _load_dataset(spark, data_dir)
    trials = tune_trees(data.fit, data.features, resolve_budget(budget).search)
    folder = resolve_output_folder(spark, data_dir, "tune_boosted_trees", output)
    trials.winning_settings.save(spark, f"{folder}/tree_settings.json")
    return trials.to_frame(spark)


def feature_importance(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Rank features by their split count in the boosted trees."""
    data = _load_dataset(spark, data_dir)
    return _train_trees(data, budget).importance(spark)


def leaf_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: TrainingBudget | None = None,
) -> DataFrame:
    """Return each receipt's leaf indices and save the encoded vectors as `leaf_features`."""
    data = _load_dataset(spark, data_dir)
    encoded_df, design = encode_leaves(data.rows, _train_trees(data, budget))
    vectors_df = design.with_vector(encoded_df).select(
        *NON_FEATURE_COLUMNS, "leaves", "active", "vector"
    )
    folder = resolve_output_folder(spark, data_dir, "leaf_features", output)
    saved_df = Warehouse(spark, folder).save(vectors_df, "leaf_features")
    return saved_df.drop("vector").withColumn("width", F.lit(design.width))


def hybrid_cv_table(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Return the hybrid model's held-out normalized entropy per fold and regularization strength."""
    data = _load_dataset(spark, data_dir)
    encoded_df, design = encode_leaves(data.fit, _train_trees(data, budget))
    return cross_validate(encoded_df, design, resolve_budget(budget).penalty).to_frame(
        spark
    )


def compare_models(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Evaluate logistic regression, boosted trees and the hybrid model on the same split."""
    campaign = _load_safe_campaign(spark, data_dir)
    campaign.warehouse.save(campaign.model_table, MODEL_TABLE)
    return experiment.compare_models(campaign.warehouse, resolve_budget(budget))


def compare_leaf_encodings(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Compare one-hot and numeric leaf encodings in hybrid models that share the same trees."""
    data, budget = _load_dataset(spark, data_dir), resolve_budget(budget)
    trees = _train_trees(data, budget)
    encodings = [encoding.value for encoding in LeafEncoding]
    models = run_together(
        spark,
        lambda encoding: fit_hybrid(data.fit, trees, budget.penalty, encoding),
        LeafEncoding,
    )
    metrics = evaluate_models(dict(zip(encodings, models)), data)
    return metrics.select(
        F.col("model").alias("encoding"), "split", "row_count", "viewed", "ne"
    )


def precision_recall(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Return classification metrics for all three models on each split."""
    data = _load_dataset(spark, data_dir)
    models = _train_all_models(data, budget)
    return classification_report(score_models(models, data.rows), ["model", "split"])


def model_roc_auc(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Return the ROC AUC of all three models on each split."""
    data = _load_dataset(spark, data_dir)
    models = _train_all_models(data, budget)
    return roc_auc(score_models(models, data.rows), ["model", "split"])


def compare_feature_timing(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Compare hybrid models using features as of the customer's cutoff and as of the receipt time."""
    safe_campaign = _load_safe_campaign(spark, data_dir)
    campaigns = {
        "cutoff": safe_campaign,
        "receipt": safe_campaign.in_mode(FeatureMode.POINT_IN_TIME),
    }

    def train_and_score(campaign: CampaignPipeline) -> DataFrame:
        data = Dataset.from_model_table(campaign.model_table)
        return _train_hybrid_model(data, budget).score(data.rows)

    scored_by_timing = dict(
        zip(campaigns, run_together(spark, train_and_score, campaigns.values()))
    )
    metrics = compute_normalized_entropy(
        union_with_source(scored_by_timing, "as_of"), ["as_of", "split"]
    )
    return metrics.select("as_of", "split", "row_count", "viewed", "ne")


def hybrid_calibration(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Compare the hybrid model's predicted probabilities with observed view rates on each split."""
    data = _load_dataset(spark, data_dir)
    return compute_calibration(
        _train_hybrid_model(data, budget).score(data.rows), ["split"]
    )


def label_leak_audit(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Measure label leakage by training trees with and without each receipt's own view delay."""
    campaign = _load_safe_campaign(spark, data_dir)
    table = campaign.preparation.encode(
        impute_from_all_rows(campaign.joined, [LEAKING_FEATURE])
    )
    data = Dataset.from_model_table(table)
    feature_sets = {"safe": data.without(LEAKING_FEATURE), "leaky": data}
    models = run_together(
        spark, lambda dataset: _train_trees(dataset, budget), feature_sets.values()
    )
    metrics = evaluate_models(dict(zip(feature_sets, models)), data)
    return metrics.select(
        F.col("model").alias("feature_set"), "split", "row_count", "viewed", "ne"
    )


def entropy_by_offer(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Return the hybrid model's test normalized entropy per offer, to show where it is reliable."""
    data = _load_dataset(spark, data_dir)
    return compute_normalized_entropy(
        _train_hybrid_model(data, budget).score(data.test), ["offer_id"]
    ).drop("viewed")


def score_new_receipts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: TrainingBudget | None = None,
) -> DataFrame:
    """Train and save a hybrid model on historical data, then reload it to score new receipts."""
    folder = resolve_output_folder(spark, data_dir, "score_new_receipts", output)
    predictor = _train_hybrid_predictor(spark, data_dir, budget)
    predictor.save(spark, f"{folder}/predictor")
    new_events = FolderInputs(spark, data_dir).deliveries
    return scoring.score_events(
        new_events, f"{folder}/predictor", f"{folder}/predictions/delivered"
    )


def top_offers_per_customer(
    spark: SparkSession,
    data_dir: str,
    budget: TrainingBudget | None = None,
    count: int = 3,
) -> DataFrame:
    """Return each customer's top `count` offers by the hybrid model's predicted view probability."""
    return _train_hybrid_predictor(spark, data_dir, budget).top_offers(count)


def publish_best_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: TrainingBudget | None = None,
) -> DataFrame:
    """Compare three models on point-in-time features with the offer baseline and save the best."""
    folder = resolve_output_folder(spark, data_dir, "publish_best_model", output)
    campaign = _load_point_in_time_campaign(spark, data_dir)
    return publishing.publish_best_model(campaign, folder, resolve_budget(budget))


def train_full_hybrid(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train the full-size hybrid model and return each leaf's row count, view count and weight."""
    folder = resolve_output_folder(spark, data_dir, "train_full_hybrid", output)
    return publishing.report_hybrid_leaves(
        _load_dataset(spark, data_dir), folder, trees
    )


def backtest_hybrid(
    spark: SparkSession,
    data_dir: str,
    budget: TrainingBudget | None = None,
    period_hours: int = backtest.TWO_WEEKS_HOURS,
) -> DataFrame:
    """Retrain the hybrid model at the start of each period and evaluate it on that period."""
    campaign = _load_point_in_time_campaign(spark, data_dir)
    return backtest.backtest_hybrid(campaign, period_hours, resolve_budget(budget))


def evaluate_second_market(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: TrainingBudget | None = None,
) -> DataFrame:
    """Score the second market (the line-record tables) with a hybrid model from each market."""
    folder = resolve_output_folder(spark, data_dir, "evaluate_second_market", output)
    line_tables = [read_table(spark, data_dir, name) for name in LINE_RECORD_SCHEMAS]
    source_campaign = _load_point_in_time_campaign(spark, data_dir)
    inputs = transfer.NumberedLines(line_tables, f"{folder}/quarantine")
    target_campaign = CampaignPipeline(
        inputs,
        Warehouse(spark, create_scratch_folder(spark)),
        FeatureMode.POINT_IN_TIME,
    )
    return transfer.compare_transfer(
        source_campaign, target_campaign, folder, resolve_budget(budget)
    )


def score_with_learned_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score new receipts with a saved logistic model, using one-hot levels from historical data."""
    folder = resolve_output_folder(spark, data_dir, "score_with_learned_levels", output)
    campaign = replace(_load_safe_campaign(spark, data_dir), own_levels=True)
    scoring.fit_logistic_predictor(campaign).save(spark, f"{folder}/predictor")
    predictor = ViewPredictor.load(spark, f"{folder}/predictor")
    preparation = predictor.preparation
    width = F.lit(predictor.model.design.width).alias("width")

    new_receipts = materialize(
        get_receipt_keys(FolderInputs(spark, data_dir).deliveries).distinct()
    )
    imputed_df = fill_missing(
        preparation.dimensions.join(new_receipts), preparation.fill_values
    )
    scored_df = predictor.model.score(
        preparation.encode(add_level_indicators(imputed_df, preparation.levels))
    )
    return scored_df.select(
        *RECEIPT_KEY, "active", "unseen", width, "probability", "prediction"
    )


def model_entropy_intervals(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Return each model's test normalized entropy with a 95% bootstrap confidence interval."""
    data = Dataset.from_model_table(
        _load_point_in_time_campaign(spark, data_dir).model_table
    )
    scored_df = score_models(_train_all_models(data, budget), data.test)
    return diagnostics.bootstrap_entropy_intervals(scored_df, ["model"])


def feature_outage_costs(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None = None
) -> DataFrame:
    """Measure the hybrid model's test degradation when each feature is replaced by its mean."""
    data = Dataset.from_model_table(
        _load_point_in_time_campaign(spark, data_dir).model_table
    )
    means = data.fit.agg(*(F.avg(name).alias(name) for name in data.features)).first()
    return diagnostics.compute_feature_ablation(
        _train_hybrid_model(data, budget), data.test, means.asDict()
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index between the training and test sets."""
    table = _load_point_in_time_campaign(spark, data_dir).model_table
    features = get_feature_names(table, NON_FEATURE_COLUMNS)
    return diagnostics.compute_population_stability_index(
        table, features, F.col("training_label").eqNullSafe(1)
    )


def _load_safe_campaign(spark: SparkSession, data_dir: str) -> CampaignPipeline:
    return CampaignPipeline.from_tables(spark, data_dir, FeatureMode.SAFE)


def _load_point_in_time_campaign(
    spark: SparkSession, data_dir: str
) -> CampaignPipeline:
    return CampaignPipeline.from_tables(spark, data_dir, FeatureMode.POINT_IN_TIME)


def _train_hybrid_predictor(
    spark: SparkSession, data_dir: str, budget: TrainingBudget | None
) -> ViewPredictor:
    return scoring.fit_hybrid_predictor(
        _load_safe_campaign(spark, data_dir), resolve_budget(budget)
    )


def _load_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return Dataset.from_model_table(_load_safe_campaign(spark, data_dir).model_table)


def _train_trees(data: Dataset, budget: TrainingBudget | None) -> BoostedTrees:
    return fit_trees(data.fit, data.features, resolve_budget(budget).trees)


def _train_hybrid_model(data: Dataset, budget: TrainingBudget | None) -> HybridModel:
    return train_hybrid(data, resolve_budget(budget))


def _train_all_models(
    data: Dataset, budget: TrainingBudget | None
) -> dict[str, ViewModel]:
    resolved_budget = resolve_budget(budget)
    return experiment.fit_models(data, resolved_budget.trees, resolved_budget.penalty)


def _score_and_export(
    name: str, model: ViewModel, data: Dataset, folder: str, **hyperparams: float
) -> DataFrame:
    """Export the test predictions and return all scored rows with one column per hyperparameter."""
    export_predictions(model, data, f"{folder}/predictions/{name}")
    columns = [*RECEIPT_KEY, "label", "split", "probability", "prediction"]
    param_columns = [F.lit(value).alias(param) for param, value in hyperparams.items()]
    return model.score(data.rows).select(*columns, *param_columns)
