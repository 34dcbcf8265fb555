"""Fit a predictor on a campaign's history, and score new events with a saved predictor."""

from pyspark.sql import DataFrame

from offerlens.features.campaign import CampaignPipeline
from offerlens.features.labels import get_receipt_keys, get_training_rows
from offerlens.features.model_table import NON_FEATURE_COLUMNS
from offerlens.models.dataset import Dataset
from offerlens.models.logistic import DesignSpec, fit_logistic
from offerlens.models.serving import ViewPredictor
from offerlens.operators.encoding import get_feature_names
from offerlens.plans.experiment import FULL_BUDGET, TrainingBudget, train_hybrid
from offerlens.sources.csv_files import write_csv
from offerlens.sources.scratch import materialize


def fit_logistic_predictor(
    campaign: CampaignPipeline, strength: float = 1.0
) -> ViewPredictor:
    """Fit logistic regression on all of a campaign's training rows with fixed regularization."""
    training = get_training_rows(campaign.model_table)
    design = DesignSpec(tuple(get_feature_names(training, NON_FEATURE_COLUMNS)))
    return ViewPredictor(campaign.preparation, fit_logistic(training, design, strength))


def fit_hybrid_predictor(
    campaign: CampaignPipeline, budget: TrainingBudget = FULL_BUDGET
) -> ViewPredictor:
    """Train the hybrid model on a campaign's fit split. The feature mode must support inference."""
    dataset = Dataset.from_model_table(campaign.model_table)
    return ViewPredictor(campaign.preparation, train_hybrid(dataset, budget))


def score_events(events: DataFrame, predictor_path: str, output: str) -> DataFrame:
    """Score the distinct receipts in cleaned events, export the scores as CSV and return them."""
    predictor = ViewPredictor.load(events.sparkSession, predictor_path)
    scores = materialize(
        predictor.score(materialize(get_receipt_keys(events).distinct()))
    )
    write_csv(scores, output)
    return scores
