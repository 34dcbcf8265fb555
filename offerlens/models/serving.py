"""Bundle a fitted model with its feature preprocessor to score unseen receipts."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.features.model_table import FeaturePreprocessor
from offerlens.models.baselines import OfferRateModel
from offerlens.models.hybrid import HybridModel
from offerlens.models.logistic import LogisticModel
from offerlens.models.trees import BoostedTrees
from offerlens.operators.skew import skew_aware_join
from offerlens.session import get_shuffle_partitions
from offerlens.sources.files import read_json, write_json

# Approximate number of offers per page (hash bucket) when joining customers to the catalogue.
OFFERS_PER_PAGE = 1_000

_MODEL_CLASSES = {
    "baseline": OfferRateModel,
    "lr": LogisticModel,
    "gbdt": BoostedTrees,
    "hybrid": HybridModel,
}


@dataclass(frozen=True)
class ViewPredictor:
    """Predicts offer views given only a customer and an offer."""

    preparation: FeaturePreprocessor
    model: OfferRateModel | LogisticModel | BoostedTrees | HybridModel

    def __post_init__(self) -> None:
        if not self.preparation.mode.can_predict:
            raise ValueError("Only safe features are known before a receipt is viewed")

    def score(self, receipts: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` to the receipts of known offers and customers."""
        scored_df = self.model.score(self.preparation.featurize(receipts))
        return scored_df.select(*receipts.columns, "probability", "prediction")

    def top_offers(self, count: int = 3) -> DataFrame:
        """Return each customer's top `count` offers by view probability, breaking ties by offer ID.

        Every customer is scored against the full catalogue, page by page. The top-k filter runs
        in the scoring task, so the full set of scores is never shuffled or materialized.
        """
        offers = self.preparation.dimensions.offers
        customers = self.preparation.dimensions.customers
        n_pages = max(math.ceil(offers.count() / OFFERS_PER_PAGE), 1)
        paged_offers = offers.withColumn(
            "_page", F.pmod(F.hash("offer_id"), F.lit(n_pages))
        )
        customer_pages = customers.repartition(
            get_shuffle_partitions(offers.sparkSession), "person"
        )
        customer_pages = customer_pages.withColumn(
            "_page", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))
        )
        scored_df = self.model.score(
            self.preparation.encode(
                skew_aware_join(customer_pages, paged_offers, ["_page"])
            )
        )

        rank_window = Window.partitionBy("person").orderBy(
            F.desc("probability"), "offer_id"
        )
        ranked_df = scored_df.withColumn("offer_rank", F.row_number().over(rank_window))
        return ranked_df.filter(F.col("offer_rank") <= count).select(
            "person", "offer_rank", "offer_id", "probability"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and preprocessor to a directory, overwriting any existing predictor."""
        model_type = next(
            name
            for name, model_cls in _MODEL_CLASSES.items()
            if isinstance(self.model, model_cls)
        )
        self.preparation.save(f"{path}/preparation")
        self.model.save(spark, f"{path}/{model_type}")
        write_json(spark, f"{path}/predictor.json", {"model": model_type})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a predictor written by `save`."""
        model_type = read_json(spark, f"{path}/predictor.json")["model"]
        preprocessor = FeaturePreprocessor.load(spark, f"{path}/preparation")
        return cls(
            preprocessor, _MODEL_CLASSES[model_type].load(spark, f"{path}/{model_type}")
        )
