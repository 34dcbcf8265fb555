from dataclasses import replace

import pytest

from offerlens.features.campaign import CampaignPipeline
from offerlens.features.model_table import FeatureMode
from offerlens.models import serving
from offerlens.plans.scoring import fit_logistic_predictor
from offerlens.session import create_report_df
from offerlens.sources import tables
from tests import made_up_tables
from tests.support import to_multiset, physical_plan


@pytest.fixture(scope="module")
def predictor(spark, awkward_dir):
    return fit_logistic_predictor(
        CampaignPipeline.from_tables(spark, awkward_dir, FeatureMode.SAFE)
    )


def test_top_offers_match_brute_force_ranking(
    spark, predictor, either_size, monkeypatch
):
    monkeypatch.setattr(serving, "OFFERS_PER_PAGE", 2)
    raw_tables = made_up_tables.make_edge_case_tables()
    persons, offers = (
        [row[0] for row in raw_tables[name]]
        for name in (tables.CUSTOMERS, tables.OFFERS)
    )
    pairs = [(person, offer) for person in persons for offer in offers]
    scores = predictor.score(
        create_report_df(spark, pairs, "person string, offer_id string")
    ).collect()
    scores.sort(key=lambda row: (-row.probability, row.offer_id))
    expected = [
        (person, rank, row.offer_id, row.probability)
        for person in persons
        for rank, row in enumerate(
            [row for row in scores if row.person == person][:3], start=1
        )
    ]
    top_offers_df = predictor.top_offers(3)
    assert to_multiset(top_offers_df) == to_multiset(expected)
    assert "Cartesian" not in physical_plan(top_offers_df)
    assert "NestedLoop" not in physical_plan(top_offers_df)


def test_predictor_rejects_features_with_target_leakage(predictor):
    with pytest.raises(ValueError, match="safe features"):
        replace(
            predictor,
            preparation=replace(predictor.preparation, mode=FeatureMode.NOTEBOOK),
        )
