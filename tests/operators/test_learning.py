"""Check learned-matcher evaluation for batch-size invariance and label leakage."""

import pytest
from samefirm.operators.labels import label_pairs
from samefirm.operators.unseen_countries import evaluate_unseen_countries
from samefirm.workspace import checkpoint
from tests.compare import assert_rows, collect_rows


@pytest.fixture(scope="module")
def examples(dataset):
    return checkpoint(label_pairs(dataset.compared(), dataset.truth))


def test_unseen_country_metrics_are_independent_of_batch_size(examples):
    expected = collect_rows(evaluate_unseen_countries(examples, 0.55))
    assert_rows(
        evaluate_unseen_countries(examples, 0.55, countries_per_lot=4), expected
    )


def test_no_model_when_held_out_country_has_all_positives(examples):
    imbalanced = examples.where("label = 0 OR country_norm = 'india'")
    india_metrics = (
        evaluate_unseen_countries(imbalanced, 0.55)
        .where("country_norm = 'india'")
        .first()
    )
    assert india_metrics.rule_f05 > 0 and india_metrics.model_f05 is None
