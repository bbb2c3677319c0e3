import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from quaymart.llm.pu_learning import estimate_prior, fit_contrast, fit_non_negative
from quaymart.llm.quality import QualityModel
from quaymart.llm.queries import fit_quality_model, is_held_out
from quaymart.operators.frames import create_local_df
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns


def make_sample_text(doc_id):
    """Return synthetic low-quality text for every fourth ID and prose for the rest."""
    words = generate_prose(doc_id, 30 + doc_id % 200).split()
    low_quality_texts = (
        " ".join(words[:3] * 40),
        " ".join(words).upper(),
        " @@ ".join(words),
        " 404 ".join(words),
    )
    return low_quality_texts[doc_id // 4 % 4] if doc_id % 4 == 0 else " ".join(words)


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_pu_learning_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(8000) < prior
    unlabelled = rng.standard_normal((8000, 3)) + 3 * is_positive[:, None]
    positive = rng.standard_normal((3000, 3)) + 3
    classifier = fit_contrast(positive, unlabelled)
    histograms = (
        np.histogram(classifier.probabilities(features), 200, (0, 1))[0]
        for features in (positive, unlabelled)
    )
    estimated_prior = estimate_prior(*histograms)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    predicted = (
        fit_non_negative(positive, unlabelled, estimated_prior).probabilities(
            unlabelled
        )
        > 0.5
    )
    assert (predicted == is_positive).mean() > 0.98


def test_model_classifies_unseen_documents(spark):
    edge_cases = [
        (None, None),
        (-1, ""),
        (-1, ""),
        (-2, " \n"),
        (-3, generate_prose(0, 200_000)),
    ]
    train_df = with_conflicting_columns(
        documents(
            spark,
            [
                *((doc_id, make_sample_text(doc_id)) for doc_id in range(1200)),
                *edge_cases,
            ],
        )
    )
    positive_rows = random.Random(0).sample(
        [(doc_id,) for doc_id in range(1200) if doc_id % 4], 375
    )
    positive_df = create_local_df(
        spark, [(None,), *positive_rows, *positive_rows], "doc_id bigint"
    )
    model = QualityModel.fit(train_df, positive_df, fit_rows=800)
    assert model.prior == pytest.approx(0.75, abs=0.08)

    test_df = documents(
        spark,
        [
            *((doc_id, make_sample_text(doc_id)) for doc_id in range(2000, 2400)),
            *edge_cases,
        ],
    )
    scores = test_df.select("doc_id", model.score(col("text"))).collect()
    assert len(scores) == 405 and all(0 <= score <= 1 for _, score in scores)
    is_correct = [
        (score >= 0.3) == (doc_id % 4 > 0)
        for doc_id, score in scores
        if (doc_id or 0) > 0
    ]
    assert np.mean(is_correct) >= 0.98


def test_training_ignores_held_out_and_non_positive_labels(spark):
    docs_df = documents(
        spark, [(doc_id, make_sample_text(doc_id)) for doc_id in range(60)]
    )
    labels_df = docs_df.select(
        "doc_id", when(is_held_out(), 1).when(col("doc_id") < 30, 0).alias("quality")
    )
    assert fit_quality_model(docs_df, labels_df) == QualityModel(None, 1.0)


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    assert (
        docs_df.select(QualityModel.fit(docs_df, docs_df).score(col("text"))).collect()
        == []
    )
