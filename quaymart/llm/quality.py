"""Score document quality with a classifier trained on trusted examples and the unlabelled corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from quaymart.llm.corpus import store
from quaymart.llm.pu_learning import (
    LogisticModel,
    estimate_prior,
    fit_contrast,
    fit_non_negative,
)
from quaymart.llm.text_statistics import STATISTICS, text_statistics
from quaymart.operators.joins import lookup_join

_SCORE_BINS = 200


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier and its class `prior`, the estimated fraction of high-quality documents in the corpus."""

    classifier: LogisticModel | None
    prior: float

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted_ids: DataFrame, *, fit_rows: int = 30_000
    ) -> "QualityModel":
        """Fit a model with documents whose `doc_id` is in `trusted_ids` as positives and all `docs` as unlabelled.

        No negative labels are needed, but the trusted documents must be a representative sample of the high-quality
        ones, or the prior is underestimated. The weights are fitted on hash-based samples of up to `fit_rows` trusted
        and `fit_rows` unlabelled documents, while the prior is estimated from the scores of all documents.

        Null and duplicate trusted ids are ignored. If there are too few trusted documents to train a classifier,
        every text scores 1.
        """
        featurised = store(
            docs.select("doc_id", text_statistics(col("text")).alias("features")),
            "text-statistics",
        )
        trusted = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
        examples = lookup_join(featurised, trusted, "doc_id", "left").withColumn(
            "in_first_half", xxhash64("features") < 0
        )
        examples = store(examples, "quality-examples")
        n_trusted, n_total = examples.agg(count("trusted"), count("*")).first()
        if not n_trusted:
            return cls(None, 1.0)
        positive_folds = _sample_folds(examples.filter("trusted"), n_trusted, fit_rows)
        unlabelled_folds = _sample_folds(examples, n_total, fit_rows)
        if not all(map(len, positive_folds + unlabelled_folds)):
            return cls(None, 1.0)
        prior = estimate_prior(
            *_compute_score_histograms(
                examples, *map(fit_contrast, positive_folds, unlabelled_folds)
            )
        )
        return cls(
            fit_non_negative(
                np.concatenate(positive_folds), np.concatenate(unlabelled_folds), prior
            ),
            prior,
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, based only on its full content. Null counts as empty."""
        return (
            _predict_probability(self.classifier, text_statistics(text))
            if self.classifier
            else lit(self.prior)
        )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(features)
        .to_numpy()
        .reshape(-1, len(STATISTICS))
        .astype(np.float64)
    )


def _predict_probability(model: LogisticModel, features: Column) -> Column:
    def predict_batch(batch: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(batch)))

    return arrow_udf(predict_batch, "double")(features)


def _sample_folds(
    examples: DataFrame, n_rows: int, sample_size: int
) -> list[np.ndarray]:
    hashed = examples.withColumn("draw", pmod(xxhash64("doc_id", "features"), n_rows))
    sample = (
        hashed.filter(col("draw") < 2 * sample_size)
        .orderBy("draw", "features")
        .limit(sample_size)
        .toArrow()
    )
    features = _to_feature_matrix(sample["features"])
    in_first_fold = sample["in_first_half"].to_numpy()
    return [features[in_first_fold], features[~in_first_fold]]


def _compute_score_histograms(
    examples: DataFrame, first_model: LogisticModel, second_model: LogisticModel
) -> np.ndarray:
    """Return histograms of out-of-fold scores for the trusted documents and for all documents.

    A model is biased towards the trusted documents it was fitted on, so each fold is scored by the other fold's model.
    """
    first_score, second_score = (
        _predict_probability(model, col("features"))
        for model in (first_model, second_model)
    )
    score = when(col("in_first_half"), second_score).otherwise(first_score)
    binned = examples.select("trusted", floor(score * _SCORE_BINS).alias("bin"))
    counts = np.zeros((2, _SCORE_BINS + 1))
    for bin_index, n_trusted, n_total in (
        binned.groupBy("bin").agg(count("trusted"), count("*")).collect()
    ):
        counts[:, bin_index] = n_trusted, n_total
    return counts
