"""Logistic regression trained with MLlib, persisted as a table and scored as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.sources.outputs import Draft, Release
from fibregrade.sources.scratch import materialize

MODEL_TABLE = "model"

# L2 (ridge) regularisation strength, applied to standardised features.
PENALTY = 0.01
# Minimum minority-class examples per feature for reliable coefficients (Peduzzi et al., 1996).
EVENTS_PER_FEATURE = 10


def clamp(value: Column, limit: float) -> Column:
    """Clip a feature to [-limit, limit] to reduce the influence of outliers. Nulls become 0."""
    return F.greatest(F.least(F.zeroifnull(value), F.lit(limit)), F.lit(-limit))


@dataclass(frozen=True)
class LogisticModel:
    """Binary classifier whose log-odds are `intercept` plus a weighted sum of feature columns."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label: str,
        features: Sequence[str],
        penalty: float = PENALTY,
    ) -> LogisticModel:
        """Fit a model to a boolean label, or only a smoothed base rate if a class is missing."""
        columns = [F.col(name).cast("double") for name in (label, *features)]
        numeric_df = materialize(train_df.select(*columns))
        n_pos, n_neg = numeric_df.agg(
            F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)
        ).first()
        if not (n_pos and n_neg):
            return cls(
                math.log((n_pos + 1) / (n_neg + 1)), dict.fromkeys(features, 0.0)
            )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        estimator = LogisticRegression(labelCol=label, regParam=penalty, tol=1e-5)
        model = estimator.fit(assembler.transform(numeric_df))
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def fit_best(
        cls, train_df: DataFrame, label: str, feature_sets: Sequence[Sequence[str]]
    ) -> LogisticModel:
        """Fit a model on the feature set with the lowest Bayesian information criterion (BIC).

        Sets are compared without regularisation, which would make redundant features look useful.
        The first set is the fallback; others are skipped if they have too few events per feature.
        """
        train_df = materialize(train_df)
        n_minority = min(
            train_df.agg(F.count_if(label), F.count_if(~F.col(label))).first()
        )
        fallback, *candidates = feature_sets
        feature_sets = [
            fallback,
            *(f for f in candidates if len(f) * EVENTS_PER_FEATURE <= n_minority),
        ]
        models = [
            cls.fit(train_df, label, features, penalty=0.0) for features in feature_sets
        ]

        def compute_bic(model: LogisticModel) -> Column:
            prob = model.probability()
            log_likelihood = F.sum(
                F.log(F.when(F.col(label), prob).otherwise(1 - prob))
            )
            return len(model.weights) * F.log1p(F.count("*")) - 2 * F.zeroifnull(
                log_likelihood
            )

        bic_scores = list(train_df.agg(*map(compute_bic, models)).first())
        return cls.fit(train_df, label, feature_sets[bic_scores.index(min(bic_scores))])

    def probability(self) -> Column:
        """Return the positive-class probability computed from the feature columns."""
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, draft: Draft) -> None:
        """Write the model as a one-row JSON table."""
        weights = F.map_from_arrays(
            F.lit(list(self.weights)), F.lit(list(self.weights.values()))
        )
        model_df = draft.output.spark.range(1, numPartitions=1).select(
            F.lit(self.intercept).alias("intercept"), weights.alias("weights")
        )
        draft.replace(MODEL_TABLE, model_df, "json")

    @classmethod
    def load(cls, release: Release) -> LogisticModel:
        """Load the model saved in a release."""
        intercept, weights = release.read(MODEL_TABLE).first()
        return cls(intercept, dict(sorted(weights.items())))
