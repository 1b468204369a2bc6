"""Triage outcome prediction from the features available when an alert is assigned."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.functions.clock import timestamp_literal
from watchfloor.functions.literals import array_literal
from watchfloor.sources.scratch import checkpoint

# Number of feature hash buckets, which fixes the model size.
_NUM_FEATURES = 1 << 14

# Inverse variance of the Gaussian prior on each weight. It shrinks rare values towards the overall rate,
# and its effect decreases as the training set grows.
_PRIOR_PRECISION = 3.0


@dataclass(frozen=True)
class PredictionTarget:
    """A boolean label column and the categorical features used to predict it.

    Each feature is a SQL expression, or a comma-separated list of them for a feature cross. The model is a
    logistic regression on hashed values, so null and unseen values need no special handling.
    """

    label: str
    probability: str
    features: Sequence[str]

    def fit(
        self, history: DataFrame, max_iterations: int = 1000
    ) -> LogisticRegressionModel:
        """Train on all alerts with a non-null label. The model can be saved like any MLlib model.

        Alerts with the same features and label are first aggregated into one weighted row, so the history
        is scanned once and the optimiser iterates over a table that barely grows with it. Raises
        ``RuntimeError`` if the loss has not converged before ``max_iterations`` is reached.
        """
        label = F.col(self.label).cast("double").alias("label")
        weighted_examples = (
            history.dropna(subset=[self.label]).groupBy(self.tokens(), label).count()
        )
        # Add one featureless example per class so that an empty or single-class history still yields a model.
        pseudo_examples = history.sparkSession.range(2, numPartitions=1).selectExpr(
            "array() AS tokens", "double(id) AS label", "1L AS count"
        )
        training = checkpoint(weighted_examples.unionByName(pseudo_examples))
        alert_count = training.agg(F.sum("count")).first()[0]
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / alert_count,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-3,
        )
        model = estimator.fit(add_feature_vector(training))
        if model.summary.totalIterations >= max_iterations:
            raise RuntimeError(
                f"The model of {self.label} did not converge within {max_iterations} iterations"
            )
        return model

    def predict(self, model: LogisticRegressionModel, alerts: DataFrame) -> DataFrame:
        """Add the predicted outcome probability to each alert.

        Weights are looked up with the same hash that ``HashingTF`` uses. This matches ``model.transform``
        but is several times faster because it avoids building a vector per alert.
        """
        weights = array_literal(model.coefficients.toArray(), "double")
        log_odds = F.aggregate(
            self.tokens(),
            F.lit(model.intercept),
            lambda acc, token: acc
            + F.get(weights, F.pmod(F.hash(token), F.lit(_NUM_FEATURES))),
        )
        return alerts.withColumn(self.probability, 1 / (1 + F.exp(-log_odds)))

    def backtest(
        self,
        alerts: DataFrame,
        cutoff: date,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Train on alerts that fired before ``cutoff`` and score those on or after it.

        ``enrich`` is applied after the split, because Spark cannot push a filter down through a salted join.
        """
        is_before_cutoff = F.col("alert_timestamp") < timestamp_literal(cutoff)
        return self.predict(
            self.fit(enrich(alerts.filter(is_before_cutoff))),
            enrich(alerts.filter(~is_before_cutoff)),
        )

    def tokens(self) -> Column:
        """Return the ``tokens`` array column, with one hash of (feature index, value) per feature."""
        hash_exprs = ", ".join(
            f"xxhash64({i}, {feature})" for i, feature in enumerate(self.features)
        )
        return F.expr(f"array({hash_exprs})").alias("tokens")


def add_feature_vector(df: DataFrame) -> DataFrame:
    """Hash ``tokens`` into the ``features`` vector column that MLlib requires."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES
    ).transform(df)


# False positives depend on the detection rule and where it fired. Requires the asset attributes.
FALSE_POSITIVE = PredictionTarget(
    label="false_positive",
    probability="fp_probability",
    features=(
        "source_system",
        "alert_type",
        "severity",
        "alert_type, severity",
        "asset_criticality",
        "business_unit",
        "region",
    ),
)

# SLA breaches depend on the assigned analyst, the timing and the alert's apparent urgency. Requires enriched alerts.
SLA_BREACH = PredictionTarget(
    label="sla_breached_calc",
    probability="breach_probability",
    features=(
        "assigned_analyst",
        "analyst_shift, is_business_hours",
        "weekday(alert_date) >= 5",
        "source_system",
        "severity",
        "asset_criticality",
    ),
)
