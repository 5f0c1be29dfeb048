"""Predict viewer churn, defined as no activity in the next four weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_diff, expr, lit, log1p

from spectadeck.functions.events import all_not_null
from spectadeck.functions.time import utc_date
from spectadeck.operators.joins import union_all
from spectadeck.schema import EVENT_TIME
from spectadeck.sources.scratch import cached

CHURN_HORIZON = timedelta(days=28)

_FEATURES = ("idle_days", "tenure_days", "active_days", "recent_days", "events")

# Two synthetic rows act as a weak prior: a retained regular and a churned one-time viewer. They
# keep the fit well defined and its ranking sensible when the history is too short for both classes.
_PRIOR_ROWS_SQL = f"""
    SELECT * FROM VALUES (1, 28, 14, 14, 200, false), (28, 28, 1, 1, 10, true)
    AS prior({", ".join(_FEATURES)}, churned)
"""


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Count `events` per viewer and UTC `day`. All features and labels derive from this."""
    timestamped_events = events.where(all_not_null([EVENT_TIME]))
    return timestamped_events.groupBy("user_id", utc_date(EVENT_TIME).alias("day")).agg(
        count("*").alias("events")
    )


def build_labeled_features(activity: DataFrame, cutoff: date) -> DataFrame:
    """Build pre-cutoff features and the `churned` label for viewers active before `cutoff`."""
    age_days = date_diff(lit(cutoff), "day")
    return (
        activity.withColumn("age", age_days)
        .where(f"age > {-CHURN_HORIZON.days}")
        .groupBy("user_id")
        .agg(
            expr("min(age) FILTER (WHERE age > 0)").alias("idle_days"),
            F.max("age").alias("tenure_days"),
            expr("count_if(age > 0)").alias("active_days"),
            expr(f"count_if(age BETWEEN 1 AND {CHURN_HORIZON.days})").alias(
                "recent_days"
            ),
            expr("sum(events) FILTER (WHERE age > 0)").alias("events"),
            expr("every(age > 0)").alias("churned"),
        )
        .where("active_days > 0")
    )


def train(activity: DataFrame, cutoff: date, model_path: str) -> None:
    """Fit and save a logistic regression, with labels from the four weeks before `cutoff`."""
    history = activity.where(col("day") < lit(cutoff))
    examples = union_all(
        [
            build_labeled_features(history, cutoff - CHURN_HORIZON),
            activity.sparkSession.sql(_PRIOR_ROWS_SQL),
        ]
    )
    training_data = _with_feature_vector(examples).select(
        "features", expr("double(churned) AS label")
    )
    with cached(training_data):
        LogisticRegression(regParam=0.01).fit(training_data).save(model_path)


def score(activity: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return the saved model's `churn_probability` at `cutoff` and the actual label per viewer."""
    model = LogisticRegressionModel.load(model_path)
    return model.transform(
        _with_feature_vector(build_labeled_features(activity, cutoff))
    ).select(
        "user_id",
        "idle_days",
        "churned",
        vector_to_array(col("probability"))[1].alias("churn_probability"),
    )


def _with_feature_vector(viewers: DataFrame) -> DataFrame:
    return viewers.withColumn(
        "features", array_to_vector(array(*map(log1p, _FEATURES)))
    )
