"""Predictive models trained and scored with Spark ML (distributed, JVM-side).

Both models are logistic regressions over standardised features, trained on
the rows outside a key-chosen holdout and applied to every row, so the
holdout measures out-of-sample quality.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.plans.customers import CHURN_FEATURES, churn_features
from shopmetrics.session import new_work_dir


def fit_and_score(
    rows: DataFrame, features: Sequence[str], holdout: Column, probability: str, reg: float = 0.01
) -> DataFrame:
    """Fit on rows where ``holdout`` is FALSE, then add ``probability`` to every row.

    The features are written once to the session's work folder.
    """
    path = f"{new_work_dir(rows.sparkSession, 'features')}/rows"
    rows.na.fill(0.0, list(features)).write.parquet(path)
    clean = rows.sparkSession.read.parquet(path)
    assembler = VectorAssembler(inputCols=list(features), outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)
    _, scaled, fitted = Pipeline(stages=[assembler, scaler, model]).fit(clean.where(~holdout)).stages
    # The fitted numbers as a plain expression, so that scoring carries no model object.
    score = F.lit(float(fitted.intercept))
    for name, weight, mean, spread in zip(features, fitted.coefficients, scaled.mean, scaled.std):
        if spread:
            score = score + (F.col(name) - float(mean)) * float(weight / spread)
    return clean.withColumn(probability, 1 / (1 + F.exp(-score)))


def holdout_auc(scored: DataFrame, holdout: Column, score: str) -> float:
    """Area under the ROC curve on the holdout rows."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(scored.where(holdout).withColumn("label", F.col("label").cast("double")))


CHURN_CUTOFF = dt.date(2025, 10, 1)


def churn_holdout(customer_id: str = "customer_id") -> Column:
    return F.col(customer_id) % 5 == 0


def churn_risk_model(fct_orders: DataFrame, dim_customers: DataFrame, cutoff: dt.date = CHURN_CUTOFF) -> DataFrame:
    """Score every buyer before ``cutoff`` with the probability of not buying in the next 90 days."""
    rows = churn_features(fct_orders, dim_customers, cutoff)
    scored = fit_and_score(rows, CHURN_FEATURES, churn_holdout(), "churn_probability")
    return scored.select("customer_id", "churn_probability", F.col("label").cast("int"))


SESSION_FEATURES = (
    "views",
    "carts",
    "events",
    "products",
    "minutes_active",
    "first_hour",
    "weekday",
    "cart_share",
)


def session_holdout() -> Column:
    """Sessions whose numeric part ends in 0."""
    digits = F.regexp_extract("session_id", r"(\d+)\D*$", 1)
    return F.coalesce(F.substring(digits, -1, 1) == "0", F.lit(False))


def session_features(fct_events: DataFrame) -> DataFrame:
    """Per (session, customer) with a page view: features from the early events and the label.

    Early events are those before the session's first checkout (all events
    when there is none), purchases excluded. The label is 1 when the session
    has a purchase event.
    """
    keys = ["session_id", "customer_sk"]
    # Session-level marks are aggregated (pre-aggregated per task) and joined
    # back, so a session with a huge number of events is never one window.
    marks = fct_events.groupBy(*keys).agg(
        F.min(F.when(F.col("event_type") == "checkout", F.col("event_at"))).alias("first_checkout"),
        F.max((F.col("event_type") == "purchase").cast("int")).alias("label"),
        F.max((F.col("event_type") == "page_view").cast("int")).alias("has_view"),
    )
    m = marks.select(*[F.col(k).alias(f"m_{k}") for k in keys], "first_checkout")
    marked = fct_events.join(m, [fct_events[k].eqNullSafe(m[f"m_{k}"]) for k in keys]).drop(
        *[f"m_{k}" for k in keys]
    )
    early = marked.where(
        (F.col("event_type") != "purchase")
        & (F.col("first_checkout").isNull() | (F.col("event_at") < F.col("first_checkout")))
    )
    per_session = early.groupBy(*[F.col(k).alias(f"e_{k}") for k in keys]).agg(
        F.count_if(F.col("event_type") == "page_view").alias("views"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("carts"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("product_sk").alias("products"),
        ((F.unix_seconds(F.max("event_at")) - F.unix_seconds(F.min("event_at"))) / 60.0).alias("minutes_active"),
        F.hour(F.min("event_at")).alias("first_hour"),
        F.dayofweek(F.min("event_at")).alias("weekday"),
    )
    viewed = marks.where(F.col("has_view") == 1)
    joined = viewed.join(
        per_session, [viewed[k].eqNullSafe(per_session[f"e_{k}"]) for k in keys], "left"
    ).drop(*[f"e_{k}" for k in keys])
    counts = ("views", "carts", "events", "products", "minutes_active", "first_hour", "weekday")
    return joined.select(
        *keys,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in counts],
        F.coalesce(F.col("carts") / F.col("events"), F.lit(0.0)).cast("double").alias("cart_share"),
        F.col("label").cast("int"),
    )


def session_purchase_model(fct_events: DataFrame) -> DataFrame:
    """Probability that a session ends in a purchase, from its early events."""
    rows = session_features(fct_events)
    scored = fit_and_score(rows, SESSION_FEATURES, session_holdout(), "purchase_probability")
    return scored.select("session_id", "customer_sk", "purchase_probability", F.col("label").cast("int"))
