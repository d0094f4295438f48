"""Predictive models on held-out rows, and repeated loads of one snapshot."""

from pyspark.sql import functions as F

from shopmetrics import jobs
from shopmetrics.plans.predictive import churn_holdout, holdout_auc, session_holdout


def test_churn_model_ranks_held_out_buyers(spark, data_dir):
    scored = jobs.churn_risk_model(spark, f"{data_dir}/sf0.01").cache()
    assert scored.where(~F.col("churn_probability").between(0, 1)).count() == 0
    assert holdout_auc(scored, churn_holdout(), "churn_probability") >= 0.6


def test_session_model_ranks_held_out_sessions(spark, data_dir):
    scored = jobs.session_purchase_model(spark, f"{data_dir}/sf0.01").cache()
    assert holdout_auc(scored, session_holdout(), "purchase_probability") >= 0.7
