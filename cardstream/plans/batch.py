"""Batch jobs over a data folder: one function per report, each ``(spark, data_dir)``.

``data_dir`` holds the tables as ``<name>.parquet``.  Each function reads the
tables it needs, lets Spark prune columns and push filters into the scans,
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardstream.operators import (analyses, card_windows, distinct_counts, fraud_review, gold_audit,
                                  history, rankings, summaries, time_series, topic_health)
from cardstream.session import read_table, table_path
from cardstream.sources import topic

MESSAGES = "card_messages"
CITIES = "city_locations"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.read_messages(spark, table_path(data_dir, MESSAGES))


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.decode(messages(spark, data_dir))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded and enriched: the batch form of the bronze table."""
    return topic.bronze_rows(messages(spark, data_dir))


# Decoding and message health -------------------------------------------------

def topic_decode(spark, data_dir):
    return decoded(spark, data_dir)


def enriched_transactions(spark, data_dir):
    return transactions(spark, data_dir)


def malformed_message_quarantine(spark, data_dir):
    """Write the quarantine table of undecodable messages and return it.

    Bronze still receives these messages, as rows of null fields.
    """
    from cardstream.session import new_run_dir
    path = f"{new_run_dir(spark, 'quarantine')}/messages"
    topic_health.quarantine(messages(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def schema_drift_report(spark, data_dir):
    return topic_health.schema_drift(messages(spark, data_dir))


def message_dedup(spark, data_dir):
    return topic_health.dedup_messages(messages(spark, data_dir))


def topic_partition_balance(spark, data_dir):
    return topic_health.partition_balance(messages(spark, data_dir))


def late_arrival_report(spark, data_dir):
    return time_series.late_arrivals(decoded(spark, data_dir))


# The six gold analyses, computed in one batch pass each ----------------------

def analysis(spark, data_dir, name: str) -> DataFrame:
    return analyses.ANALYSES[name].aggregate(transactions(spark, data_dir))


def hourly_patterns_batch(spark, data_dir):
    return analysis(spark, data_dir, "hourly_patterns")


def city_performance_batch(spark, data_dir):
    return analysis(spark, data_dir, "city_performance")


def merchant_performance_batch(spark, data_dir):
    return analysis(spark, data_dir, "merchant_performance")


def fraud_patterns_batch(spark, data_dir):
    return analysis(spark, data_dir, "fraud_patterns")


def user_behavior_batch(spark, data_dir):
    return analysis(spark, data_dir, "user_behavior")


def weekend_analysis_batch(spark, data_dir):
    return analysis(spark, data_dir, "weekend_analysis")


# Summaries --------------------------------------------------------------------

def mcc_spend_summary(spark, data_dir):
    return summaries.mcc_spend(transactions(spark, data_dir))


def state_fraud_summary(spark, data_dir):
    return summaries.state_fraud(transactions(spark, data_dir))


def entry_method_summary(spark, data_dir):
    return summaries.entry_method(transactions(spark, data_dir))


def amount_band_summary(spark, data_dir):
    return summaries.amount_band(transactions(spark, data_dir))


def daily_volume(spark, data_dir):
    return summaries.daily_volume(transactions(spark, data_dir))


def error_type_breakdown(spark, data_dir):
    return summaries.error_types(transactions(spark, data_dir))


def hour_weekend_rollup(spark, data_dir):
    return summaries.hour_weekend_rollup(transactions(spark, data_dir))


def merchant_mcc_conflicts(spark, data_dir):
    return summaries.merchant_mcc_conflicts(transactions(spark, data_dir))


def merchant_name_variants(spark, data_dir):
    return summaries.merchant_name_variants(transactions(spark, data_dir))


def card_activity_summary(spark, data_dir):
    return summaries.card_activity(transactions(spark, data_dir))


# Distinct counts --------------------------------------------------------------

def hourly_unique_users(spark, data_dir):
    return distinct_counts.hourly_unique_users(transactions(spark, data_dir))


def city_unique_counts(spark, data_dir):
    return distinct_counts.city_unique_counts(transactions(spark, data_dir))


def merchant_unique_users(spark, data_dir):
    return distinct_counts.merchant_unique_users(transactions(spark, data_dir))


def fraud_unique_users(spark, data_dir):
    return distinct_counts.fraud_unique_users(transactions(spark, data_dir))


def user_reach(spark, data_dir):
    return distinct_counts.user_reach(transactions(spark, data_dir))


def weekend_unique_users(spark, data_dir):
    return distinct_counts.weekend_unique_users(transactions(spark, data_dir))


def approx_unique_users_by_city(spark, data_dir):
    return distinct_counts.approx_unique_users_by_city(transactions(spark, data_dir))


def approx_amount_quantiles_by_mcc(spark, data_dir):
    return distinct_counts.approx_amount_quantiles(transactions(spark, data_dir))


# Leaders ------------------------------------------------------------------------

def busiest_hour(spark, data_dir):
    return rankings.busiest_hour(transactions(spark, data_dir))


def top_cities_by_amount(spark, data_dir):
    return rankings.top_cities_by_amount(analysis(spark, data_dir, "city_performance"))


def top_merchants_by_amount(spark, data_dir):
    return rankings.top_merchants_by_amount(analysis(spark, data_dir, "merchant_performance"))


def top_merchants_by_count(spark, data_dir):
    return rankings.top_merchants_by_count(analysis(spark, data_dir, "merchant_performance"))


def state_top_spenders(spark, data_dir):
    return rankings.state_top_spenders(transactions(spark, data_dir))


def approx_heavy_merchants(spark, data_dir):
    return rankings.heavy_merchants(transactions(spark, data_dir))


# Event time ---------------------------------------------------------------------

def hourly_window_fraud_rate(spark, data_dir):
    return time_series.hourly_window_measures(transactions(spark, data_dir))


def daily_fraud_rate_trend(spark, data_dir):
    return time_series.daily_fraud_trend(transactions(spark, data_dir))


def user_first_last_seen(spark, data_dir):
    return time_series.user_first_last_seen(transactions(spark, data_dir))


def card_txn_gaps(spark, data_dir):
    return card_windows.card_txn_gaps(transactions(spark, data_dir))


def card_spend_sessions(spark, data_dir):
    return card_windows.card_spend_sessions(transactions(spark, data_dir))


def card_sliding_velocity(spark, data_dir):
    return card_windows.card_sliding_velocity(transactions(spark, data_dir))


def card_velocity_alerts(spark, data_dir):
    return card_windows.card_velocity_alerts(transactions(spark, data_dir))


# Learned views and linked users ----------------------------------------------

def fraud_scoring(spark, data_dir):
    """Train on rows dated before March 2024 and save the model; then score the topic
    stream's later rows with the reloaded model and return the scores table."""
    from cardstream.operators import models
    from cardstream.plans.streams import topic_stream
    from cardstream.session import new_run_dir
    run = new_run_dir(spark, "fraud_model")
    train, _ = models.split(transactions(spark, data_dir))
    models.train_fraud_model(train, f"{run}/model")
    scores = models.score_stream(f"{run}/model", topic.bronze_rows(topic_stream(spark, data_dir)))
    (scores.writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint")
     .trigger(availableNow=True).start(f"{run}/scores").awaitTermination())
    return spark.read.parquet(f"{run}/scores")


def user_spend_segments(spark, data_dir):
    from cardstream.operators import models
    return models.spend_segments(transactions(spark, data_dir))


def shared_card_user_groups(spark, data_dir):
    from cardstream.operators import graph
    return graph.shared_card_groups(decoded(spark, data_dir))


# Further reports ------------------------------------------------------------------

def merchant_refund_summary(spark, data_dir):
    return summaries.merchant_refunds(transactions(spark, data_dir))


def card_idle_reactivation(spark, data_dir):
    return card_windows.card_idle_reactivation(transactions(spark, data_dir))


def merchant_weekly_fraud_trend(spark, data_dir):
    return time_series.merchant_weekly_fraud_trend(transactions(spark, data_dir))


# Fraud review and audit --------------------------------------------------------

def fraud_amount_threshold_curve(spark, data_dir):
    """What an alert limit at each amount would catch and raise."""
    return fraud_review.amount_threshold_curve(transactions(spark, data_dir))


def user_city_spread_velocity(spark, data_dir):
    """Purchases of users who were far away less than an hour before."""
    return fraud_review.far_apart_purchases(decoded(spark, data_dir), read_table(spark, data_dir, CITIES))


def common_purchase_points(spark, data_dir):
    """Merchants where many cards were used before their first fraud."""
    return fraud_review.common_purchase_points(decoded(spark, data_dir))


def _delivered_once(spark, data_dir) -> DataFrame:
    """Decoded messages without repeated deliveries and retried sends."""
    return topic.decode(topic_health.first_deliveries(messages(spark, data_dir)))


def fraud_feature_history(spark, data_dir):
    """Training features: the history of card and merchant as known when each transaction arrived."""
    return history.fraud_features(_delivered_once(spark, data_dir))


def refunds_beyond_purchases(spark, data_dir):
    """Refunds that exceed what the card had spent at that merchant until then."""
    return history.excess_refunds(_delivered_once(spark, data_dir))


def gold_merchant_audit(spark, data_dir):
    """Keys of the merchant gold table that are duplicated, missing, unknown or stale."""
    return gold_audit.audit_gold(read_table(spark, data_dir, "gold_merchant_prior"),
                                 analysis(spark, data_dir, "merchant_performance"),
                                 analyses.MERCHANT_PERFORMANCE.keys)
