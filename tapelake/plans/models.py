"""Train models, save them to the shared folder, and score data with the saved models."""

from pyspark.sql import DataFrame, SparkSession

from tapelake.folders import scratch_folder, stage
from tapelake.functions.time import TimestampLike, in_range
from tapelake.models import activity, anomalies, impact, mid_move, regimes
from tapelake.sources.dataset import Dataset

SCORED_FROM = "2025-02-20"


def mid_move_classifier(
    spark: SparkSession, data_dir: str, scored_from: TimestampLike = SCORED_FROM
) -> DataFrame:
    """Train a classifier for the next mid-price direction on order books before ``scored_from`` and score the rest."""
    examples_df = stage(mid_move.build_move_examples(Dataset(spark, data_dir).quotes()))
    model_dir = scratch_folder(spark, "model")
    mid_move.train_move_model(examples_df, scored_from, model_dir)
    return mid_move.score_moves(
        examples_df.filter(in_range("ts", scored_from, None)), model_dir
    )


def activity_forecast(
    spark: SparkSession, data_dir: str, scored_from: TimestampLike = SCORED_FROM
) -> DataFrame:
    """Train on activity before ``scored_from`` and forecast each symbol's hourly trade count from then on."""
    hourly_df = stage(activity.hourly_activity(Dataset(spark, data_dir).clean_trades()))
    model_dir = scratch_folder(spark, "model")
    activity.train_activity_model(hourly_df, scored_from, model_dir)
    return activity.forecast_activity(
        hourly_df.filter(in_range("hour_start", scored_from, None)), model_dir
    )


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress hourly returns on net taker buying for each symbol."""
    return impact.fit_price_impact(Dataset(spark, data_dir).clean_trades())


def liquidity_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all snapshots into three liquidity regimes, ordered from tightest to widest spread."""
    features_df = stage(regimes.liquidity_features(Dataset(spark, data_dir).quotes()))
    model_dir = scratch_folder(spark, "model")
    regimes.learn_regimes(features_df, model_dir)
    return regimes.assign_regimes(features_df, model_dir)


def market_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the minutes whose volume, return, spread or depth deviates strongly from the symbol's baseline."""
    dataset = Dataset(spark, data_dir)
    metrics_df = stage(
        anomalies.minute_measures(dataset.clean_trades(), dataset.quotes())
    )
    model_dir = scratch_folder(spark, "model")
    anomalies.learn_baselines(metrics_df, model_dir)
    return anomalies.rank_anomalies(metrics_df, model_dir)
