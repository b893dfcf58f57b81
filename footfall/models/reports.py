"""Reports that train and apply the models on a folder of input tables.

Evaluation metrics are logged and written to the `metrics` table in the output folder.
"""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.ads.counts import allowed_clicks
from footfall.functions.times import iso_to_epoch_seconds
from footfall.models import abuse, forecast, next_page, payment, robots, segments
from footfall.models.classifier import area_under_roc, with_score
from footfall.models.recommendations import Recommender, get_user_product_clicks
from footfall.pages.steps import filter_page_views
from footfall.runtime import (
    create_literal_table,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from footfall.sessions.summary import session_actions
from footfall.sinks.partitions import publish_table, replace_with_backup
from footfall.sources.ad_log import parse_clicks
from footfall.sources.tables import Source, Warehouse

TRAINING_CUTOFF = "2024-03-08"
FORECAST_DAY = "2024-03-10"

_log = logging.getLogger(__name__)


def _publish_model_metrics(
    spark: SparkSession, folder: str, model_name: str, **metrics: float | None
) -> None:
    _log.info("%s: %s", model_name, metrics)
    rows = [{"metric": name, "value": value} for name, value in metrics.items()]
    metrics_df = create_literal_table(spark, rows, "metric string, value double")
    publish_table(metrics_df, f"{folder}/metrics/model={model_name}")


def session_pay_model(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a payment classifier on sessions before `cutoff` and score the remaining sessions."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "models")
    features = materialize(
        payment.extract_early_session_features(
            session_actions(warehouse.actions), warehouse.users
        )
    )
    is_training = col("start_second") < iso_to_epoch_seconds(cutoff)
    model_path = f"{folder}/session_pay_model"
    replace_with_backup(
        spark, model_path, payment.fit_payment_model(features.filter(is_training)).save
    )

    scored = with_score(
        PipelineModel.load(model_path), features.filter(~is_training), "pay_score"
    )
    auc = area_under_roc(scored, "has_paid", "pay_score")
    _publish_model_metrics(spark, folder, "session_pay_model", area_under_roc=auc)
    return scored.select("session_id", "has_paid", "pay_score")


def ad_abuse_model(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Score all ad clickers, even those under the daily limit, by similarity to blacklisted users."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "models")
    scored = abuse.compute_abuse_scores(
        parse_clicks(warehouse.ad_messages), warehouse.blacklist
    )
    auc = area_under_roc(scored, "is_listed", "abuse_score")
    _publish_model_metrics(spark, folder, "ad_abuse_model", area_under_roc=auc)
    return scored


def product_recommendations(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Recommend ten unclicked products per user, training on the clicks before `cutoff`."""
    folder = resolve_output_folder(spark, output_dir, "models")
    clicks = get_user_product_clicks(Warehouse(spark, data_dir).actions)
    is_training = col("action_second") < iso_to_epoch_seconds(cutoff)
    model = Recommender(clicks.filter(is_training))
    test_clicks = clicks.filter(~is_training)
    recommendations = publish_table(
        model.recommend(), f"{folder}/product_recommendations"
    )
    model_hit_rate, baseline_hit_rate = run_concurrently(
        spark,
        lambda: model.hit_rate(recommendations, test_clicks),
        lambda: model.hit_rate(model.recommend_popular(), test_clicks),
    )
    metrics = {"hit_rate": model_hit_rate, "popular_hit_rate": baseline_hit_rate}
    _publish_model_metrics(spark, folder, "product_recommendations", **metrics)
    return recommendations


def session_segments(
    spark: SparkSession, data_dir: Source, output_dir: str | None = None
) -> DataFrame:
    """Cluster sessions into six behaviour segments, as an alternative to fixed length buckets."""
    segmented = segments.segment_sessions(
        session_actions(Warehouse(spark, data_dir).actions)
    )
    path = f"{resolve_output_folder(spark, output_dir, 'models')}/segment_profiles"
    publish_table(segments.segment_profiles(segmented), path)
    return segmented


def next_page_model(
    spark: SparkSession, data_dir: Source, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the next page from the previous two, evaluating on sessions from `cutoff` onwards."""
    page_views = filter_page_views(Warehouse(spark, data_dir).actions)
    return next_page.predict_next_pages(page_views, iso_to_epoch_seconds(cutoff))


def ad_click_forecast(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    day: str = FORECAST_DAY,
) -> DataFrame:
    """Forecast each ad's hourly clicks on `day` from the preceding days."""
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "models")
    clicks = allowed_clicks(warehouse.ad_messages, warehouse.blacklist)
    hourly_forecast = materialize(
        forecast.forecast_hourly_clicks(clicks, date.fromisoformat(day))
    )
    errors = [
        F.sum(F.abs(col(f"{method}_clicks") - col("actual_clicks"))).alias(
            f"{method}_error"
        )
        for method in ("forecast", "naive")
    ]
    _publish_model_metrics(
        spark,
        folder,
        "ad_click_forecast",
        **hourly_forecast.agg(*errors).first().asDict(),
    )
    return hourly_forecast


def robot_session_scores(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each session's robot score, so that crawlers can be excluded from other reports."""
    return robots.compute_robot_scores(
        session_actions(Warehouse(spark, data_dir).actions)
    )


def robot_category_distortion(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Report robot clicks per category and their effect on the top-ten ranking."""
    timed_actions = session_actions(Warehouse(spark, data_dir).actions)
    return robots.compute_robot_impact_by_category(
        timed_actions, robots.compute_robot_scores(timed_actions)
    )
