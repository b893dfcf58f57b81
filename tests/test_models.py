"""Tests for model quality on held-out data and for data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, sort_array

from footfall.catalog import with_shared_ctes
from footfall.models import reports
from footfall.models.abuse import compute_abuse_scores
from footfall.models.forecast import forecast_hourly_clicks
from footfall.models.payment import extract_early_session_features
from footfall.models.recommendations import Recommender, get_user_product_clicks
from footfall.models.robots import exclude_robot_sessions
from footfall.models.segments import FEATURE_COLUMNS
from footfall.sessions.summary import session_actions
from footfall.sources.ad_log import parse_clicks
from footfall.sources.tables import Warehouse
from tests.comparison import assert_rows, to_normalized_rows, run_sql
from tests.shop_data import make_action


def read_metrics(spark, output_dir: str) -> dict[str, float]:
    return dict(
        to_normalized_rows(
            spark.read.parquet(f"{output_dir}/metrics").select("metric", "value")
        )
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_payment_model_auc_on_later_sessions(spark, sample_dir, out):
    scored = reports.session_pay_model(spark, sample_dir("sf0.1"), out).toPandas()
    auc = area_under_roc(scored.has_paid, scored.pay_score)
    assert scored.session_id.is_unique and scored.pay_score.between(0, 1).all()
    assert auc >= 0.7
    assert read_metrics(spark, out)["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_early_session_features_exclude_later_actions_orders_and_payments(shop):
    actions = [
        *[make_action(session, 0, page_id=1) for session in ("browser", "buyer")],
        make_action("browser", 30, page_id=2),
        make_action("buyer", 30, page_id=2, order_product_ids="1", pay_product_ids="1"),
        make_action("buyer", 31, page_id=5, user_id=1, search_keyword="tea"),
    ]
    tables = shop(user_visit_action=actions, user_info=[{"user_id": 1, "sex": "male"}])
    features_df = extract_early_session_features(
        session_actions(tables.actions), tables.users
    )
    features = dict(
        to_normalized_rows(features_df.select("has_paid", sort_array("traits")))
    )
    assert features[True] == features[False] and "saw=2" in features[True]


def test_abuse_model_auc_on_held_out_users(spark, sample_dir, out):
    scored = reports.ad_abuse_model(spark, sample_dir("sf0.1"), out).toPandas()
    auc = area_under_roc(scored.is_listed, scored.abuse_score)
    assert scored.user_id.is_unique and scored.abuse_score.between(0, 1).all()
    assert auc >= 0.8
    assert read_metrics(spark, out)["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_abuse_score_is_independent_of_own_label(spark, frame, messy_dir):
    clicks = parse_clicks(Warehouse(spark, messy_dir).ad_messages)

    def score_users(blacklist: range) -> dict[int, float]:
        scored = compute_abuse_scores(
            clicks, frame([(user,) for user in blacklist], "user_id bigint")
        )
        return dict(to_normalized_rows(scored.select("user_id", "abuse_score")))

    assert score_users(range(10))[9] == pytest.approx(score_users(range(9))[9])
    assert len(set(score_users(range(0)).values())) == 1


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    spark, sample_dir, out
):
    query = """SELECT DISTINCT user_id, click_product_id, ts < '2024-03-08' FROM actions
        WHERE user_id IS NOT NULL AND click_product_id IS NOT NULL AND ts IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, product, is_train in to_normalized_rows(
        run_sql(with_shared_ctes(query), sample_dir("sf0.1"))
    ):
        (train if is_train else holdout)[user].add(product)
    popularity = Counter(product for products in train.values() for product in products)
    by_popularity = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    recs_by_user = defaultdict(list)
    recommended = reports.product_recommendations(spark, sample_dir("sf0.1"), out)
    for user, *row in sorted(to_normalized_rows(recommended)):
        recs_by_user[user].append(row)
    assert set(recs_by_user) == set(train)
    for user, rows in recs_by_user.items():
        ranks, products, scores = map(list, zip(*rows))
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len({p for p in products if p in popularity} - train[user]) == 10

    def compute_hit_rate(recommend) -> float:
        eval_users = [user for user in train if holdout[user] - train[user]]
        return np.mean(
            [bool(holdout[user] & set(recommend(user))) for user in eval_users]
        )

    hit_rate = compute_hit_rate(
        lambda user: [product for _, product, _ in recs_by_user[user]]
    )
    baseline = compute_hit_rate(
        lambda user: islice((p for p in by_popularity if p not in train[user]), 10)
    )
    assert hit_rate > baseline
    assert read_metrics(spark, out) == pytest.approx(
        {"hit_rate": hit_rate, "popular_hit_rate": baseline}
    )


def test_recommender_returns_fewer_products_only_when_candidates_are_exhausted(shop):
    clicked = {1: range(12), 2: range(9), 3: [0]}
    actions = [
        make_action("a", 0, user_id=u, click_product_id=p)
        for u in clicked
        for p in clicked[u]
    ]
    recommended = Recommender(
        get_user_product_clicks(shop(user_visit_action=actions).actions)
    ).recommend()
    assert_rows(recommended.groupBy("user_id").count(), [(2, 3), (3, 10)])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_non_empty(spark, sample_dir, out, scale):
    sessions = reports.session_segments(spark, sample_dir(scale), out).toPandas()
    points = np.log1p(sessions[list(FEATURE_COLUMNS)].to_numpy())
    labels = sessions.segment_id.to_numpy()
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(6)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    inertia = squared_distances[np.arange(len(points)), labels].sum()
    assert inertia <= 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    profiles = np.array(
        sorted(to_normalized_rows(spark.read.parquet(f"{out}/segment_profiles")))
    )
    np.testing.assert_allclose(
        profiles[:, 1:], np.c_[np.bincount(labels), centroids], atol=1e-6
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, shop, out, kinds):
    actions = [
        make_action(f"s{n}", second)
        for n in range(8)
        for second in (0, 60 * (n % kinds))
    ]
    segmented = reports.session_segments(
        spark, shop(user_visit_action=actions).folder, out
    )
    assert_rows(
        segmented.groupBy("segment_id").count(), [(n, 8 // kinds) for n in range(kinds)]
    )


def test_forecast_beats_previous_day_baseline(spark, sample_dir, out):
    hourly = reports.ad_click_forecast(spark, sample_dir("sf0.1"), out).toPandas()
    assert (hourly.groupby("ad_id").click_hour.nunique() == 24).all()
    assert (
        np.isfinite(hourly.forecast_clicks).all()
        and (hourly.forecast_clicks >= 0).all()
    )
    errors = {
        f"{method}_error": (hourly[f"{method}_clicks"] - hourly.actual_clicks)
        .abs()
        .sum()
        for method in ("forecast", "naive")
    }
    assert errors["forecast_error"] < 0.9 * errors["naive_error"]
    assert read_metrics(spark, out) == errors


def test_forecast_does_not_leak_target_day_clicks(spark, messy_dir):
    clicks = parse_clicks(Warehouse(spark, messy_dir).ad_messages)
    day = date(2024, 3, 10)
    expected = forecast_hourly_clicks(clicks.where(col("click_day") < day), day).drop(
        "actual_clicks"
    )
    assert_rows(
        forecast_hourly_clicks(clicks, day).drop("actual_clicks"),
        to_normalized_rows(expected),
    )


def test_crawler_session_is_flagged_and_excluded(spark, sample_dir):
    scores = reports.robot_session_scores(spark, sample_dir("sf0.01"))
    sessions = scores.toPandas()
    assert sessions.robot_score.between(0, 1).all() and sessions.is_robot.mean() < 0.005
    crawler = sessions.loc[sessions.step_length.idxmax()]
    assert crawler.is_robot and crawler.robot_score == sessions.robot_score.max()
    cleaned = exclude_robot_sessions(
        Warehouse(spark, sample_dir("sf0.01")).actions, scores
    )
    assert (
        session_actions(cleaned).count()
        == sessions.step_length[~sessions.is_robot].sum()
    )


def test_crawler_inflated_category_ranks_lower_without_robots(spark, shop):
    human_actions = [
        make_action(f"s{n}", n, click_category_id=1 + (n == 0)) for n in range(30)
    ]
    robot_actions = [
        make_action("crawler", 5 * n, click_category_id=2) for n in range(500)
    ]
    assert_rows(
        reports.robot_category_distortion(
            spark, shop(user_visit_action=human_actions + robot_actions).folder
        ),
        [(1, 29, 0, 2, 1), (2, 501, 500, 1, 2)],
    )


def test_distortion_ranks_use_top10_tiebreakers_and_require_human_activity(spark, shop):
    human_actions = [
        make_action(f"s{n}", n, click_category_id=1 + n % 2) for n in range(30)
    ]
    human_actions.append(make_action("s0", 40, order_category_ids="2"))
    robot_actions = [
        make_action("crawler", 5 * n, click_category_id=3) for n in range(500)
    ]
    assert_rows(
        reports.robot_category_distortion(
            spark, shop(user_visit_action=human_actions + robot_actions)
        ),
        [(1, 15, 0, 3, 2), (2, 15, 0, 2, 1), (3, 500, 500, 1, None)],
    )
