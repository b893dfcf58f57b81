"""Tests for rerunning jobs into the same output folder: restarts, new loads and appended logs."""

import pytest
from pyspark.sql.functions import xxhash64

from footfall.ads.reports import ad_stat_upsert
from footfall.catalog import reports
from footfall.categories.reports import approx_rolling_active_users
from footfall.quality.reports import ad_log_parse
from footfall.sessions.reports import session_incremental_merge
from footfall.sources.loads import LoadChanged
from footfall.sources.tables import Warehouse
from footfall.streaming.reports import stream_blacklist_filter, stream_session_visits
from tests.comparison import assert_rows, to_normalized_rows
from tests.shop_data import make_action, at, message

DAY = 86400


def test_backfill_of_rewritten_log_adds_only_new_rows(spark, shop, out):
    initial_log = [
        make_action("a", 0),
        make_action("b", DAY),
        make_action("c", 5, action_date=None),
    ]
    extended_log = [
        *initial_log,
        make_action("a", 0),
        make_action("a", 60),
        make_action("d", 3 * DAY),
    ]
    for log in (initial_log, extended_log, extended_log):
        visits = stream_session_visits(spark, shop(user_visit_action=log), out)
    assert_rows(
        visits.select("session_id", "step_length"),
        [("a", 3), ("b", 1), ("c", 1), ("d", 1)],
    )


def test_loading_late_clicks_preserves_existing_rows(spark, shop, out):
    first_load = [message(1, 0, 1, 7), (2, at(1), "junk")]
    second_load = [
        message(3, DAY, 1, 7, delay=DAY),
        (4, at(2), None),
        message(5, DAY, 1, 7),
    ]
    for load in (first_load, second_load, first_load + second_load):
        stored = ad_log_parse(spark, shop(ad_click_log=load), out)
    assert_rows(
        stored,
        to_normalized_rows(
            ad_log_parse(spark, shop(ad_click_log=first_load + second_load))
        ),
    )


def test_incremental_sketches_match_full_load(spark, shop, out):
    def make_click(seconds: int, user_id: int, **columns: str) -> dict:
        return make_action(
            "s", seconds, user_id=user_id, click_category_id=7, **columns
        )

    first_load = [make_click(0, 1), make_click(1, 2)]
    second_load = [make_click(2, 3, action_date="2024-03-02"), make_click(DAY, 1)]
    for load in (first_load, second_load, second_load):
        users = approx_rolling_active_users(spark, shop(user_visit_action=load), out)
    assert_rows(users, [(7, at(0).date(), 3, 3, 3), (7, at(DAY).date(), 1, 1, 3)])


@pytest.mark.parametrize(
    "name", ["top_category_sessions", "session_random_extract", "closed_account_purge"]
)
def test_export_is_idempotent(spark, messy_dir, out, name):
    first_result = to_normalized_rows(reports()[name](spark, messy_dir, out))
    assert_rows(reports()[name](spark, messy_dir, out), first_result)


@pytest.mark.parametrize(
    ("report", "table"),
    [
        (ad_stat_upsert, "ad_click_log"),
        (session_incremental_merge, "user_visit_action"),
    ],
)
def test_adding_rows_to_completed_load_raises(spark, messy_dir, out, report, table):
    subset = Warehouse(spark, messy_dir).read(table).filter(xxhash64("*") > 0)
    report(spark, Warehouse(spark, messy_dir, **{table: subset}), out, boundaries=())
    with pytest.raises(LoadChanged, match="load 1 of"):
        report(spark, messy_dir, out, boundaries=())
