"""Tests for streaming jobs under batch boundary edge cases, crashes and external updates."""

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id
from footfall.sources.tables import SCHEMAS, Warehouse
from footfall.streaming.feeds import CleanFeedJob
from footfall.streaming.visits import SessionVisitsJob
from tests.comparison import assert_rows
from tests.shop_data import make_action, at, message


@pytest.fixture
def messages(frame):
    return lambda *rows: frame(list(rows), SCHEMAS["ad_click_log"])


@pytest.fixture
def actions(frame):
    return lambda *rows: frame(list(rows), SCHEMAS["user_visit_action"])


@pytest.fixture
def nothing(spark, empty_dir):
    return Warehouse(spark, empty_dir)


@pytest.fixture
def messy(spark, messy_dir):
    return Warehouse(spark, messy_dir)


def make_out_of_order_batches(df, num_batches: int = 3) -> list:
    """Split rows round-robin, ignoring event time and spreading duplicates across batches."""
    batched_df = df.withColumn("delivery", monotonically_increasing_id() % num_batches)
    return [
        batched_df.filter(col("delivery") == n).drop("delivery")
        for n in range(num_batches)
    ]


def test_each_batch_uses_current_blacklist(spark, frame, messages, out):
    blacklist = [(1,)]
    job = CleanFeedJob(spark, out, lambda: frame(blacklist, "user_id bigint"))
    job.process(messages(message(1, 0, user=1, ad=7), message(2, 0, user=2, ad=7)), 0)
    blacklist[:] = [(2,), (2,)]
    job.process(messages(message(3, 1, user=1, ad=7), message(4, 1, user=2, ad=7)), 1)
    assert_rows(job.result().select("message_id"), [(2,), (3,)])


def test_late_action_merges_two_visits_across_midnight(spark, actions, out):
    job = SessionVisitsJob(spark, out)
    midnight = 43200
    job.process(
        actions(make_action("a", midnight - 1800), make_action("a", midnight + 1800)), 0
    )
    assert job.result().count() == 2
    job.process(actions(make_action("a", midnight)), 1)
    assert_rows(
        job.result(), [("a", at(midnight - 1800), at(midnight + 1800), 3600, 3)]
    )
