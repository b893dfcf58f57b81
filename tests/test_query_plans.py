"""Tests for physical plan properties that determine report scalability."""

import re

import pytest

from footfall.catalog import get_reference_sql, reports
from footfall.categories.ranking import count_category_actions_per_task
from footfall.products.areas import get_top_products_per_area
from footfall.sources.actions import DateRange
from footfall.sources.tables import Warehouse
from footfall.sources.tasks import Task
from tests.comparison import assert_matches_sql

REPORTS = reports()


@pytest.fixture
def final_plan(capsys, setting):
    """Provide a function that executes a DataFrame and returns its final physical plan."""
    setting("spark.sql.maxMetadataStringLength", "1000")

    def execute_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def test_date_range_scan_prunes_partitions_and_columns(
    spark, sample_dir, out, final_plan
):
    tables = Warehouse(spark, sample_dir("sf0.001"))
    tables.actions.write.partitionBy("action_date").parquet(
        f"{out}/user_visit_action.parquet"
    )
    task = Task(1, "product", dates=DateRange("2024-03-02", "2024-03-03"))
    actions = Warehouse(spark, out).actions
    plan = final_plan(
        get_top_products_per_area(actions, tables.cities, tables.products, [task])
    )
    (scan,) = [line for line in plan.splitlines() if "user_visit_action" in line]
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-03-02[^]]*<= 2024-03-03", scan)
    assert "ReadSchema: struct<click_product_id:bigint,city_id:bigint>" in scan


@pytest.mark.parametrize(
    "name",
    [
        "session_filter",
        "category_counts",
        "page_convert_rates",
        "page_slice_counts",
        "top_page_paths",
    ],
)
def test_actions_are_scanned_once_without_python_udfs_or_cross_joins(
    spark, messy_dir, final_plan, name
):
    plan = final_plan(REPORTS[name](spark, messy_dir))
    assert plan.count("user_visit_action") == 1
    assert not re.search("Python|CartesianProduct|BroadcastNestedLoopJoin", plan)


@pytest.mark.parametrize(
    "name", ["page_convert_rates", "page_slice_counts", "page_strict_funnel"]
)
def test_page_views_are_sorted_once(spark, messy_dir, final_plan, name):
    assert (
        len(re.findall(r"Sort \[_hash", final_plan(REPORTS[name](spark, messy_dir))))
        == 1
    )


def test_category_filter_runs_before_timestamp_validation(spark, messy_dir, frame):
    actions = Warehouse(spark, messy_dir).actions
    selected_sessions = frame([(1, "a")], "task_id bigint, session_id string")
    counts = count_category_actions_per_task(
        actions, selected_sessions, [Task(1, "session")]
    )
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"Filter .*isnotnull\(pay_category_ids.*RLIKE\(action_time", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, messy_dir, final_plan):
    plan = final_plan(REPORTS["ad_province_top3"](spark, messy_dir))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "session_filter",
        "session_stratified_sample",
        "daily_purchase_funnel",
        "area_top3_product",
        "user_visit_split",
        "ad_count_lookup",
        "stream_blacklist_filter",
    ],
)
def test_results_match_reference_sql_without_broadcast_lookups(spark, messy_dir, name):
    assert_matches_sql(
        REPORTS[name](spark, messy_dir), get_reference_sql(REPORTS[name]), messy_dir
    )
