"""Tests for reports that read their input tables from the catalog."""

import pytest

from footfall.catalog import get_reference_sql
from footfall.categories.reports import category_counts
from footfall.cli import main
from footfall.plans.overview import publish_overview
from footfall.sources.actions import DateRange
from footfall.sources.tables import SchemaMismatch, Warehouse
from tests.comparison import assert_matches_sql, assert_rows
from tests.shop_data import make_action


def test_report_reads_catalog_view_instead_of_data_dir(
    spark, messy_dir, empty_dir, out
):
    Warehouse(spark, messy_dir).actions.createOrReplaceTempView("logged")
    source_args = ["--data", empty_dir, "--from-catalog", "user_visit_action=logged"]
    assert main(["report", "category_counts", *source_args, "--save-as", out]) == 0
    assert_matches_sql(
        spark.read.parquet(out), get_reference_sql(category_counts), messy_dir
    )


def test_overview_overwrites_only_dates_in_range(spark, shop):
    def publish(action_dates: list[str | None], date_range: DateRange):
        warehouse = shop(
            user_visit_action=[
                make_action("s", 0, action_date=day) for day in action_dates
            ]
        )
        for table_name in ("user_visit_action", "user_info", "product_info"):
            warehouse.read(table_name).createOrReplaceTempView(table_name)
        publish_overview(spark, "traffic", dates=date_range)

    publish(["2024-03-01", "2024-03-02", "2024-03-03", "", None], DateRange())
    publish(["2024-03-01", "2024-03-02"] * 2, DateRange("2024-03-02"))
    assert_rows(
        spark.sql("SELECT action_date, action_count FROM traffic"),
        [("2024-03-01", 1), ("2024-03-02", 2), ("", 1), (None, 1)],
    )


def test_schema_error_identifies_missing_table_or_columns(spark):
    with pytest.raises(SchemaMismatch, match="no table or view nowhere"):
        publish_overview(spark, "unused", actions="nowhere")
    spark.range(1).createOrReplaceTempView("numbers")
    with pytest.raises(SchemaMismatch, match="lacks the columns action_date, user_id"):
        publish_overview(spark, "unused", actions="numbers")
