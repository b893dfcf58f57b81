"""Page reports computed from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.pages import conversion, funnels, navigation, sequences, worth
from footfall.pages.steps import filter_page_views
from footfall.sources.tables import Source, Warehouse
from footfall.sources.tasks import get_valid_tasks


def _read_page_views(spark: SparkSession, data_dir: Source) -> DataFrame:
    return filter_page_views(Warehouse(spark, data_dir).actions)


def page_convert_rates(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the count and conversion rate of each flow step for every page task."""
    warehouse = Warehouse(spark, data_dir)
    return conversion.compute_conversion_rates(
        warehouse.actions, get_valid_tasks(warehouse.tasks, "page")
    )


def page_strict_funnel(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the funnel for every page task, requiring steps to be consecutive page views."""
    warehouse = Warehouse(spark, data_dir)
    return funnels.compute_strict_funnel(
        warehouse.actions, get_valid_tasks(warehouse.tasks, "page")
    )


def page_timed_funnel(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the funnel for every page task, using a 30-minute conversion window."""
    warehouse = Warehouse(spark, data_dir)
    return funnels.compute_timed_funnel(
        warehouse.actions, get_valid_tasks(warehouse.tasks, "page")
    )


def page_slice_counts(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each direct page transition and its share of the transitions from its source page."""
    return navigation.count_page_transitions(_read_page_views(spark, data_dir))


def page_entry_exit_dwell(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return each page's views, entries, exits, bounces and mean dwell time."""
    return navigation.compute_page_traffic(_read_page_views(spark, data_dir))


def top_page_paths(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the 100 most frequent four-page paths, as candidates for flows to monitor."""
    return navigation.get_top_paths(_read_page_views(spark, data_dir))


def frequent_page_sequences(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the sequences of up to four pages that occur in at least 10% of sessions."""
    return sequences.mine_frequent_flows(_read_page_views(spark, data_dir))


def page_pay_probability(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return, for each page, the probability that a visitor on it eventually pays."""
    return worth.compute_payment_probabilities(_read_page_views(spark, data_dir))
