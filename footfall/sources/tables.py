"""The shop's input tables and their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "user_visit_action": (
        "action_date string, user_id bigint, session_id string, page_id bigint, "
        "action_time string, search_keyword string, click_category_id bigint, "
        "click_product_id bigint, order_category_ids string, order_product_ids string, "
        "pay_category_ids string, pay_product_ids string, city_id bigint"
    ),
    "user_info": (
        "user_id bigint, username string, full_name string, age int, professional string, "
        "city string, sex string"
    ),
    "product_info": "product_id bigint, product_name string, extend_info string",
    "city_info": "city_id bigint, city_name string, area string",
    "analysis_task": (
        "task_id bigint, task_name string, create_time string, start_time string, "
        "finish_time string, task_type string, task_status string, task_param string"
    ),
    "ad_click_log": "message_id bigint, arrival_time timestamp, log_line string",
    "ad_blacklist": "user_id bigint",
    "ad_blacklist_edit": "edit_id bigint, edited_at timestamp, user_id bigint, edit_kind string",
    "ad_click_carryover": "click_date string, user_id bigint, ad_id bigint, click_count bigint",
}


class SchemaMismatch(ValueError):
    """An input table is missing, or a declared column is missing or has the wrong type."""


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `table` from `df`; raise if any is missing or mistyped."""
    actual_types = dict(df.dtypes)
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[table])
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
    return df.select(*expected_types)


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a DataFrame from an external source to the declared schema of `table`."""
    schema = StructType.fromDDL(SCHEMAS[table])
    columns = {name.lower() for name in df.columns}
    if missing := [name for name in schema.names if name not in columns]:
        raise SchemaMismatch(f"{table} lacks the columns {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema])


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view from the session catalog."""
    if not spark.catalog.tableExists(name):
        raise SchemaMismatch(f"the catalog has no table or view {name}")
    return spark.table(name)


# A report's input source: a folder of Parquet tables or a preconfigured Warehouse.
type Source = str | Warehouse


class Warehouse:
    """Reader for the input tables, stored by default as Parquet at `<folder>/<table>.parquet`.

    Any table can be overridden with a keyword argument, for example
    `Warehouse(spark, folder, city_info=database.read("city_info"))` or
    `user_visit_action=read_catalog_table(spark, "shop.actions")`. Every report accepts a
    `Warehouse` in place of its input folder.
    """

    def __init__(self, spark: SparkSession, folder: Source, **overrides: DataFrame):
        unknown = sorted(set(overrides) - set(SCHEMAS))
        if unknown:
            raise ValueError(f"unknown tables: {', '.join(unknown)}")
        if isinstance(folder, Warehouse):
            folder, overrides = folder.folder, folder._given | overrides
        self.spark = spark
        self.folder = folder
        self._given = overrides

    def read(self, table: str) -> DataFrame:
        """Read the current contents of `table` with its declared schema."""
        if table in self._given:
            return cast_to_schema(self._given[table], table)
        df = self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))
        return df.select(*StructType.fromDDL(SCHEMAS[table]).names)

    def read_checked(self, table: str) -> DataFrame:
        """Read `table` after validating the source schema against the declared one.

        Partition columns exist only as directory names, so they have no stored type to validate.
        """
        if table in self._given:
            return check_schema(self._given[table], table)
        raw_df = self.spark.read.parquet(self._path(table))
        file_columns = self.spark.read.parquet(
            self._path(table), recursiveFileLookup=True
        ).columns
        df = self.read(table)
        partition_fields = [
            f for f in df.schema if f.name in set(raw_df.columns) - set(file_columns)
        ]
        typed_df = raw_df.withColumns(
            {f.name: raw_df[f.name].cast(f.dataType) for f in partition_fields}
        )
        check_schema(typed_df, table)
        return df

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def actions(self) -> DataFrame:
        """One row per page action. All columns are nullable, and rows may be duplicated."""
        return self.read("user_visit_action")

    @cached_property
    def users(self) -> DataFrame:
        """Deduplicated profiles of registered users."""
        profiles = self.read("user_info").select(
            "user_id", "age", "professional", "city", "sex"
        )
        return profiles.distinct()

    @cached_property
    def products(self) -> DataFrame:
        """The raw product catalog export; may contain duplicate rows."""
        return self.read("product_info")

    @cached_property
    def cities(self) -> DataFrame:
        """One row per city, with its sales area."""
        return self.read("city_info")

    @cached_property
    def tasks(self) -> DataFrame:
        """One row per report requested by an analyst."""
        return self.read("analysis_task")

    @cached_property
    def ad_messages(self) -> DataFrame:
        """Raw messages from the ad-click topic."""
        return self.read("ad_click_log")

    @cached_property
    def blacklist(self) -> DataFrame:
        """Users excluded from ad statistics; may contain duplicate IDs."""
        return self.read("ad_blacklist")

    @cached_property
    def blacklist_edits(self) -> DataFrame:
        """Manual and automated additions and removals since the `blacklist` snapshot."""
        return self.read("ad_blacklist_edit")

    @cached_property
    def carryover(self) -> DataFrame:
        """Initial click counts per day, user and ad; may contain duplicate keys."""
        return self.read("ad_click_carryover")
