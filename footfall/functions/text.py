"""Column expressions and SQL functions for id lists, labels and JSON fields."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    expr,
    lit,
    regexp_extract_all,
    sort_array,
    when,
)

_LIST_ITEM_PATTERN = r"(?:^|,) *([0-9]{1,18}) *(?=,|\z)"

# Helpers exposed to SQL are defined once, as templates shared by the SQL and DataFrame APIs.
_LABEL_SQL = "concat(CAST({id} AS STRING), {separator}, coalesce({name}, 'null'))"
_COMMA_LIST_SQL = "array_join(sort_array(array_distinct({items})), ',')"
_ORDERED_COMMA_LIST_SQL = "array_join(array_distinct(sort_array({entries}).label), ',')"

# Spark's parser stops after the first value and would accept `{} junk`, so parse the input in an
# array followed by a sentinel. The sentinel's key is the input's hash, which it cannot contain.
_JSON_ELEMENTS_SQL = (
    """from_json(concat('[', {json}, ',{{"', md5({text}), '":null}}]'), """
    "'array<map<string,{values}>>', "
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"
)
_JSON_OBJECT_SQL = (
    f"get(transform(array({_JSON_ELEMENTS_SQL}), parts -> if("
    "size(parts) = 2 AND map_contains_key(get(parts, 1), md5({text})), get(parts, 0), NULL)), 0)"
)

# The parser also normalizes numbers such as `-0`. Preserve them as strings tagged with that hash.
_NEXT_JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,\]}])"
)


def _json_field_sql(text: str, field: str) -> str:
    start_tag = f"concat('<', md5({text}))"
    end_tag = f"concat('>', md5({text}))"
    replacement = f"""concat('$1"', {start_tag}, '$2', {end_tag}, '"')"""
    tagged_json = (
        f"regexp_replace({text}, r'{_NEXT_JSON_NUMBER_PATTERN}', {replacement})"
    )
    fields = _JSON_OBJECT_SQL.format(json=tagged_json, text=text, values="string")
    value = f"try_element_at({fields}, {field})"
    for tag in (
        f"""concat('"', {start_tag})""",
        f"""concat({end_tag}, '"')""",
        start_tag,
        end_tag,
    ):
        value = f"replace({value}, {tag})"
    return value


def id_list(text: Column) -> Column:
    """Parse a comma-separated list of ids, preserving order and duplicates.

    A valid id is 1 to 18 digits with optional surrounding spaces. Invalid items are skipped.
    """
    return regexp_extract_all(text, lit(_LIST_ITEM_PATTERN), 1).cast("array<bigint>")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def comma_list(values: Column) -> Column:
    """Join an array's distinct values with commas, in ascending order."""
    return array_join(sort_array(array_distinct(values)).cast("array<string>"), ",")


def collect_id_name_labels(id_column: str, name_column: str) -> Column:
    """Aggregate distinct `id:name` labels into a comma-separated string, by ascending id."""
    label = _LABEL_SQL.format(id=id_column, name=name_column, separator="':'")
    entries = f"collect_set(named_struct('position', {id_column}, 'label', {label}))"
    return expr(_ORDERED_COMMA_LIST_SQL.format(entries=entries))


def parse_json_object(column: str, value_type: str = "string") -> Column:
    """Parse a JSON column into a map; null unless it is one object with `value_type` values."""
    return expr(_JSON_OBJECT_SQL.format(json=column, text=column, values=value_type))


def json_field(column: str, field: str) -> Column:
    """Extract a top-level JSON field, returning strings unquoted and other values as compact JSON.

    Numbers keep their original formatting.
    """
    return expr(_json_field_sql(column, f"decode(X'{field.encode().hex()}', 'UTF-8')"))


def register_sql_functions(spark: SparkSession) -> None:
    """Register the helpers as temporary SQL functions in this session. None shadows a built-in.

    - `concat_long_string(id, name, separator)`: concatenate an id and its name into a label.
    - `json_field(text, field)`: extract a top-level JSON field by its literal name.
    - `comma_list(collect_set(text))`: join distinct strings with commas, in ascending order.
    - `ordered_comma_list(collect_set(struct(position, text)))`: the same, ordered by `position`.
    """
    definitions = {
        "concat_long_string(id BIGINT, name STRING, separator STRING)": _LABEL_SQL.format(
            id="id", name="name", separator="separator"
        ),
        "json_field(text STRING, field STRING)": _json_field_sql("text", "field"),
        "comma_list(items ARRAY<STRING>)": _COMMA_LIST_SQL.format(items="items"),
        "ordered_comma_list(entries ARRAY<STRUCT<position: BIGINT, label: STRING>>)": (
            _ORDERED_COMMA_LIST_SQL.format(entries="entries")
        ),
    }
    for signature, body in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {body}"
        )
