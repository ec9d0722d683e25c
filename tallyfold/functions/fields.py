"""Names, types and roll-up roles of flattened event fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PROJECT_FIELD = "ProjectId"
TIME_FIELD = "EventDate"
USER_FIELD = "Identity_UserId"
TARGET_FIELD = "TargetId"
DISTINCT_FIELDS = (USER_FIELD, TARGET_FIELD)
GEOHASH_FIELD = "Geohash"
METADATA_KEY = "Metadata"
METADATA_PREFIX = f"{METADATA_KEY}_"

# High-cardinality or PII fields that are excluded from grouping. Patterns match case-insensitively (ASCII only).
IGNORED_FIELD_PATTERNS = (
    "Geolocation",
    "Geolocation_.*",
    "IPAddress",
    "ProcessorDate",
    "ProcessorLatency",
    "Identity_InstallationId",
    "Identity_ApplicationId",
    "Timestamp",
)

INTEGER_TYPES = ("bigint", "decimal")
NUMBER_TYPES = (*INTEGER_TYPES, "double")
METRIC_TYPES = ("bigint", "double")
VALUELESS_TYPES = ("null", "object")


def is_ignored_field(name: Column) -> Column:
    return name.rlike(rf"(?is)^(?:{'|'.join(IGNORED_FIELD_PATTERNS)})\z")


def is_custom_field(name: Column) -> Column:
    """Check whether a field is project-defined, i.e. neither ignored nor reserved."""
    return ~(
        is_ignored_field(name)
        | name.isin(PROJECT_FIELD, TIME_FIELD, *DISTINCT_FIELDS, GEOHASH_FIELD)
    )


def has_value(value_type: Column) -> Column:
    return ~value_type.isin(*VALUELESS_TYPES)


def metadata_field(key: Column) -> Column:
    return F.concat(F.lit(METADATA_PREFIX), key)


def split_on_dots(joined: Column | str) -> Column:
    """Split a dot-delimited string of flattened names or types into an array."""
    return F.split(joined, r"\.")


def to_field_entries(struct_col: str) -> Column:
    """Zip a struct of ``names``, ``types`` and ``texts`` into an array of (``name``, ``type``, ``text``) structs."""
    texts = F.col(f"{struct_col}.texts")
    names = split_on_dots(f"{struct_col}.names")
    types = split_on_dots(f"{struct_col}.types")
    return F.slice(
        F.arrays_zip(names.alias("name"), types.alias("type"), texts.alias("text")),
        1,
        F.size(texts),
    )


def filter_entries_with_values(fields: Column) -> Column:
    """Keep the entries of a field array that are neither null nor an object."""
    return F.filter(fields, lambda field: field["text"].isNotNull())


def narrowest_common_type(type_col: str) -> Column:
    """Aggregate a column of types into the narrowest type that fits all of a field's values.

    A field with only nulls is inferred as a string. One with only objects, or objects and nulls, is not a leaf
    field, so the result is null.
    """

    def all_types_in(*types: str) -> str:
        return f"every({type_col} IN {(*VALUELESS_TYPES, *types)})"

    return F.expr(f"""CASE
            WHEN every({type_col} = 'null') THEN 'string'
            WHEN {all_types_in()} THEN NULL
            WHEN {all_types_in("bigint")} THEN 'bigint'
            WHEN {all_types_in(*INTEGER_TYPES)} THEN 'decimal'
            WHEN {all_types_in(*NUMBER_TYPES)} THEN 'double'
            WHEN {all_types_in("boolean")} THEN 'boolean'
            WHEN {all_types_in("array")} THEN 'array'
            ELSE 'string'
        END""")


def is_compatible_type(value_type: Column, field_type: Column) -> Column:
    """Check whether a non-null value of ``value_type`` can be safely read as ``field_type``."""
    can_widen = value_type.isin(*INTEGER_TYPES) & field_type.isin("decimal", "double")
    return (value_type == field_type) | (field_type == "string") | can_widen


def role(name: Column, field_type: Column, metric_keys: Column) -> Column:
    """Classify a field's role in a roll-up, given the metadata keys configured as the project's metrics."""
    is_configured = F.exists(metric_keys, lambda key: metadata_field(key) == name)
    return (
        F.when(is_ignored_field(name), "noise")
        .when(name == PROJECT_FIELD, "routing")
        .when(name == TIME_FIELD, "time")
        .when(name.isin(*DISTINCT_FIELDS), "distinct")
        .when(is_configured, "configured")
        .when(field_type.isin(*METRIC_TYPES), "metric")
        .when(F.array_contains(metric_keys, name), "ignored")
        .otherwise("dimension")
    )


def dimension_label(dimensions: Column, escaped: bool = False) -> Column:
    """Format an array of non-null fields as ``name=text|name=text``, sorted by name.

    Labels of different fields can collide unless ``escaped`` is set, which escapes backslashes, ``=`` and ``|``.
    """

    def escape(part: Column) -> Column:
        for char in "\\=|" if escaped else "":
            part = F.replace(part, F.lit(char), F.lit("\\" + char))
        return part

    def format_pair(field: Column) -> Column:
        return F.concat_ws("=", escape(field["name"]), escape(field["text"]))

    return F.array_join(F.transform(F.sort_array(dimensions), format_pair), "|")
