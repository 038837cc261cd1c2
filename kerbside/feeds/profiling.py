"""Feed profiling: schema inference and data quality metrics for converted fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.feeds.decoding import Field, with_raw_values
from kerbside.functions import documents
from kerbside.functions.conversions import to_instant
from kerbside.operators.frames import (
    named_struct,
    union_all,
    with_columns_evaluated_once,
)
from kerbside.session import materialize, materialize_with_count

_LEVELS_PER_PASS = 3


def parse_documents(messages: DataFrame) -> DataFrame:
    """Parse each payload into `document`, dropping any that is not a single strict JSON object."""
    parsed_df = with_columns_evaluated_once(
        messages, document=documents.parse_object(F.col("payload"))
    )
    return parsed_df.filter(F.col("document").isNotNull())


def field_quality(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count, for each text field, the documents in which it is missing, null, blank, ok or bad."""

    def classify_field(field: Field) -> Column:
        text = F.col(field.name)
        outcome = (
            F.when(field.is_missing(), "missing")
            .when(field.is_null(), "null")
            .when(text == "", "blank")
            .when(field.convert(text).isNotNull(), "ok")
            .otherwise("bad")
        )
        return named_struct(field=F.lit(field.name), outcome=outcome)

    return (
        with_raw_values(messages, fields)
        .filter("is_object")
        .select(F.inline(F.array(*map(classify_field, fields))))
        .groupBy("field", "outcome")
        .agg(F.count("*").alias("messages"))
    )


def infer_fields(messages: DataFrame, group_col: str) -> DataFrame:
    """Infer a column type for every JSON path that holds scalars, grouped by `group_col`.

    Each pass flattens a few levels of nesting and counts the scalars it finds. More deeply nested
    values, which most feeds never send, are deferred to the next pass.
    """
    values_df = parse_documents(messages).select(
        group_col,
        F.lit(None).cast("string").alias("path"),
        F.col("document").alias("value"),
    )
    value = F.col("value")
    is_nested = documents.is_object(value) | documents.array_elements(value).isNotNull()
    counts_per_pass = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            values_df = _flatten_one_level(values_df)
        counts = (
            values_df.filter(~F.is_variant_null(value))
            .withColumn("type_name", F.when(~is_nested, F.schema_of_variant(value)))
            .groupBy(
                group_col,
                "path",
                _infer_value_type(value, F.col("type_name")).alias("kind"),
            )
            .count()
        )
        counts, nested_count = materialize_with_count(counts, F.col("kind").isNull())
        counts_per_pass.append(counts.filter(F.col("kind").isNotNull()))
        if not nested_count:
            return _choose_types(union_all(counts_per_pass), group_col)
        values_df = materialize(values_df.filter(is_nested))


def _flatten_one_level(values_df: DataFrame) -> DataFrame:
    """Explode arrays into elements, then objects into entries, leaving scalars unchanged."""
    value = F.col("value")
    items = F.coalesce(documents.array_elements(value), F.array(value))
    keyless_entry = F.array(named_struct(key=F.lit(None).cast("string"), value=value))
    entries = F.coalesce(F.map_entries(documents.object_members(value)), keyless_entry)
    path = F.concat_ws(".", "path", "entry.key")
    return (
        values_df.withColumn("value", F.explode(items))
        .withColumn("entry", F.explode(entries))
        .withColumns({"path": path, "value": F.col("entry.value")})
        .drop("entry")
    )


def _infer_value_type(value: Column, type_name: Column) -> Column:
    is_timestamp = to_instant(value.try_cast("string")).isNotNull()
    return (
        F.when(
            type_name == "STRING", F.when(is_timestamp, "timestamp").otherwise("string")
        )
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "BIGINT", "long")
        .when(type_name.isNotNull(), "double")
    )


def _choose_types(counts: DataFrame, group_col: str) -> DataFrame:
    type_counts = counts.groupBy(group_col, "path", "kind").agg(
        F.sum("count").alias("count")
    )
    column_type = (
        F.when(F.count("*") == 1, F.min("kind"))
        .when(F.every(F.col("kind").isin("long", "double")), "double")
        .otherwise("string")
    )
    return type_counts.groupBy(group_col, "path").agg(
        F.sum("count").alias("value_count"),
        F.min_by("kind", F.struct(-F.col("count"), "kind")).alias("usual_type"),
        (F.sum("count") - F.max("count")).alias("conflicts"),
        column_type.alias("column_type"),
    )
