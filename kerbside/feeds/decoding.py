"""Validation of JSON messages against declared fields, in batch or on a stream.

Invalid messages never raise an error. Each is tagged with the first `reason` that applies:
`malformed` (not a single strict JSON object), `missing_key` or `bad_value`.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import documents
from kerbside.functions.clock import SECOND, floor_time
from kerbside.operators.frames import named_struct, with_columns_evaluated_once

Conversion = Callable[[Column], Column]
# A regular expression and its replacement.
RepairRule = tuple[str, str]

_IDENTITY_COLUMNS = ["seq", "snapshot_id", "pos"]
_QUARANTINE_COLUMNS = ["received_at", "payload", "reason", "reason_detail"]
_VARIANT_READERS: dict[str, Conversion] = {
    "string": documents.as_string,
    "long": documents.as_long,
    "double": documents.as_double,
    "boolean": documents.as_boolean,
    "array<double>": documents.as_doubles,
}


@dataclass(frozen=True)
class Field:
    """A required JSON key, mapped to a column named after the last segment of its path.

    `kind` is the expected JSON type: `string`, `long`, `double`, `boolean`, `array<double>`, or
    `text` (a string or an unquoted number read verbatim). `convert` returns null for invalid values.
    """

    path: str
    kind: str = "text"
    convert: Conversion | None = None
    nullable: bool = True

    @property
    def name(self) -> str:
        """The output column name."""
        return self.path.rpartition(".")[2]

    @property
    def data_type(self) -> str:
        """The field's Spark type before conversion."""
        return "string" if self.kind == "text" else self.kind

    def is_missing(self) -> Column:
        """Check whether the key is absent. Requires the output of `with_raw_values`."""
        return F.col("_exact").isNotNull() & F.col(f"_raw.{self.name}").isNull()

    def is_null(self) -> Column:
        """Check whether the value is a JSON null. Requires the output of `with_raw_values`."""
        return F.is_variant_null(F.col(f"_raw.{self.name}"))


@dataclass(frozen=True)
class Feed:
    """A message type and its target table.

    `decode` turns messages into the table's columns plus the result of `select_validation_result`.
    `key` identifies the reporting entity and `metric` is its main measurement. `mends` holds repair
    rules for known source errors, applied when quarantined messages are replayed.
    """

    name: str
    table: str
    decode: Callable[[DataFrame], DataFrame]
    key: str | None = None
    metric: str | None = None
    mends: tuple[RepairRule, ...] = ()


def with_raw_values(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add `is_object` and each field's unconverted value, which is null on a type mismatch.

    Most messages match the declared schema and need only one typed parse. The rest fall back to
    variant parsing, which is several times more expensive but identifies the problem.
    """
    payload = F.col("payload")
    is_fast_path = F.col("_is_plain")
    document = F.col("_document")
    typed_values = {field.name: F.col(f"_typed.{field.path}") for field in fields}
    checks = [
        documents.is_valid_parse(F.col("_typed"), payload),
        *[value.isNotNull() for value in typed_values.values()],
        documents.has_only_string_values(
            payload, [f.name for f in fields if f.data_type == "string"]
        ),
    ]

    def read_variant(field: Field) -> Column:
        value = F.col(f"_raw.{field.name}")
        if field.kind == "text":
            return documents.as_text(value, payload, field.path)
        return _VARIANT_READERS[field.kind](value)

    parsed = documents.parse_typed(
        payload, {field.path: field.data_type for field in fields}
    )
    df = with_columns_evaluated_once(messages, _typed=parsed)
    df = df.withColumn("_is_plain", reduce(operator.and_, checks))
    df = with_columns_evaluated_once(
        df, _document=F.when(~is_fast_path, documents.parse_object(payload))
    )
    variants = named_struct(
        **{field.name: documents.get_path(document, field.path) for field in fields}
    )
    fallback_values = named_struct(
        **{field.name: read_variant(field) for field in fields}
    )
    df = df.withColumn("_raw", F.when(document.isNotNull(), variants))
    df = with_columns_evaluated_once(
        df, _exact=F.when(document.isNotNull(), fallback_values)
    )
    values = {
        n: F.when(is_fast_path, v).otherwise(F.col(f"_exact.{n}"))
        for n, v in typed_values.items()
    }
    return df.withColumns(
        values | {"is_object": is_fast_path | F.col("_exact").isNotNull()}
    )


def read_fields(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a converted column for each field, and a `reason` where validation fails."""

    def is_invalid(field: Field) -> Column:
        is_null_result = F.col(field.name).isNull()
        return is_null_result & ~field.is_null() if field.nullable else is_null_result

    reason = (
        F.when(~F.col("is_object"), "malformed")
        .when(reduce(operator.or_, map(Field.is_missing, fields)), "missing_key")
        .when(reduce(operator.or_, map(is_invalid, fields)), "bad_value")
    )
    return (
        with_raw_values(with_envelope(messages), fields)
        .withColumns({f.name: f.convert(F.col(f.name)) for f in fields if f.convert})
        .withColumn("reason", F.coalesce("reason", reason))
    )


def with_envelope(messages: DataFrame) -> DataFrame:
    """Add any missing optional envelope columns (lineage and failure reason) as typed nulls."""
    optional = {
        "snapshot_id": "long",
        "pos": "int",
        "reason": "string",
        "reason_detail": "string",
    }
    missing = {
        name: dtype for name, dtype in optional.items() if name not in messages.columns
    }
    return messages.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def ingest_time() -> Column:
    """Return the time a message was received, truncated to whole seconds."""
    return floor_time("received_at", SECOND).alias("ts")


def select_validation_result(
    df: DataFrame, columns: Sequence[Column | str], valid: Column
) -> DataFrame:
    """Select `columns` plus the identity and quarantine columns, flagging rows that fail `valid`."""
    reason = F.coalesce("reason", F.when(valid, None).otherwise("bad_value"))
    validated_df = with_columns_evaluated_once(df, _reason=reason)
    payload = F.when(F.col("_reason").isNotNull(), F.col("payload")).alias("payload")
    quarantine_columns = [
        "received_at",
        payload,
        F.col("_reason").alias("reason"),
        "reason_detail",
    ]
    return validated_df.select(*_IDENTITY_COLUMNS, *columns, *quarantine_columns)


def get_valid_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the quarantine columns."""
    return decoded_df.filter(F.col("reason").isNull()).drop(*_QUARANTINE_COLUMNS)


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their original payload and rejection reason."""
    return (
        with_envelope(decoded_df)
        .filter(F.col("reason").isNotNull())
        .select(*_IDENTITY_COLUMNS, *_QUARANTINE_COLUMNS)
    )
