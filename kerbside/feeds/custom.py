"""Custom feeds whose messages are decoded by a Python UDF.

A feed that can be decoded with Column expressions does not need a UDF. Pass `Feed` a DataFrame
function built on `read_fields`, as the built-in feeds do, to keep execution in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from numbers import Integral
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from kerbside.feeds.decoding import (
    Feed,
    ingest_time,
    select_validation_result,
    with_envelope,
)
from kerbside.session import portable

Transform = Callable[[str | None], Iterable[Mapping[str, Any]]]

_PYTHON_TYPES = [
    (pa.types.is_integer, Integral),
    (pa.types.is_string, str),
    (pa.types.is_timestamp, datetime),
    (pa.types.is_date, date),
    (pa.types.is_struct, Mapping),
    (pa.types.is_list, list),
]


def create_python_feed(name: str, schema: str, transform: Transform) -> Feed:
    """Create a feed stored in the table `name`, with one row per record returned by `transform`.

    `schema` is the record schema as a DDL string. A message is quarantined as `transform_failed` if
    the transform raises on its payload, or returns a record with an unknown key or a type mismatch.
    The error is stored in `reason_detail`. Missing keys become null.
    """

    def decode(messages: DataFrame) -> DataFrame:
        records_type = ArrayType(StructType.fromDDL(schema))
        result_type = (
            StructType().add("records", records_type).add("error", StringType())
        )
        transform_batch = _wrap_transform(transform, to_arrow_type(result_type))
        result = F.arrow_udf(transform_batch, result_type).asNondeterministic()(
            "payload"
        )
        error = F.col("_outcome.error")
        records = F.col("_outcome.records")
        reason = F.coalesce("reason", F.when(error.isNotNull(), "transform_failed"))
        decoded_df = (
            with_envelope(messages)
            .withColumn("_outcome", result)
            .withColumns({"reason": reason, "reason_detail": error})
            .withColumn("_record", F.explode_outer(F.when(F.isnull("reason"), records)))
            .where(F.col("reason").isNotNull() | F.col("_record").isNotNull())
        )
        return select_validation_result(
            decoded_df, [ingest_time(), "_record.*"], valid=F.lit(True)
        )

    return Feed(name, name, decode)


def _wrap_transform(
    transform: Transform, result_type: pa.DataType
) -> Callable[[pa.Array], pa.Array]:
    """Wrap `transform` to run on Arrow batches, returning the records or the error for each payload."""
    records_type = result_type.field("records").type

    def try_transform(payload: str | None) -> dict[str, Any]:
        try:
            records = _validate_lossless_cast(
                list(transform(payload)), records_type, "a record"
            )
            # The Arrow conversion raises on out-of-range numbers and invalid Unicode strings.
            pa.scalar(records, records_type)
            return {"records": records}
        except Exception as error:
            return {"error": ascii(error)}

    def transform_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [try_transform(payload) for payload in payloads.to_pylist()], result_type
        )

    return transform_batch


def _validate_lossless_cast(value: Any, dtype: pa.DataType, name: str) -> Any:
    """Return `value`, raising if a cast to `dtype` would silently round it or drop data."""
    if value is None:
        return None
    if pa.types.is_struct(dtype) and isinstance(value, Mapping):
        if unknown_keys := value.keys() - set(dtype.names):
            raise KeyError(
                f"{name} has undeclared keys: {sorted(map(str, unknown_keys))}"
            )
        return {
            key: _validate_lossless_cast(item, dtype.field(key).type, key)
            for key, item in value.items()
        }
    if pa.types.is_list(dtype) and isinstance(value, (list, tuple)):
        return [
            _validate_lossless_cast(element, dtype.value_type, name)
            for element in value
        ]
    if not isinstance(
        value,
        next((py_type for matches, py_type in _PYTHON_TYPES if matches(dtype)), object),
    ):
        raise TypeError(f"{name} must be {dtype}, not {type(value).__name__}")
    return value


@portable
def station_counts(payload: str | None) -> list[dict[str, Any]]:
    """Example transform that returns one record per integer count in a station message."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    message = json.loads(payload, parse_constant=reject_constant)
    if not isinstance(message, dict):
        raise ValueError("the payload is not a JSON object")
    extra = message.get("extra")
    station_id = message.get("id")
    counts = {
        "free_bikes": message.get("free_bikes"),
        "empty_slots": message.get("empty_slots"),
        "slots": extra.get("slots") if isinstance(extra, dict) else None,
    }
    return [
        {
            "metric": metric,
            "station_id": station_id if isinstance(station_id, str) else None,
            "amount": n,
        }
        for metric, n in counts.items()
        if type(n) is int and -(2**63) <= n < 2**63
    ]


STATION_COUNTS = create_python_feed(
    "station_counts", "metric string, station_id string, amount bigint", station_counts
)
