"""Read and write JSON Lines in the import/export format used by document stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kerbside.functions.clock import format_at_offset
from kerbside.functions.geometry import point_from_array, point_from_text, point_to_text

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "250000"}
# Without an explicit format, schema inference treats a bare year or time of day as a timestamp.
_READ_OPTIONS = {
    "inferTimestamp": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]][XXX]",
    "mode": "FAILFAST",
}


def write_documents(
    df: DataFrame, path: str, folder_by: Sequence[str] = (), compress: bool = True
) -> None:
    """Write `df` as JSON Lines to a new folder, keeping null fields and full timestamp precision.

    Output is gzipped by default because plain JSON is tens of times larger than the source table.
    Set `compress=False` for readers that need plain text.
    """
    options = _WRITE_OPTIONS | (_GZIP_OPTIONS if compress else {})
    df.write.options(**options).partitionBy(*folder_by).json(path)


def load_documents(
    spark: SparkSession, path: str, points: Sequence[str] = ()
) -> DataFrame:
    """Read plain or gzipped JSON Lines, inferring the schema from all documents.

    Schema inference cannot distinguish coordinates from other strings or numbers, so list those
    columns in `points`. They are converted to (lon, lat) structs from either encoding.
    """
    df = spark.read.options(**_READ_OPTIONS).json(path)
    for col_name in points:
        if col_name not in df.columns:
            df = df.withColumn(col_name, F.lit(None).cast("string"))
        point = F.col(col_name)
        point_struct = F.when(
            point.isNotNull(), F.struct(point[0].alias("lon"), point[1].alias("lat"))
        )
        df = df.withColumn(col_name, parse_point(df, col_name)).withColumn(
            col_name, point_struct
        )
    return df


def parse_point(df: DataFrame, col_name: str) -> Column:
    """Parse a string or array column as [lon, lat], returning null for invalid points."""
    if isinstance(df.schema[col_name].dataType, StringType):
        return point_from_text(F.col(col_name))
    return point_from_array(F.col(col_name).cast("array<double>"))


def with_store_encodings(df: DataFrame) -> DataFrame:
    """Add `ts_text`, `point_text` and `point_array` in the formats document stores expect."""
    point = F.col("point_array")
    return df.withColumn("point_array", parse_point(df, "location")).withColumns(
        {
            "ts_text": format_at_offset("ts"),
            "point_text": point_to_text(point[0], point[1]),
        }
    )
