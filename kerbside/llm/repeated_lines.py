"""Remove boilerplate lines shared by many documents, such as menus, footers and disclaimers.

Two Bloom filters, tracking line hashes seen once and seen twice, identify candidate duplicates.
Only the candidates are shuffled for an exact count by text, and only documents with lines to drop
are shuffled for rewriting.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.bloom import BloomFilter
from kerbside.llm.columns import ascii_lower, document_text, pack_row
from kerbside.session import materialize, materialize_with_count

KeepStrategy = Literal["smallest", "largest"]

_ASCII_WHITESPACE = " \t\n\v\f\r"
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def find_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keeper: KeepStrategy = "smallest",
) -> DataFrame:
    """Return each row's `doc_id`, `n_lines`, 0-based `dropped` line numbers and remaining `text`.

    Text is split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A to Z lowercased. If a key has at least `min_length` characters and appears in at
    least `min_documents` documents, its lines are dropped from all of them except the one with the
    smallest or largest id, as chosen by `keeper`.

    A null or empty text counts as one empty line, and line length is unlimited. Rows with the same
    `doc_id` count as one document, so duplicate rows get the same result. All rows with a null id
    also count as one document, and any non-null id takes priority over them for keeping a line.
    Empty input returns an empty result.
    """
    deduped_df = _with_dropped_lines(docs, min_length, min_documents, keeper)
    return deduped_df.select("version.doc_id", "n_lines", "dropped", "text")


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keeper: KeepStrategy = "smallest",
) -> DataFrame:
    """Remove lines flagged by `find_repeated_lines` from `text`, keeping all rows and columns."""
    deduped_df = _with_dropped_lines(
        docs, min_length, min_documents, keeper, pack_row()
    )
    text = F.when(F.size("dropped") > 0, F.col("text")).otherwise(F.col("row.text"))
    return deduped_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_dropped_lines(
    docs: DataFrame,
    min_length: int,
    min_documents: int,
    keeper: KeepStrategy,
    *passthrough_cols: Column,
) -> DataFrame:
    version = F.struct("doc_id", F.xxhash64(document_text()).alias("hash")).alias(
        "version"
    )
    df = docs.select(version, document_text().alias("text"), *passthrough_cols)
    drops_df, n_affected = materialize_with_count(
        _find_lines_to_drop(df, min_length, min_documents, keeper)
    )
    candidates_df, unchanged_df = BloomFilter.of(drops_df, "version", n_affected).split(
        df, "version"
    )
    df = candidates_df.join(drops_df.hint("merge"), "version", "left")
    df = df.unionByName(unchanged_df, allowMissingColumns=True)
    df = df.withColumn("lines", F.split("text", "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    return df.withColumns(
        {
            "n_lines": F.size("lines").cast("long"),
            "text": F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
                deduped_text
            ),
            "dropped": F.coalesce("dropped", F.array()),
        }
    )


def _find_lines_to_drop(
    df: DataFrame, min_length: int, min_documents: int, keeper: KeepStrategy
) -> DataFrame:
    """Return the line numbers to drop for each affected document version."""
    lines_df = df.select(
        "version", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines_df = lines_df.withColumn("line", F.btrim("line", F.lit(_ASCII_WHITESPACE)))
    lines_df = lines_df.filter(F.length("line") >= min_length)
    # Full lowercasing is much cheaper than `ascii_lower`, and lines with the same key still match.
    lowercase_line = F.lower("line")
    candidates_df, _ = BloomFilter.of_repeats(lines_df, lowercase_line).split(
        lines_df, lowercase_line
    )
    key = ascii_lower(F.col("line")).alias("key")
    candidates_df = materialize(candidates_df.select(key, "version", "number"))
    doc_keys_df = candidates_df.select("key", "version.doc_id").distinct()
    frequent_keys_df = doc_keys_df.groupBy("key").agg(
        F.count("*").alias("documents"),
        _KEEP_AGGREGATES[keeper]("doc_id").alias("keeper"),
    )
    frequent_keys_df = materialize(
        frequent_keys_df.filter(F.col("documents") >= min_documents)
    )
    duplicates_df = candidates_df.join(frequent_keys_df.hint("merge"), "key")
    duplicates_df = duplicates_df.filter(
        ~F.col("version.doc_id").eqNullSafe(F.col("keeper"))
    )
    return duplicates_df.groupBy("version").agg(
        F.sort_array(F.collect_set("number")).alias("dropped")
    )
