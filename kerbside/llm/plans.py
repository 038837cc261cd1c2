"""Predefined reports that bind the corpus operators to table names and production settings.

Each plan takes a session and a folder with the `documents`, `labels` and `benchmark` tables. Plans
that can be expressed in SQL are followed by a constant with the equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.columns import document_text
from kerbside.llm.decontamination import find_leaks
from kerbside.llm.exact_duplicates import find_exact_duplicates
from kerbside.llm.licences import scan_licences
from kerbside.llm.mixing import SourceMix
from kerbside.llm.near_duplicates import find_near_duplicates
from kerbside.llm.quality import train_quality
from kerbside.llm.repeated_lines import find_repeated_lines
from kerbside.llm.sharding import assign_shards
from kerbside.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from kerbside.sources.catalog import Catalog

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 256
BASE_WORDINGS = ("under the mit license", "apache license version 2", "cc by nc")
JUNK, OFFENSIVE, GOOD = 0, 1, 2


def held_out() -> Column:
    """Return whether a document is in the 25% holdout split; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on labelled documents outside the holdout split."""
    tables = Catalog(spark, folder)
    return train_toxicity(tables["documents"], tables["labels"].filter(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic passage count."""
    scores = toxicity_model(spark, folder).score(Catalog(spark, folder)["documents"])
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return find_near_duplicates(Catalog(spark, folder)["documents"])


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped common lines and a hash of its remaining text."""
    df = find_repeated_lines(Catalog(spark, folder)["documents"], keeper="largest")
    return df.select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


LINE_DEDUPLICATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM texts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper
    FROM (SELECT DISTINCT key, doc_id FROM keyed WHERE length(key) >= 40)
    GROUP BY key HAVING count(*) >= 5
), judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and top item by containment."""
    tables = Catalog(spark, folder)
    by_containment = F.transform(
        "leaks", lambda leak: F.struct(leak.containment, leak.item_id)
    )
    top_leak = F.array_max(by_containment).cast(
        "struct<containment: double, item_id: long>"
    )
    return find_leaks(tables["documents"], tables["benchmark"]).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.coalesce(top_leak["containment"], F.lit(0.0)).alias("containment"),
        top_leak["item_id"].alias("item_id"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected quality grade and whether it is likely to be above `JUNK`.

    Labels map to three grades: junk, offensive prose and non-offensive prose.
    """
    tables = Catalog(spark, folder)
    prose_grade = F.when(F.col("toxic") == 1, OFFENSIVE).when(F.col("toxic") == 0, GOOD)
    grade = F.when(F.col("quality") == 0, JUNK).when(F.col("quality") == 1, prose_grade)
    ratings = (
        tables["labels"].filter(~held_out()).select("doc_id", grade.alias("grade"))
    )
    model = train_quality(tables["documents"], ratings)
    return model.score(tables["documents"], min_grade=OFFENSIVE).select(
        "doc_id",
        held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        (F.col("tail_probability") >= 0.5).alias("kept"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return find_exact_duplicates(Catalog(spark, folder)["documents"])


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mix = SourceMix(Catalog(spark, folder)["documents"], SOURCE_WEIGHTS)
    return mix.plan().select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "source",
    )


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels and the positions of the three most common wordings."""
    base_matches = F.filter(
        "matches", lambda match: match["wording"].isin(*BASE_WORDINGS)
    )
    df = scan_licences(Catalog(spark, folder)["documents"]).withColumn(
        "base", base_matches
    )
    return df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


# SQL equivalent of `licence_labels`, excluding the `labels` and `score` columns.
BASE_LICENCE_PLACES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), runs AS (
    SELECT row_id, number - 1 AS start, string_agg(word || ' ', '') OVER (
        PARTITION BY row_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM split)
), places AS (
    SELECT row_id, start, CASE
        WHEN run = 'under the mit license ' THEN 'mit'
        WHEN run = 'apache license version 2 ' THEN 'apache-2'
        WHEN run LIKE 'cc by nc %' THEN 'cc-by-nc' END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (row_id) GROUP BY row_id, doc_id, len(words)
"""


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's assigned shard and its text size in bytes."""
    sharded = assign_shards(Catalog(spark, folder)["documents"], NUM_SHARDS)
    text_bytes = F.octet_length(document_text()).cast("long")
    return sharded.select("doc_id", "shard", text_bytes.alias("text_bytes"))
