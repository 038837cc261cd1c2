"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes a Spark session, the previous stage's output and the input table directory.
Its result is written to Parquet and read back, so no stage depends on another stage's executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.decontamination import drop_leaks
from kerbside.llm.mixing import SourceMix
from kerbside.llm.near_duplicates import drop_near_duplicates
from kerbside.llm.plans import NUM_SHARDS, SOURCE_WEIGHTS, toxicity_model
from kerbside.llm.sharding import assign_shards
from kerbside.session import new_workspace
from kerbside.sources.catalog import Catalog


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Each row is classified using only its full text. Null and empty texts are kept.
    """
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical and near-identical texts, keeping the largest id in each cluster.

    Repeated rows are also duplicates. Null and empty texts count as duplicates of one another.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents of any length that quote a benchmark item, keeping null and empty texts."""
    return drop_leaks(docs, Catalog(spark, sf_dir)["benchmark"])


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most three times) each source to its target share of words.

    Null is treated as a separate source. Upsampled documents keep their original id.
    """
    return SourceMix(docs, SOURCE_WEIGHTS).rows()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` by id, falling back to text. Copies of a document share a shard."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to the shared workspace.

    The output has all input columns plus `shard`. Empty input produces empty output.
    """
    docs = Catalog(spark, sf_dir)["documents"]
    workspace = new_workspace(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
