"""A training corpus from raw documents, in stages that each write their result as Parquet."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import contamination, is_contaminated
from tidemark.llm.exact_dedup import drop_copies
from tidemark.llm.mixing import mixed_sources
from tidemark.llm.ngram_join import near_groups
from tidemark.llm.text import documents
from tidemark.llm.toxicity import scored_documents
from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    return scored_documents(spark, docs, sf_dir).where("_toxicity < 0.5").drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its 5-word shingles."""
    kept = near_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = contamination(docs.select("text", digest.alias("_digest")), read_table(spark, sf_dir, "benchmark"), key="_digest")
    bad = found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("_digest").distinct()
    return docs.withColumn("_digest", digest).join(bad, "_digest", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them, with their shard."""
    return mixed_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``sf_dir``; each result is written to the shared folder and read again."""
    docs, folder = documents(spark, sf_dir), os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
