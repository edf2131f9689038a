"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet
and read again, so that a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.llm import language_id, mixing, near_duplicates, piece_encoding, quality_rules
from atlaspark.session import run_folder
from atlaspark.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language (null text or no letter); set ``lang`` to the predicted language."""
    model = language_id.fit(docs.select("doc_id", "text", "lang"))
    found = docs.withColumn("lang", language_id.language_of(spark, model)["language"])
    return found.where(F.col("lang") != "und").select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by domain, language and source weights; one taken in several epochs is there as often."""
    return mixing.mix_sources(docs, mixing.corpus_levels()).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.PIECE_FILE)
    return piece_encoding.encode_documents(docs, path)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
