"""Corpus pipeline: from raw documents to encoded training text.

Each stage takes the documents that the one before it kept, as ``(spark, docs,
folder)``, and returns a DataFrame.  ``run`` applies all stages, writing every
result as Parquet below the session's checkpoint folder and reading it again, so
a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerograph.llm import order_minhash, outlier_rules, piece_codec, quality_gam, template_match
from aerograph.session import Scratch
from aerograph.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text statistics are ordinary for their language and source."""
    return outlier_rules.keep_ordinary(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents predicted to be good by a model learnt from the labelled documents of the folder."""
    model = quality_gam.train(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return quality_gam.keep_good(docs, model)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest id."""
    return order_minhash.keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return template_match.keep_clean(docs, read_table(spark, folder, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids."""
    return piece_codec.with_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := scratch.path(f"stage-{number}"))
        docs = spark.read.parquet(path)
    return docs
