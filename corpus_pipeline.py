"""Turn raw documents into training sequences.

The stages run in order; each gets the documents that the one before it kept. ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from handloom.llm.language_id import language_of, learn_languages
from handloom.llm.mixing import mixed_documents
from handloom.llm.packing import pack_documents
from handloom.llm.simhash_dedup import near_duplicates
from handloom.llm.substring_dedup import repeated_passages, without_passages
from handloom.llm.tables import read, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays open."""
    found = docs.withColumn("_found", language_of(F.col("text"), learn_languages(docs)))
    return found.filter("_found.accepted").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows without an id go. Of rows that share one, that with the smallest text stays.
    """
    first = near_duplicates(docs, shingle=3, max_distance=3).filter("doc_id = component_id").select("doc_id")
    same = Window.partitionBy("doc_id").orderBy("text")
    return (docs.join(first, "doc_id", "left_semi").withColumn("_n", F.row_number().over(same))
            .filter("_n = 1").select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    starts = repeated_passages(docs, window=50)
    cut = docs.join(starts, "doc_id", "left").withColumn(
        "_cut", F.when(F.col("starts").isNotNull(), without_passages(F.col("text"), F.col("starts"), window=50)))
    text = F.coalesce("_cut.kept_text", "text")
    return cut.withColumn("text", text).filter("text <> ''").withColumn("n_chars", _length(docs)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source by weight. Every row is an unbroken part of a document; further parts and copies get new ids."""
    return mixed_documents(docs).withColumn("n_chars", _length(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in sequences of 1024, beside documents with the same vocabulary."""
    return pack_documents(docs, length=1024)


def _length(docs: DataFrame):
    return F.length("text").cast(docs.schema["n_chars"].dataType)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the pieces of the packed sequences."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
