"""From raw documents to packed training sequences, in stages that each work on what the last one kept.

Every stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of the documents table and
``folder`` holds the other tables. All but the last return the documents that they keep, columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotcat.llm.labels import labelled_sample
from spotcat.llm.language import identify_language, learn_languages
from spotcat.llm.near_duplicates import near_duplicate_groups
from spotcat.llm.queries import SAMPLE, sequences, table
from spotcat.llm.toxicity import learn_toxicity, toxicity
from spotcat.session import materialize

#: Documents with this toxicity or more are dropped.
TOXIC = 0.7


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it learns from the labels of the documents at hand."""
    sample = labelled_sample(docs, table(spark, folder, "labels"), "toxic", SAMPLE)
    scored = toxicity(docs, "text", learn_toxicity(sample), "__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC).select(docs.columns)


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no known language has any trigram; without known languages, keep them all."""
    model = learn_languages(docs)
    if not model.languages:
        return docs
    told = docs.withColumn("__told", identify_language(docs, "text", model))
    return told.where("__told.known").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Rows are told apart by id and text, so rows that repeat an id with another text are documents of
    their own, and of fully repeated rows one stays.
    """
    known = docs.withColumn("__row", F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))
    groups = materialize(near_duplicate_groups(known, "__row"), "groups")
    dropped = groups.where(F.col("__row") != F.col("group_id")).select("__row").distinct()
    kept = known.join(dropped, "__row", "left_anti")
    if not groups.groupBy("__row").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["__row"])
    return kept.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and give each piece its place in a training sequence."""
    return sequences(docs)


STAGES = [("toxicity", without_toxic_documents), ("language", in_known_language), ("near_duplicates", without_near_duplicates), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored in the shared folder for the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
