"""The operators applied to the corpus tables of a folder, one function ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotcat.llm.bpe import encode_documents
from spotcat.llm.labels import fold, labelled_sample
from spotcat.llm.language import identify_language, learn_languages
from spotcat.llm.language_model import cross_entropy_difference
from spotcat.llm.near_duplicates import near_duplicate_groups
from spotcat.llm.packing import pack, tokenized_pieces
from spotcat.llm.quality import learn_quality, quality
from spotcat.llm.top_k import top_inner_products
from spotcat.llm.toxicity import learn_toxicity, toxicity
from spotcat.llm.url_rules import judge_urls
from spotcat.operators.catalog import within_rows
from spotcat.session import materialize

#: Labelled documents that a classifier is fitted to, at most.
SAMPLE = 20_000
#: Ids that a join sends to every executor at most, about 100 MB.
MOST_BROADCAST = 1 << 22
#: Tokens in a training sequence.
CAPACITY = 2048
#: Hosts and paths whose pages are allowed or blocked whatever else their URL says.
LISTED = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that the environment names; every worker needs that folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the other four fifths of them."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_languages(docs.where(~held_out))
    told = docs.select("doc_id", held_out.alias("held_out"), identify_language(docs, "text", model).alias("told"))
    return told.select("doc_id", "held_out", "told.lang_pred", "told.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    sample = labelled_sample(docs, labels.where(fold(F.col("doc_id"), 3) != 1), "toxic", SAMPLE)
    scored = toxicity(docs.select("doc_id", "text"), "text", learn_toxicity(sample))
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    sample = labelled_sample(docs, labels.where(fold(F.col("doc_id"), 4) != 2), "quality", SAMPLE)
    scored = quality(docs.select("doc_id", "text"), "text", learn_quality(sample))
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def sequences(docs: DataFrame) -> DataFrame:
    """Where each piece of the tokenised documents goes in training sequences of 2048 tokens.

    The pieces are stored without their ids, of which the checksum stays: packing needs lengths alone.
    """
    pieces = tokenized_pieces(docs, vocabulary("word_bpe_49k.json"), CAPACITY)
    stored = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(stored, CAPACITY, ["doc_id", "piece"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised and packed into training sequences."""
    return sequences(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return encode_documents(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"), digests=True)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth embedding, in whole numbers."""
    rows = table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    vectors = rows.where(finite).select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))
    return top_inner_products(vectors, vectors.where(F.col("id") % 50 == 0), 5).withColumnRenamed("id", "vec_id")


def documents_like_good_ones(spark: SparkSession, folder: str) -> DataFrame:
    """How much better a model of good documents expects each document than a model of them all."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("target")).distinct()
    texts = docs.select("doc_id", "text")
    if within_rows(good, MOST_BROADCAST):
        marked = texts.join(F.broadcast(good), "doc_id", "left")
    else:
        # The texts are read several times; their shuffle must not be repeated each time.
        marked = materialize(texts.join(good, "doc_id", "left"), "marked")
    return cross_entropy_difference(marked).select("doc_id", "found.*")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by their URL."""
    return judge_urls(table(spark, folder, "pages"), LISTED)
