"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, passages
seen earlier are cut, sources are mixed to their target weights, and the rest
is packed.  ``run(spark, tables)`` applies all stages to the documents table;
every stage's result is written as Parquet in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import jaccard, mixing, packing, repeats, toxicity
from quarry.llm.words import word_array
from quarry.session import run_folder
from quarry.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def row_key() -> Column:
    """Tells apart rows that share an id but not their text or source."""
    return F.struct("doc_id", F.xxhash64("text", "source").alias("content"))


def reject_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the labelled ones holds for toxic."""
    docs = docs.select(COLUMNS)
    return toxicity.accepted(docs, toxicity.fitted_on(spark, tables, docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and repeated rows once."""
    first = jaccard.join_similar(docs).where("doc_id = class_id").select("doc_id")
    kept = docs.select(COLUMNS).join(first, "doc_id", "left_semi").withColumn("content", row_key()["content"])
    again = Window.partitionBy("doc_id", "content").orderBy("n_chars")
    return kept.withColumn("copy", F.row_number().over(again)).where("copy = 1").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that start earlier in the corpus; a document left without any word goes."""
    cut = repeats.remove_repeats(docs, carry=("lang", "source"))
    return cut.where("n_removed = 0 or n_removed < n_words").select(
        "doc_id", F.col("kept_text").alias("text"), "lang", "source",
        F.length("kept_text").cast("long").alias("n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row for each time the mix takes a document; the last of a source may be taken in part.

    Rows are in the order of the mix, so any stretch holds the sources in nearly their target shares.
    """
    keyed = docs.withColumn("key", row_key())
    spans = mixing.mix(keyed.withColumn("doc_id", F.col("key"))).where("pass is not null").select(
        F.col("doc_id").alias("key"), "size", "first_word", "end_word", "position")
    words = F.slice(word_array(F.col("text")), F.col("first_word").cast("int") + 1,
                    (F.col("end_word") - F.col("first_word")).cast("int"))
    whole = (F.col("first_word") == 0) & (F.col("end_word") == F.col("size"))
    taken = keyed.join(spans, "key").orderBy("position", "doc_id").withColumn(
        "text", F.when(whole, F.col("text")).otherwise(F.concat_ws(" ", words)))
    return taken.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of 2048, as pieces with their ids, checksum and place."""
    return packing.pack(docs, packing.vocabulary()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("one document of each similar group", one_of_each_group),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply every stage to the documents table and return the last one's result."""
    docs = read_table(spark, tables, "documents")
    folder = run_folder(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
