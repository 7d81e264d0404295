"""From raw documents to packed training sequences, in stages that can be run and resumed one by one.

Each stage takes the session, the documents that the stage before has kept, and the folder of input tables.
``run`` writes each stage's result to the session's shared checkpoint folder and reads it for the next.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectual.llm import mixing, packing, pii, quality, simhash
from effectual.llm.common import n_words, read_table, shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.quality_rules(docs).where("quality.kept").drop("quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Different texts under one id are documents of their own.  Documents without an id stand behind all others.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    docs = docs.withColumn("__key", key)
    groups = simhash.near_duplicates(docs, "__key", words=3, max_bits=3)
    first = groups.where("__key = component_id").select(F.col("__key").alias("__first")).distinct()
    return docs.join(first, F.col("__key") == F.col("__first")).dropDuplicates(["__key"]).drop("__key", "__first")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    found = pii.find_personal_data(docs)
    text = pii.redact(F.col("text"), F.col("spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    size = n_words(F.col("text"))
    mix = mixing.mix(docs, "doc_id", "source", size).where("copies > 0").distinct()
    mix = mix.select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("size").alias("__size"), "copies")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__source")) & (size == F.col("__size"))
    return docs.join(mix, same).withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts' pieces with their places in training sequences."""
    return packing.pack(docs, with_text=True)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
