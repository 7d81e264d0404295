"""The corpus jobs over whole tables: ``(spark, folder) -> DataFrame``.

Each takes the session and a folder of Parquet tables, and returns a compact result of one operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectual.llm import html_text, license_scan, mixing, nearest, packing, pii, quality, resampling, simhash, url_filter, vector_codes
from effectual.llm.common import n_words, read_table


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of exact finds, a digest of their places, and all spans."""
    found = pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("base_spans", _of_kind(i))).cast("long").alias(f"n_{k}") for i, k in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(F.col("base_spans")), 256).alias("base_sha256"),
                        pii.span_list(F.col("spans")).alias("spans"))


def _of_kind(rank: int):
    return lambda span: span["rank"] == rank


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", simhash.hex_fingerprint(F.col("simhash")).alias("fingerprint"), "component_id")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    found = mixing.mix(read_table(spark, folder, "documents"), "doc_id", "source", n_words(F.col("text")))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, compression ratios and verdict for every document."""
    return quality.quality_counts(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for every page's address."""
    found = url_filter.filter_urls(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of several lengths."""
    return packing.pack(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    rows = read_table(spark, folder, "embeddings")
    found = nearest.nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0))
    return found.select(F.col("query_id").cast("long"), "rank", F.col("vec_id").cast("long"), "score")


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document mentions: places of fixed phrases, and labels from all signatures."""
    found = license_scan.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    found = found.withColumn("phrases", F.filter("found", lambda x: x["phrase"]))

    def labels(detections: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda x: x["label"]))), ",")

    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.get("phrases", F.lit(0))["start"].cast("long").alias("first_word"),
                        F.get("phrases", F.size("phrases") - 1)["start"].cast("long").alias("last_word"), labels("phrases").alias("base_labels"), labels("found").alias("labels"),
                        F.coalesce(F.array_max(F.transform("found", lambda x: x["certainty"])), F.lit(0.0)).alias("score"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark's texts."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 entry numbers for every vector, with its error and that of all vectors of its label."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit_codebooks(rows)
    coded = vector_codes.encode(rows, books).select("vec_id", "label", "compressed.*")
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))  # one row per label
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.fingerprint(books)).alias("codebooks_sha256"))
