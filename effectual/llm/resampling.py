"""Documents drawn towards a target distribution, by hashed word features and a parallel sort."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate, chain
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from effectual.llm.common import cut

#: Each byte that is no ASCII letter, digit or part of a non-ASCII character becomes a space.
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Rows that one task sorts; each such segment takes so many samples to place.
SEGMENT_ROWS, SAMPLES = 1_000_000, 32


def feature_buckets(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the buckets of its words and pairs of neighbouring words, repeats included."""
    words = (text or "").encode().lower().translate(_WORD_BYTES).split()
    single = list(map(crc32, words))
    pairs = map(crc32, (b" " + w for w in words[1:]), single)  # the checksum of a pair goes on from its first word
    return len(words), np.fromiter(chain(single, pairs), np.int64, max(0, 2 * len(words) - 1)) % buckets


def bucket_counts(texts: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """Features in each bucket over all rows; tasks send one count per bucket, whatever their rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for b in batches:
            for text in b.column(0):
                counts += np.bincount(feature_buckets(text.as_py(), buckets)[1], minlength=buckets)
        used = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = texts.select(F.col(text_col).cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for r in found:
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of the smoothed shares of a bucket in the target and in the source, rounded down."""
    n, s, t = len(source), int(source.sum()), int(target.sum())
    return np.array([floor(1000 * log(float(b + 1) * float(s + n) / (float(a + 1) * float(t + n)))) for a, b in zip(source.tolist(), target.tolist(), strict=True)])


def noise(seed: int, key: str | None) -> int:
    """Gumbel noise of a row in thousandths, which depends on the seed and its id only."""
    h = int(sha256(f"{seed}:{key or ''}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, share: float = 0.25, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
             min_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draws a ``share`` of ``docs`` without replacement, texts that resemble those of ``target`` more often.

    Returns a row for every row of ``docs``: ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank``.  Features are single words and
    pairs of neighbouring ones, hashed into ``buckets``; a bucket's gain is the log ratio of its shares in both tables, and a text's weight
    is the mean gain of its features (0 without any).  The score adds Gumbel noise to the weight, so that the highest scores are a draw with
    probabilities in proportion to the exponential of the weights.  ``rank`` (from 1) numbers the drawn documents from the highest score on,
    ties to the smaller id; it is null for all others, among them texts of under ``min_words`` words.

    Null and empty texts have no features.  Rows that repeat an id share its noise and are ranked each; rows without an id come behind
    others of the same score.  An empty target table favours rare features.  The same seed draws the same rows, however they are partitioned.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_col, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [feature_buckets(t.as_py(), buckets) for t in b.column(2)]
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for _, f in found]
            scores = [w + noise(seed, k.as_py()) for w, k in zip(weights, b.column(1), strict=True)]
            columns = [[n for n, _ in found], [len(f) for _, f in found], weights, scores]
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("key"), F.col(text_col).cast("string"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = cut(rows.mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long, score long")
                 .withColumn("place", F.monotonically_increasing_id()))  # tells repeated rows apart; written, so it stays
    able = scored.where(F.col("n_words") >= min_words)
    n = able.count()
    ranked = ranks(able, n).withColumn("rank", F.when(F.col("rank") <= floor(share * n), F.col("rank")))
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def _key(score: int, key: object, place: int) -> tuple:
    """Sorts as the columns do: highest score, then smallest id, null last."""
    return -score, key is None, 0 if key is None else key, place


def ranks(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with their ``rank`` by ``score`` (highest first), ``id`` and ``place``, by parallel sorting with regular sampling.

    Every partition is sorted where it is, and gives each so many rows one sample.  The sorted samples, some for each segment of at most
    about ``SEGMENT_ROWS`` rows, hold the splitters at regular distances.  Rows move to their segment, which is sorted by one task, and the
    number of rows in the segments before it gives their exact ranks.  No two rows are equal in all three columns, so one score or id
    that very many rows share is split as well.
    """
    order = [F.desc("score"), F.asc_nulls_last("id"), F.asc("place")]
    segments = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // SEGMENT_ROWS))
    step = max(1, n // (segments * SAMPLES))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wait = step // 2
        for b in batches:
            yield b.take(pa.array(range(wait, b.num_rows, step), pa.int64()))
            wait = (wait - b.num_rows) % step if wait < b.num_rows else wait - b.num_rows

    keys = rows.select("score", "id", "place")
    samples = sorted(_key(*r) for r in keys.sortWithinPartitions(*order).mapInArrow(sample, keys.schema).collect())
    splitters = [samples[i * len(samples) // segments] for i in range(1, segments)] if samples else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = zip(*(b.column(c).to_pylist() for c in ("score", "id", "place")), strict=True)
            yield b.append_column("segment", pa.array([bisect_right(splitters, _key(*p)) for p in parts], pa.int32()))

    dealt = rows.mapInArrow(deal, StructType([*rows.schema, StructField("segment", IntegerType())]))
    sizes = dict(dealt.groupBy("segment").count().collect())
    before = [0, *accumulate(sizes.get(i, 0) for i in range(segments))]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = dict(enumerate(before))
        for b in batches:
            found = np.empty(b.num_rows, np.int64)
            segment = b.column("segment").to_numpy()
            for s in np.unique(segment).tolist():
                here = np.nonzero(segment == s)[0]
                found[here] = at[s] + 1 + np.arange(len(here))
                at[s] += len(here)
            yield b.append_column("rank", pa.array(found))

    merged = dealt.repartitionById(segments, "segment").sortWithinPartitions(*order)
    return merged.mapInArrow(number, StructType([*merged.schema, StructField("rank", LongType())])).drop("segment")
