"""Nearest neighbours by inner product, through cross-polytope hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Random rotations, and the share of all vectors that a query is measured against in each.
TABLES = 1
PROBES = 0.75
#: A query meets at least this many vectors per neighbour asked for, so small tables are searched whole.
LEAST = 5
#: Vectors and queries that meet in one block of inner products.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096
#: More than the powers of two that a double can hold.
_BANDS = 4_096


def rotate(x: np.ndarray, table: int, seed: int = 1) -> np.ndarray:
    """Pseudo-random rotation of the rows: three times random signs and a fast Hadamard transform."""
    d = 1 << max(0, x.shape[1] - 1).bit_length()
    out = np.zeros((len(x), d))
    out[:, : x.shape[1]] = x
    rng = np.random.default_rng([seed, table])
    for _ in range(3):
        out *= rng.choice((-1.0, 1.0), d)
        h = 1
        while h < d:
            pairs = out.reshape(len(x), -1, 2, h)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(x), d)
            h *= 2
        out /= d**0.5
    return out


def nearest_axis(x: np.ndarray, table: int) -> np.ndarray:
    """Signed axis (twice its number, plus one if negative) nearest to each rotated row."""
    r = rotate(x, table)
    axis = np.abs(r).argmax(1)
    return 2 * axis + (r[np.arange(len(r)), axis] < 0)


def length_band(x: np.ndarray) -> np.ndarray:
    """Power of two nearest to the length of each row."""
    largest = np.abs(x).max(1)
    return np.rint(np.log2(largest) + np.log2(np.linalg.norm(x / largest[:, None], axis=1))).astype(np.int64)


def filed_under(x: np.ndarray, table: int) -> np.ndarray:
    """File of each row in a table: one per length band and nearest signed axis."""
    return (_BANDS * table + length_band(x) + _BANDS // 2) * _axes(x) + nearest_axis(x, table)


def probed_files(x: np.ndarray, table: int, sizes: dict[int, int], probes: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Files of a table that each row probes: pairs of row number and file.

    A file's best inner product with a row is estimated from its length band, the row's component along its axis and
    the spread of the other components.  Files are taken from the highest estimate on until they hold the share
    ``probes`` of the table's vectors, and at least ``least`` of them.
    """
    width = _axes(x)
    files = np.array(sorted(f for f in sizes if f // width // _BANDS == table), dtype=np.int64)
    if not len(files):
        return np.empty(0, np.int64), files
    counts = np.array([sizes[f] for f in files.tolist()])
    bands, axes = files // width % _BANDS, files % width
    r = rotate(x / np.abs(x).max(1, keepdims=True), table)
    r /= np.linalg.norm(r, axis=1, keepdims=True)
    d = r.shape[1]
    along = np.where(axes % 2, -1.0, 1.0) * r[:, axes // 2]
    # The largest of d random components is about sqrt(2 ln d / d); a good neighbour lies some deviations above the mean.
    estimate = np.exp2((bands - bands.max()).astype(float)) * (np.sqrt(2 * np.log(max(d, 2)) / d) * along + 2 / np.sqrt(d))
    order = np.argsort(-estimate, axis=1, kind="stable")
    before = np.cumsum(counts[order], axis=1) - counts[order]
    row, place = np.nonzero(before < max(probes * counts.sum(), least))
    return row, files[order[row, place]]


def top_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[list, list, list]:
    """The k best rows of ``vectors`` for each query by inner product, ties to the smaller id, never the query's own id.

    Candidates near the k-th score are measured again, one product at a time, so that equal vectors get equal scores
    wherever they stand in the block.
    """
    out: tuple[list, list, list] = ([], [], [])
    step = max(1, 4_000_000 // max(1, len(vectors)))
    for i in range(0, len(queries), step):
        scores = queries[i : i + step] @ vectors.T
        scores[query_ids[i : i + step, None] == ids] = -np.inf
        if scores.shape[1] > k:
            least = np.partition(scores, -k, axis=1)[:, -k]
        else:
            least = np.full(len(scores), -np.inf)
        for j, (row, low) in enumerate(zip(scores, least, strict=True)):
            near = np.nonzero((row >= low - 1e-9 * (1 + abs(low))) & (row > -np.inf))[0] if np.isfinite(low) else np.nonzero(row > -np.inf)[0]
            exact = (vectors[near] * queries[i + j]).sum(1)
            best = np.lexsort((ids[near], -exact))[:k]
            out[0].extend([query_ids[i + j]] * len(best))
            out[1].extend(ids[near][best].tolist())
            out[2].extend(exact[best].tolist())
    return out


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       tables: int = TABLES, probes: float = PROBES) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` in double precision; ties go to the smaller id.
    A query never finds its own id; a query with fewer than ``k`` candidates gets them all.

    In each of ``tables`` random rotations every vector is filed under its nearest signed axis and its length, to a
    power of two.  A query probes the most promising files until they hold the share ``probes`` of all vectors, and is
    measured exactly against all that is filed there.  Neighbours in other files are missed: with the default share,
    about one in twenty among vectors of equal length that hardly resemble each other, and fewer where lengths differ or near
    neighbours are close.  ``probes=1`` gives the exact result, and so does any table of up to 5 ``k`` vectors.

    Files are cut into blocks of bounded size, and so are the queries that probe them, so neither a common vector
    nor a common direction ends up in one task; a block returns ``k`` rows per query rather than its pairs.
    Vectors that are null, zero, or hold a null or non-finite component take no part.  All others must be of one
    dimension.  Rows that repeat an id count once.
    """
    index = _usable(vectors, id_col, vector_col)
    asked = _usable(queries, id_col, vector_col).select("id", F.col("v").cast(index.schema["v"].dataType))
    kind = index.schema["id"].dataType.simpleString()
    schema = f"file long, id {kind}, v {index.schema['v'].dataType.simpleString()}"

    def filed(batches):
        for b in batches:
            if b.num_rows:
                x = _matrix(b["v"])
                for t in range(tables):
                    yield _rows(filed_under(x, t), b["id"], b["v"])

    def probing(batches):
        for b in batches:
            if b.num_rows:
                x = _matrix(b["v"])
                for t in range(tables):
                    for i in range(0, len(x), 500):  # each row is copied to every file that it probes
                        row, file = probed_files(x[i : i + 500], t, held, probes, LEAST * k)
                        yield _rows(file, b["id"].take(pa.array(row + i)), b["v"].take(pa.array(row + i)))

    files = index.mapInArrow(filed, schema)
    # One row per file: at most tables x 4 x dimensions for each power of two among the lengths, whatever the number of vectors.
    held = {r["file"]: r["n"] for r in files.groupBy("file").agg(F.count("*").alias("n")).collect()}
    sizes = index.sparkSession.createDataFrame(list(held.items()), "file long, n long")
    probed = asked.mapInArrow(probing, schema)
    asks = probed.groupBy("file").agg(F.count("*").alias("m"))
    grid = F.broadcast(sizes.join(asks, "file").select(
        "file", F.ceil(F.col("n") / BLOCK_VECTORS).alias("rows"), F.ceil(F.col("m") / BLOCK_QUERIES).alias("cols")))

    def part(n: str, seed: int):
        return F.pmod(F.xxhash64(F.lit(seed), "id"), F.col(n)).alias(n)

    def each(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias(n)

    left = files.join(grid, "file").select("file", part("rows", 1), "cols", "id", "v").select("file", "rows", each("cols"), "id", "v")
    right = probed.join(grid, "file").select("file", "rows", part("cols", 2), "id", "v").select("file", each("rows"), "cols", "id", "v")

    def measure(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            return pa.table({"query_id": b["id"].slice(0, 0), "vec_id": a["id"].slice(0, 0), "score": pa.array([], pa.float64())})
        ids = a["id"].to_numpy()
        repeats = int(np.unique(ids, return_counts=True)[1].max())  # so many rows of one id may stand before the next
        found = top_of_block(_matrix(b["v"]), b["id"].to_numpy(), _matrix(a["v"]), ids, k * repeats)
        return pa.table({"query_id": pa.array(found[0], b["id"].type), "vec_id": pa.array(found[1], a["id"].type), "score": pa.array(found[2], pa.float64())})

    keys = ["file", "rows", "cols"]
    right = right.toDF(*right.columns)  # columns of its own, for the grouping below
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(measure, f"query_id {kind}, vec_id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    v = F.col(vector_col)
    if rows.schema[vector_col].dataType.simpleString() != "array<float>":
        v = v.cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return (rows.select(F.col(id_col).alias("id"), v.alias("v"))
            .where(F.col("id").isNotNull() & F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _axes(x: np.ndarray) -> int:
    return 2 << max(0, x.shape[1] - 1).bit_length()


def _rows(file: np.ndarray, ids: pa.Array, v: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(file.astype(np.int64)), ids, v], ["file", "id", "v"])
