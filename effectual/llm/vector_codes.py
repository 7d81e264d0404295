"""Short codes for vectors: each part of a vector is replaced by the nearest entry of its codebook."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are compared as whole numbers of 1/256, up to this size.
SCALE, MOST = 256, 1 << 24


class Codebook:
    """Entries for one part of the vectors, each with all entries sorted by their distance from it."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, 1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every row and its squared distance, ties to the lower entry, by Orchard's search.

        A row walks along the list of its best entry so far.  A nearer entry takes over, and the row goes on with that one's
        list; entries that it has met are not measured again.  An entry further from the best one than twice the row's
        own distance can't be nearer to the row, and neither can all that follow in the list: there the row is done.
        """
        n, k = len(x), len(self.entries)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        best, step = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = ((x - self.entries[0]) ** 2).sum(1)
        met = np.zeros((n, k), bool)
        met[:, 0] = True
        live = np.arange(n)
        while len(live):
            at = best[live], step[live]
            near = self.lists[at]
            reach = self.gaps[at] <= 4 * distance[live]
            live, near = live[reach], near[reach]
            step[live] += 1
            new = ~met[live, near]
            rows, entry = live[new], near[new]
            met[rows, entry] = True
            found = ((x[rows] - self.entries[entry]) ** 2).sum(1)
            better = (found < distance[rows]) | ((found == distance[rows]) & (entry < best[rows]))
            rows = rows[better]
            best[rows], distance[rows], step[rows] = entry[better], found[better], 0
            live = live[step[live] < k]
        return best, distance


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components; false for null."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False))), F.lit(False))


def _scaled(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Whole-number components by (part, row, position); short vectors and the last part are filled with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = np.floor(np.clip(np.asarray(column.flatten(), np.float64) * SCALE, -MOST, MOST)).astype(np.int64)
    x = np.zeros((len(column), parts * width), np.int64)
    x[np.arange(parts * width) < sizes[:, None]] = flat
    return x.reshape(len(x), parts, width).transpose(1, 0, 2)


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2) -> list[Codebook]:
    """One codebook for each of ``parts`` equal parts of the vectors, by k-means over all rows in whole numbers.

    It starts with the parts of the vectors with the ``entries`` smallest ids.  In each round every part goes to its nearest entry, and
    each entry that got any becomes their mean, rounded down.  Tasks send one sum per entry; the driver holds the codebooks alone.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    first = rows.select(id_col, F.col(vector_col).cast("array<double>").alias("v")).orderBy(id_col, "v").limit(entries).collect()
    length = rows.agg(F.max(F.size(vector_col))).first()[0] or 0
    width = -(-length // parts)
    start = _scaled(pa.array([r["v"] for r in first], pa.list_(pa.float64())), parts, width)
    books = [Codebook(b) for b in start]
    for _ in range(rounds if first else 0):
        sums = _sums(rows.select(F.col(vector_col).cast("array<double>").alias("v")), books, width)
        moved = [b.entries.copy() for b in books]
        for r in sums:
            moved[r["part"]][r["entry"]] = [s // r["n"] for s in r["sums"]]
        books = [Codebook(b) for b in moved]
    return books


def _sums(rows: DataFrame, books: list[Codebook], width: int) -> list:
    """Number of parts nearest to each entry, and their sum, over all rows."""
    parts, k = len(books), len(books[0].entries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros((parts, k), np.int64), np.zeros((parts, k, width), np.int64)
        for b in batches:
            for p, (book, x) in enumerate(zip(books, _scaled(b.column(0), parts, width), strict=True)):
                at, _ = book.nearest(x)
                n[p] += np.bincount(at, minlength=k)
                for j in range(width):
                    total[p, :, j] += np.bincount(at, x[:, j], k).astype(np.int64)  # below 2^53, so exact
        part, entry = np.nonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(n[part, entry]), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))],
                                         ["part", "entry", "n", "sums"])

    found = rows.mapInArrow(run, "part long, entry long, n long, sums array<long>")
    sums = F.array(*[F.sum(F.col("sums")[j]) for j in range(width)])
    return found.groupBy("part", "entry").agg(F.sum("n").alias("n"), sums.alias("sums")).collect()


def encode(vectors: DataFrame, books: list[Codebook], vector_col: str = "embedding") -> DataFrame:
    """Every usable row of ``vectors`` with a struct ``compressed`` of its ``code`` and ``error``.

    ``code`` has two hexadecimal digits per part, the number of its nearest entry; ``error`` is the squared distance between the vector and what
    the code stands for, in units of 1/256.  Rows whose vector is null, or holds a null or non-finite component, are left out.  Components are clipped at
    65,536 in size.  Vectors shorter than the longest one that the codebooks were fitted on are filled with zeros, longer ones cut.  An input column
    ``compressed`` keeps its place before the new one.
    """
    names = [f"c{i}" for i in range(len(vectors.columns))]
    at = [c.lower() for c in vectors.columns].index(vector_col.lower())
    rows = vectors.toDF(*names).where(usable(F.col(names[at])))
    parts, width = len(books), books[0].entries.shape[1]
    short = F.slice(F.col(names[at]).cast("array<double>"), 1, max(1, parts * width)).alias("v")
    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, vectors.schema, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            code, error = np.empty((b.num_rows, parts), np.uint8), np.zeros(b.num_rows, np.int64)
            for p, (book, x) in enumerate(zip(books, _scaled(b.column(b.num_columns - 1), parts, width), strict=True)):
                code[:, p], distance = book.nearest(x)
                error += distance
            found = pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in code], pa.string()), pa.array(error)], ["code", "error"])
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], found], [*names, "compressed"])

    coded = rows.select(*names, short).mapInArrow(run, f"{schema}, compressed struct<code:string,error:long>")
    return coded.toDF(*vectors.columns, "compressed")


def fingerprint(books: list[Codebook]) -> str:
    """SHA-256 of all entries' components by part, entry and position, comma-joined."""
    return sha256(",".join(str(x) for b in books for x in b.entries.ravel().tolist()).encode()).hexdigest()
