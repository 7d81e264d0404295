"""Model-sized sums over unit rows: the shared engine of every estimator.

Each estimator here needs sums such as X'WX, X'W(y - mu) or per-time risk-set
moments.  Those sums are built per partition with NumPy over Arrow batches
(``mapInArrow``), one partial vector per group key and partition, and merged
on Spark with ``Summarizer.sum``, a JVM aggregate with map-side combine.  Only
the merged, model-sized vectors (one per group key) reach the driver.

Wide SQL aggregates (hundreds of ``sum`` columns) are avoided on purpose: they
fall out of whole-stage code generation and run orders of magnitude slower
than a BLAS product per batch.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# fn(key tuple, columns as NumPy arrays) -> 1-D partial sum of fixed width.
BlockFn = Callable[[tuple, dict], np.ndarray]

#: Column of ``packed_rows`` with the rows of a key.
PACKED = "packed_rows"
_ROWS_PER_PACK = 50_000
#: Up to so many keys, comparing every row with each is faster than grouping.
_FEW_KEYS = 64


def _matrix(col: pa.Array, n: int) -> np.ndarray:
    """Arrow list<double> column -> (n, p) float array.

    Rows of different lengths (vectors of models of different widths in one
    batch) give a 1-D object array of row vectors instead; ``_take`` stacks
    them once rows are split by key, where the width is uniform.
    """
    if n == 0:
        return np.zeros((0, 0))
    flat = np.asarray(col.flatten().to_numpy(zero_copy_only=False), dtype=float)
    if flat.size % n == 0:
        lengths = np.diff(np.asarray(col.offsets.to_numpy(zero_copy_only=False)))
        if np.all(lengths == flat.size // n):
            return flat.reshape(n, -1)
    off = np.asarray(col.offsets.to_numpy(zero_copy_only=False)) - col.offsets[0].as_py()
    rows = np.empty(n, dtype=object)
    for i in range(n):
        rows[i] = flat[off[i]:off[i + 1]]
    return rows


def _take(v: np.ndarray, idx) -> np.ndarray:
    sub = v[idx]
    if sub.dtype == object and sub.ndim == 1:
        return np.vstack(list(sub)) if len(sub) else np.zeros((0, 0))
    return sub


def _columns(batch: pa.RecordBatch, names: Sequence[str], arrays: Sequence[str]) -> dict:
    out = {}
    n = batch.num_rows
    for nm in names:
        col = batch.column(batch.schema.get_field_index(nm))
        if nm in arrays:
            out[nm] = _matrix(col, n)
        else:
            out[nm] = col.to_numpy(zero_copy_only=False)
    return out


def _by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> dict:
    """{key tuple: positions of its rows}."""
    first = batch.column(batch.schema.get_field_index(keys[0]))
    if len(keys) == 1 and not pa.types.is_floating(first.type):
        coded = first.dictionary_encode("encode")
        if len(coded.dictionary) <= _FEW_KEYS:
            codes = coded.indices.to_numpy(zero_copy_only=False)
            return {(v,): np.flatnonzero(codes == i) for i, v in enumerate(coded.dictionary.to_pylist())}
    return _by_frame(batch, keys)


def _by_frame(batch: pa.RecordBatch, keys: Sequence[str]) -> dict:
    frame = pd.DataFrame({k: batch.column(batch.schema.get_field_index(k)).to_pandas() for k in keys})
    found = frame.groupby(list(keys), sort=False, dropna=False).indices
    return {tuple(None if _isnull(x) else _py(x) for x in (kv if isinstance(kv, tuple) else (kv,))): idx for kv, idx in found.items()}


def _pack(columns: dict) -> bytes:
    """Columns of numbers as bytes; those of small whole numbers take a byte a value, all others keep their eight."""
    parts = []
    for name, values in columns.items():
        for j, v in enumerate(values.T if values.ndim == 2 else [values]):
            v = np.asarray(v, dtype=float)
            with np.errstate(invalid="ignore"):
                short = v.astype(np.int8)
            parts.append((name, values.ndim, j, (short if np.array_equal(short, v) else v).tobytes()))
    return pickle.dumps((len(next(iter(columns.values()))), parts), protocol=5)


def unpack_rows(data: bytes) -> dict:
    n, parts = pickle.loads(data)
    widths = Counter(name for name, *_ in parts)
    # Columns lie one after the other, so that models take theirs without touching every row.
    out = {name: np.empty((widths[name], n)).T if ndim == 2 else np.empty(n) for name, ndim, *_ in parts}
    for name, ndim, j, raw in parts:
        values = np.frombuffer(raw, dtype=np.int8 if len(raw) == n else float)
        if ndim == 2:
            out[name][:, j] = values
        else:
            out[name][:] = values
    return out


def packed_rows(df: DataFrame, keys: Sequence[str], inputs: Sequence[str], arrays: Sequence[str] = ("x",),
                order: Sequence[str] = ()) -> DataFrame:
    """The numbers ``inputs`` of many rows of a key in one value, sorted by the inputs ``order``: (keys..., packed_rows).

    For estimators that read the same rows again and again: ``collect_sums`` takes the result in place of ``df``, and a row of
    indicators takes a small part of the room and time.
    """
    keys, inputs = list(keys), list(inputs)
    src = df.select(*keys, *inputs)
    fields = [src.schema[k] for k in keys]

    def packs(batches):
        whole = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        columns = _columns(whole, inputs, set(arrays))
        found = _by_key(whole, keys)
        if order:
            found = {kv: idx[np.lexsort([columns[c][idx] for c in reversed(order)])] for kv, idx in found.items()}
        out = [pa.array([kv[j] for kv in found], type=_arrow_type(f.dataType)) for j, f in enumerate(fields)]
        out.append(pa.array([_pack({c: _take(v, idx) for c, v in columns.items()}) for idx in found.values()], type=pa.binary()))
        return pa.RecordBatch.from_arrays(out, names=[*keys, PACKED])

    def run(batches):
        held, n = [], 0
        for b in batches:
            if b.num_rows:
                held.append(b)
                n += b.num_rows
            if n >= _ROWS_PER_PACK:
                yield packs(held)
                held, n = [], 0
        if held:
            yield packs(held)

    return src.mapInArrow(run, T.StructType([*fields, T.StructField(PACKED, T.BinaryType())]))


def partial_sums(
    df: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    fn: BlockFn,
    arrays: Sequence[str] = ("x",),
) -> DataFrame:
    """Per-partition sums of ``fn`` over the rows of each key: (keys..., v).

    ``df`` may come from ``packed_rows`` with the same keys.
    """
    keys = list(keys)
    names = [c for c in inputs if c not in keys]
    packed = PACKED in df.columns
    src = df.select(*keys, *([PACKED] if packed else names))
    key_fields = [src.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField("v", T.ArrayType(T.DoubleType(), False))])
    arr = set(arrays)

    def blocks(batch):
        """(key tuple, columns) of the batch's rows."""
        if packed:
            of = zip(*[batch.column(j).to_pylist() for j in range(len(keys))]) if keys else [()] * batch.num_rows
            for kv, data in zip(of, batch.column(len(keys))):
                yield kv, unpack_rows(data.as_buffer())
            return
        cols = _columns(batch, names, arr)
        if not keys:
            yield (), cols
            return
        for kv, idx in _by_key(batch, keys).items():
            yield kv, {c: _take(v, idx) for c, v in cols.items()}

    def run(batches):
        acc: dict = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            for kv, sub in blocks(b):
                part = np.asarray(fn(kv, sub), dtype=float)
                if kv in acc:
                    acc[kv] += part
                else:
                    acc[kv] = part.copy()
        if not acc:
            return
        kvs = list(acc.keys())
        out = [pa.array([kv[j] for kv in kvs], type=_arrow_type(key_fields[j].dataType))
               for j in range(len(keys))]
        out.append(pa.array([acc[kv].tolist() for kv in kvs], type=pa.list_(pa.float64())))
        yield pa.RecordBatch.from_arrays(out, schema=_arrow_schema(schema))

    return src.mapInArrow(run, schema)


def _isnull(x) -> bool:
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def _py(x):
    return x.item() if hasattr(x, "item") else x


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.StringType: pa.string(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(), T.BooleanType: pa.bool_(), T.DateType: pa.date32(),
        T.ShortType: pa.int16(), T.ByteType: pa.int8(),
    }
    for k, v in mapping.items():
        if isinstance(dt, k):
            return v
    raise TypeError(f"unsupported key type {dt}")


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            fields.append(pa.field(f.name, pa.list_(pa.float64()), nullable=False))
        else:
            fields.append(pa.field(f.name, _arrow_type(f.dataType), nullable=True))
    return pa.schema(fields)


def reduce_sums(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial vectors per key on Spark: (keys..., v)."""
    agg = vector_to_array(Summarizer.sum(array_to_vector(F.col("v")))).alias("v")
    if keys:
        return partials.groupBy(*keys).agg(agg)
    return partials.agg(agg)


def cluster_sums(rows: DataFrame, keys: Sequence[str], width: int, column: str = "v") -> DataFrame:
    """(keys..., column): element-wise sums of vectors for very many keys, such as clusters; shorter vectors end in nulls.

    Spark keeps plain sums in a hash table; for sums of vectors (``reduce_sums``) it sorts the rows as soon as the keys are many.
    """
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.get(column, F.lit(i))) for i in range(width)]).alias(column))


def collect_sums(
    df: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[str],
    fn: BlockFn,
    arrays: Sequence[str] = ("x",),
) -> dict:
    """Driver dict {key tuple: summed vector}; size is keys x model width."""
    red = reduce_sums(partial_sums(df, keys, inputs, fn, arrays), keys)
    out = {}
    for r in red.collect():
        out[tuple(r[k] for k in keys)] = np.asarray(r["v"], dtype=float)
    return out


def map_rows(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[str],
    fn: Callable[[dict], dict],
    out_fields: Sequence[T.StructField],
    arrays: Sequence[str] = ("x",),
) -> DataFrame:
    """Row-wise NumPy transform: keep columns plus new columns from ``fn``."""
    keep = list(keep)
    inputs = list(inputs)
    names = list(dict.fromkeys(keep + inputs))
    src = df.select(*names)
    schema = T.StructType([src.schema[k] for k in keep] + list(out_fields))
    arr = set(arrays)
    in_only = [c for c in inputs]

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            cols = _columns(b, in_only, arr)
            new = fn(cols)
            out = [b.column(b.schema.get_field_index(k)) for k in keep]
            for f in out_fields:
                v = new[f.name]
                if isinstance(f.dataType, T.ArrayType):
                    v = np.asarray(v, dtype=float)
                    ends = np.arange(len(v) + 1, dtype=np.int32) * np.int32(v.shape[1])
                    out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(v.ravel())))
                else:
                    out.append(pa.array(np.asarray(v), type=_arrow_type(f.dataType)))
            yield pa.RecordBatch.from_arrays(out, names=[*keep, *[f.name for f in out_fields]])

    return src.mapInArrow(run, schema)


def tri_width(p: int) -> int:
    return p * (p + 1) // 2


def unpack_sym(v: np.ndarray, p: int) -> np.ndarray:
    """Upper-triangle vector -> full symmetric (p, p) matrix."""
    m = np.zeros((p, p))
    iu = np.triu_indices(p)
    m[iu] = v
    m[(iu[1], iu[0])] = v
    return m


def weighted_gram(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Upper triangle of X' diag(w) X as a flat vector."""
    g = x.T @ (x * w[:, None])
    return g[np.triu_indices(x.shape[1])]
