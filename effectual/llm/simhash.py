"""Near-duplicate documents by SimHash, found through an index over fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectual.llm.common import cut
from effectual.llm.components import connected_components

SEED = 42
#: Hashes whose bits are counted at a time, so that very long texts need little memory.
_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a text as a signed number; 0 for a text without words.

    A-Z are lower-cased and shingles of ``words`` words, repeats included, are
    hashed with XXH64; a shorter text is one shingle.  A bit is set if it is set
    in more than half of the hashes.
    """
    parts = (text or "").encode().lower().split()  # bytes: ASCII letters and ASCII white space only
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.concatenate(([0], ends[:-1]))
    k = min(words, len(parts))
    starts, ends, n = starts[: len(parts) - k + 1], ends[k - 1 :] - 1, len(parts) - k + 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, _BLOCK):
        s, e = starts[i : i + _BLOCK].tolist(), ends[i : i + _BLOCK].tolist()
        h = np.fromiter((digest(line[a:b], SEED) for a, b in zip(s, e, strict=True)), np.uint64, len(s))
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id_col`` and ``simhash`` (long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([fingerprint(t.as_py(), words) for t in b.column(1)], pa.int64())],
                ["id", "simhash"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, simhash long").withColumnRenamed("id", id_col)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Group of near-duplicates of every document.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` (0 to 3) bits.  Returns one row per document: ``id_col``,
    ``simhash`` and ``component_id``, the smallest id that links lead to.
    Documents without words share the fingerprint 0 and are linked like any
    others.  Rows that repeat an id get a row each.  A row without an id gets a
    fingerprint, but links nothing and has no component.
    """
    prints = cut(fingerprints(docs, id_col, text_col, words))
    # Exact copies meet here, after a partial aggregation; only distinct fingerprints are indexed.
    nodes = prints.where(F.col(id_col).isNotNull()).groupBy("simhash").agg(F.min(id_col).alias("node"))
    groups = connected_components(similar_fingerprints(nodes, max_bits))
    found = (nodes.join(groups, "node", "left")
             .select("simhash", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(found, "simhash", "left")
            .select(id_col, "simhash", F.when(F.col(id_col).isNotNull(), F.col("component_id")).alias("component_id")))


def similar_fingerprints(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``src``, ``dst``) that connect all ``node`` whose ``simhash`` are within ``max_bits``.

    An inverted index lists fingerprints under the bytes they hold at given
    positions.  Fingerprints with at most three different bits share at least
    five of their eight positional bytes, and so meet in at least one list of
    every family of four-position keys that leaves room for any three
    differing bytes; fourteen such keys suffice.  A list of one byte position
    alone would hold 1/256 of the corpus; one of four positions holds hardly
    more than true neighbours.  Inside a list, the shared positional bytes of a
    pair are tallied, pairs below the guaranteed number are dropped and the
    rest are verified on their bits.

    A list returns a spanning forest of its links rather than every pair, so a
    large group of near copies gives as many links as it has members.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("simhash").bitwiseAND(F.lit(m))) for i, m in enumerate(_masks())])
    lists = (nodes.select("simhash", "node", F.explode(keys).alias("key"))
             .groupBy("key").agg(F.collect_list("simhash").alias("simhash"), F.collect_list("node").alias("node"))
             .where(F.size("node") > 1).select("simhash", "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            src, dst = [], []
            for prints, ids in zip(b.column(0), b.column(1), strict=True):
                ids = ids.values
                a, c = _forest(np.asarray(prints.values).view(np.uint64), max_bits)
                src.append(ids.take(pa.array(a, pa.int64())))
                dst.append(ids.take(pa.array(c, pa.int64())))
            if src:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(src), pa.concat_arrays(dst)], ["src", "dst"])

    kind = nodes.schema["node"].dataType.simpleString()
    return lists.mapInArrow(run, f"src {kind}, dst {kind}")


def _masks() -> list[int]:
    """Byte masks of the fourteen four-position keys, as signed numbers.

    The blocks of the Steiner system S(3, 4, 8): any three of the eight
    positions lie in exactly one block, and the complement of a block is a block.
    """
    blocks = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
    masks = [sum(0xFF << 8 * i for i in c) for c in blocks]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Positions of the two ends of links that connect what is within ``max_bits`` of each other.

    Walks from fingerprint to fingerprint and compares each with those not yet
    reached; a dense group is used up after a few steps.
    """
    shared = 8 - max_bits
    rest, todo, src, dst = np.arange(1, len(prints)), [0], [], []
    while len(rest):
        if not todo:
            todo, rest = [int(rest[0])], rest[1:]
            continue
        i = todo.pop()
        differ = prints[rest] ^ prints[i]
        tally = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        near = (tally >= shared) & (np.bitwise_count(differ) <= max_bits)
        found = rest[near].tolist()
        src += [i] * len(found)
        dst += found
        todo += found
        rest = rest[~near]
    return src, dst


def hex_fingerprint(simhash: Column) -> Column:
    return F.lower(F.lpad(F.hex(simhash), 16, "0"))
