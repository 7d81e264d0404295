"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectual.llm.common import WORD

CAPACITIES = (512, 1024, 2048, 4096, 8192)
BUFFER_WORDS = 4_000_000


def training_cost(capacity: int) -> float:
    """Relative cost of training on one sequence: a fixed part, its words, and attention between them."""
    return 16 + capacity + capacity * capacity / 65_536


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
             cost: Callable[[int], float] = training_cost) -> tuple[list[int], list[int]]:
    """Bin of every item and final capacity of every bin.

    Items go from the longest to the shortest, each into the open bin with the
    least room that takes it.  If none does, the bin opened is of the capacity
    with the least ``cost`` per word it can be expected to hold: the item and
    what the shorter items still to come can fill.  At the
    end every bin shrinks to the smallest capacity that takes its contents.
    No item may exceed the largest capacity.
    """
    sizes = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    rising = [lengths[i] for i in reversed(order)]
    below = [0, *accumulate(rising)]
    where, used, room = [0] * len(lengths), [], []  # room: sorted (room left, bin)
    for k, i in enumerate(order):
        need = lengths[i]
        j = bisect_left(room, (need, -1))
        if j < len(room):
            left, b = room.pop(j)
        else:
            to_come = len(order) - k - 1

            def per_word(c: int, need: int = need, to_come: int = to_come) -> float:
                fill = below[min(to_come, bisect_right(rising, c - need))]
                return cost(c) / (need + min(fill, c - need))

            left, b = min((c for c in sizes if c >= need), key=per_word), len(used)
            used.append(0)
        where[i] = b
        used[b] += need
        if left > need:
            insort(room, (left - need, b))
    return where, [sizes[bisect_left(sizes, u)] for u in used]


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacities: Sequence[int] = CAPACITIES,
         cost: Callable[[int], float] = training_cost, buffer_words: int = BUFFER_WORDS, with_text: bool = False) -> DataFrame:
    """Place of every document in the packed sequences.

    Returns a row per piece: ``id_col``, ``piece`` (from 0), ``first_word`` and
    ``n_words`` of the piece in its document, ``sequence_id``, ``capacity``,
    ``first_slot`` (the piece's offset in its sequence) and, if asked for,
    ``text``.  A document longer than the largest capacity is cut into full
    pieces, each a sequence of its own, and a rest that is packed.  A document
    without words (null, empty) gets one row with no sequence.  Rows that repeat
    an id are packed like others.

    Each task packs what it reads, ``buffer_words`` at a time, so nothing is
    shuffled and memory is bounded.  A buffer holds hundreds of sequences and
    wastes space only in its last few.  Sequence ids hold the number of the
    task's partition and so agree when a lost task runs again.
    """
    top = max(capacities)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, n_bins = TaskContext.get().partitionId() << 33, 0

        def flush(rows: list, items: list) -> pa.RecordBatch:
            nonlocal n_bins
            where, sizes = best_fit([rows[i][3] for i in items], capacities, cost)
            slots = [0] * len(sizes)
            for i, b in zip(items, where, strict=True):
                rows[i][4:7] = base + n_bins + b, sizes[b], slots[b]
                slots[b] += rows[i][3]
            n_bins += len(sizes)
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

        rows, items, held, arrow = [], [], 0, None
        for batch in batches:
            if arrow is None:
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
                arrow = pa.schema([("id", batch.schema.field(0).type), *zip(_FIELDS, kinds, strict=True)][: 7 + with_text])
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                n = len(text.encode().split())
                cuts = [(a, min(n, a + top)) for a in range(0, n, top)] or [(0, 0)]
                texts = _pieces(text, cuts) if with_text else [None] * len(cuts)
                for piece, ((a, z), part) in enumerate(zip(cuts, texts, strict=True)):
                    row = [key, piece, a, z - a, None, None, None, part][: 7 + with_text]
                    if z - a == top:
                        row[4:7] = base + n_bins, top, 0
                        n_bins += 1
                    elif n:
                        items.append(len(rows))
                    rows.append(row)
                held += n
                if held >= buffer_words or len(rows) >= 100_000:
                    yield flush(rows, items)
                    rows, items, held = [], [], 0
        if rows:
            yield flush(rows, items)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = (f"id {source.schema['id'].dataType.simpleString()}, piece int, first_word long, n_words long, "
              "sequence_id long, capacity int, first_slot int" + ", text string" * with_text)
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


_FIELDS = ("piece", "first_word", "n_words", "sequence_id", "capacity", "first_slot", "text")
_WORD = re.compile(WORD)


def _pieces(text: str, cuts: list[tuple[int, int]]) -> list[str]:
    """The text cut before the first word of each piece after the first."""
    if len(cuts) == 1:
        return [text]
    starts, at = {a for a, _ in cuts[1:]}, [0]
    at += [m.start() for i, m in enumerate(_WORD.finditer(text)) if i in starts]
    return [text[a:z] for a, z in zip(at, [*at[1:], None], strict=True)]
