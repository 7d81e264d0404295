"""Quality rules for documents: repetition counts and bands of compressibility."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Band(NamedTuple):
    """Compression ratios (plain bytes per compressed byte) that a text of this length may have."""

    min_bytes: int
    lowest: float
    highest: float


#: Prose compresses by 1.5 to 3, the more the longer it is.  Encoded or encrypted data hardly
#: compresses at all, and repeated phrases or markup compress far better than prose.  Below
#: 200 bytes the format's own overhead hides the difference.
WHOLE_BANDS = (Band(200, 1.1, 4.0), Band(1_000, 1.3, 5.0), Band(10_000, 1.5, 6.5), Band(100_000, 1.6, 8.0))
CHUNK_BYTES = 4096
#: For one chunk; a text fails if more than ``MAX_BAD_CHUNKS`` of its chunks are outside.
CHUNK_BAND = Band(CHUNK_BYTES, 1.25, 5.5)
MAX_BAD_CHUNKS = 0.3

MIN_WORDS = 20
WINDOW = 8
MAX_REPEAT_PERCENT = 30

_FIELDS = [("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
           ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("ratio", pa.float64()),
           ("bad_chunks", pa.float64()), ("kept", pa.bool_())]
_STRUCT = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
           "base_failed:boolean,ratio:double,bad_chunks:double,kept:boolean>")
_SPACE = b" \t\n\r\x0b\x0c"


def repeated_window_words(words: Sequence[bytes], window: int = WINDOW) -> int:
    """Number of words that lie in a run of ``window`` words found twice or more, the first included.

    Runs are compared exactly: words are numbered, then pairs of numbers, then
    pairs of those, each doubling the length of the run a number stands for.
    """
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return 0
    span = 1
    while span < window:
        step = min(span, window - span)
        codes = np.unique(codes[:-step] * (codes.max() + 1) + codes[step:], return_inverse=True)[1]
        span += step
    repeated = np.bincount(codes)[codes] > 1
    if not repeated.any():
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    edge[:n] += repeated
    edge[window : window + n] -= repeated
    return int((np.cumsum(edge[:-1]) > 0).sum())


def _outside(ratio: float, band: Band) -> bool:
    return not band.lowest <= ratio <= band.highest


def judge(text: str | None, packer: zstandard.ZstdCompressor, bands: Sequence[Band] = WHOLE_BANDS,
          chunk_band: Band = CHUNK_BAND, max_bad_chunks: float = MAX_BAD_CHUNKS) -> tuple:
    """Counts and verdict of one text, in the order of the columns of ``quality_rules``."""
    raw = (text or "").encode()
    words = raw.split()
    repeat = repeated_window_words(words)
    n = len(words)
    chars = len(text or "") - sum(raw.count(c) for c in (b" ", b"\t", b"\n", b"\r", b"\x0b", b"\x0c"))
    symbols = sum(raw.count(c) for c in (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"))
    lines = [x for x in raw.split(b"\n") if x.strip(_SPACE)]
    failed = n < MIN_WORDS or 100 * repeat > MAX_REPEAT_PERCENT * n
    ratio = len(raw) / len(packer.compress(raw)) if raw else None
    band = max((b for b in bands if b.min_bytes <= len(raw)), default=None)
    chunks = [raw[i : i + chunk_band.min_bytes] for i in range(0, len(raw) - chunk_band.min_bytes + 1, chunk_band.min_bytes)]
    if len(raw) > chunk_band.min_bytes and len(raw) % chunk_band.min_bytes:
        chunks.append(raw[-chunk_band.min_bytes :])  # what is left behind the whole chunks
    bad = sum(_outside(len(c) / len(packer.compress(c)), chunk_band) for c in chunks) / len(chunks) if chunks else 0.0
    kept = not (failed or band is not None and _outside(ratio, band) or bad > max_bad_chunks)
    return n, chars, symbols, len(lines) - len(set(lines)), repeat, failed, ratio, bad, kept


def quality_rules(docs: DataFrame, text_col: str = "text", level: int = 3, bands: Sequence[Band] = WHOLE_BANDS,
                  chunk_band: Band = CHUNK_BAND, max_bad_chunks: float = MAX_BAD_CHUNKS) -> DataFrame:
    """Every row of ``docs`` with a struct ``quality`` of counts and verdicts.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in a run of eight that occurs again),
    ``base_failed`` (under 20 words, or over 30 % of the words repeated),
    ``ratio`` (zstandard, whole text; null if empty), ``bad_chunks`` (share of
    the 4 KB chunks outside their band, the last one up to the end) and ``kept``.

    A text is kept if it passes the counts, its ratio lies in the band for its
    length, and few of its chunks are outside theirs.  The chunks find long
    repetitive or encoded stretches that the rest of a text hides.  Null and
    empty texts have no words and are not kept.  Each text is judged alone, in
    one pass and without a shuffle.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]  # columns of any name, repeated or clashing ones too
    rows = docs.toDF(*names)
    at = [c.lower() for c in docs.columns].index(text_col.lower())
    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, docs.schema, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=level)
        for b in batches:
            found = [judge(t.as_py(), packer, bands, chunk_band, max_bad_chunks) for t in b.column(at)]
            parts = [pa.array([f[i] for f in found], kind) for i, (_, kind) in enumerate(_FIELDS)]
            quality = pa.StructArray.from_arrays(parts, [name for name, _ in _FIELDS])
            yield pa.RecordBatch.from_arrays([*b.columns, quality], [*names, "quality"])

    judged = rows.mapInArrow(run, f"{schema}, quality {_STRUCT}")
    return judged.toDF(*docs.columns, "quality")


def quality_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the fields of ``quality`` as columns."""
    return quality_rules(docs.select(F.col(id_col), F.col(text_col)), text_col).select(id_col, "quality.*")
