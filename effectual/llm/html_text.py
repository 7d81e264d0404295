"""Main text of web pages: every leaf block is labelled with the whole page in view."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_DIMS, WORD_DIMS, HIDDEN = 192, 32, 16
#: Blocks of padded pages that are labelled at a time.
BATCH_BLOCKS = 20_000

_PART = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+[^>]*+)>|<[!?][^>]*>|([^<]++|<)", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is read up to their end tag, whatever it holds, and is no text of the page.
_RAW = {"script", "style", "title", "noscript", "textarea", "iframe"}
#: Elements that hide what they hold if they are closed.
_HIDDEN = {"template", "select", "svg", "math", "object"}
_HIDDEN_TAG = re.compile(r"<(/?)(template|select|svg|math|object)\b[^<>]*?(/?)>", re.I)
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
              "strike strong sub sup time tt u var wbr input".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a start tag ends if they have no end tag, and the elements that it does not look beyond.
_ENDS = {"li": (("li",), ("ul", "ol", "menu")), "tr": (("tr",), ("table", "tbody", "thead", "tfoot")), "option": (("option",), ("select",)),
         **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))), **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
         **dict.fromkeys(("tbody", "thead", "tfoot"), (("tbody", "thead", "tfoot"), ("table",)))}


class _Slots(dict):
    """Hashed position of a token, with its sign in the lowest bit; keeps the tokens seen last."""

    def __init__(self, dims: int) -> None:
        super().__init__()
        self.dims = dims

    def __missing__(self, token: str) -> int:
        if len(self) > 300_000:
            self.clear()
        slot = self[token] = crc32(token.encode()) % (2 * self.dims)
        return slot

    def count(self, tokens: Sequence[str]) -> np.ndarray:
        n = np.bincount(np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens)), minlength=2 * self.dims)
        return n[::2] - n[1::2]

    def add(self, counts: np.ndarray, tokens: Sequence[str]) -> np.ndarray:
        counts = counts.copy()
        for slot in map(self.__getitem__, tokens):
            counts[slot >> 1] += 1 - 2 * (slot & 1)
        return counts


_PATH_SLOTS, _WORD_SLOTS = _Slots(PATH_DIMS), _Slots(WORD_DIMS)


class _Element:
    """An open element: its names, the name and place of the nearest block-level element, and whether its text shows."""

    __slots__ = ("tag", "names", "block", "block_at", "hidden", "path")

    def __init__(self, tag: str, names: tuple[str, ...], above: _Element | None, at: int, hidden: bool) -> None:
        self.tag, self.names, self.path = tag, names, None
        self.hidden = hidden or above is not None and above.hidden
        self.block, self.block_at = (above.block, above.block_at) if tag in _INLINE and above else ("^", -1) if tag in _INLINE else (f"^{names[-1]}", at)


class _Stack(list):
    """Open elements, with the places of each tag, so that none is searched for."""

    def __init__(self) -> None:
        self.places: dict[str, list[int]] = {}

    def nearest(self, tags: Sequence[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def open(self, tag: str, names: tuple[str, ...], hidden: bool) -> None:
        self.places.setdefault(tag, []).append(len(self))
        self.append(_Element(tag, names, self[-1] if self else None, len(self), hidden))

    def close(self, at: int) -> None:
        for e in self[at:]:
            self.places[e.tag].pop()
        del self[at:]

    def path(self) -> np.ndarray:
        """Hashed names of all open elements, and of the nearest block-level one once more; each element adds its own to its parent's."""
        i = len(self)
        while i and self[i - 1].path is None:
            i -= 1
        path = self[i - 1].path if i else np.zeros(PATH_DIMS, np.float32)
        for e in self[i:]:
            path = e.path = _PATH_SLOTS.add(path, e.names)
        return _PATH_SLOTS.add(path, (self[-1].block if self else "^",))


def _unclosed(page: str) -> set[int]:
    """Places of hiding elements without an end tag of their own."""
    open_, alone = {}, set()
    for m in _HIDDEN_TAG.finditer(page):
        tag = m[2].lower()
        if m[3]:
            alone.add(m.start())
        elif not m[1]:
            open_.setdefault(tag, []).append(m.start())
        elif open_.get(tag):
            open_[tag].pop()
    return alone.union(*open_.values())


def blocks(page: str) -> list[tuple[str, np.ndarray, float]]:
    """Leaf blocks in page order: text, hashed tag path and the share of the text inside links.

    A block is the text between the boundaries of block-level elements, with character references decoded and
    white space collapsed.  The path has the tags of the open elements with their classes, ids and roles, and the nearest block-level element's last name once more.
    Unclosed and misnested tags are tolerated: a list item, table cell, row or paragraph ends at the next one, an embedded object, drawing or
    template without an end tag hides nothing, and a tag that never ends is text.  The work grows with the length of the page.
    """
    out: list[tuple[str, np.ndarray, float]] = []
    stack, text = _Stack(), []
    linked, at, last = 0, 0, page.rfind(">")
    alone, endless = _unclosed(page), set()

    def close() -> None:
        nonlocal linked
        line = " ".join("".join(text).split())
        if line:
            out.append((line, stack.path(), min(1.0, linked / len(line))))
        text.clear()
        linked = 0

    while at < len(page):
        m = _PART.match(page, at) if at <= last else None
        start, at = at, m.end() if m else len(page)
        if m is None or m[4]:
            if not (stack and stack[-1].hidden):
                piece = html.unescape(page[start:at])
                text.append(piece)
                if any(e.tag == "a" for e in stack[-6:]):
                    linked += len(piece.strip())
        elif m[2]:
            tag = m[2].lower()
            if tag == "br":
                text.append(" ")
                continue
            if tag not in _INLINE:
                close()
            if m[1]:
                if stack.places.get(tag):
                    stack.close(stack.places[tag][-1])
                continue
            if tag in _RAW and not m[3].endswith("/") and tag not in endless:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in ("script", "style"):
                    at = len(page)
                else:
                    endless.add(tag)
                continue
            if tag in _VOID or tag in _RAW or start in alone:
                continue
            if tag in _ENDS:
                ended, within = _ENDS[tag]
                if stack.nearest(ended) > stack.nearest(within):
                    stack.close(stack.nearest(ended))
            elif tag == "p" and stack and stack[stack[-1].block_at].tag == "p":
                stack.close(stack[-1].block_at)
            names = (tag,)
            if m[3]:
                for _, *values in _ATTRIBUTE.findall(m[3]):
                    names += tuple(f".{w}" for w in re.split(r"[^a-z]+", "".join(values).lower()) if w)
            stack.open(tag, names, tag in _HIDDEN)
    close()
    return out


def vectors(page: list[tuple[str, np.ndarray, float]]) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, share of links, length."""
    x = np.zeros((len(page), PATH_DIMS + WORD_DIMS + 2), np.float32)
    for row, (text, path, links) in zip(x, page, strict=True):
        words = text.lower().split()
        row[:PATH_DIMS] = path
        counts = _WORD_SLOTS.count(words)
        row[PATH_DIMS:-2] = counts / max(1.0, float(counts @ counts) ** 0.5)
        row[-2:] = links, np.log1p(len(text)) / 8
    return x


class BlockLabeller:
    """A bidirectional LSTM over the blocks of a page; a logistic output reads its state and the block itself."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {f"{d}{n}": (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32)
                        for d in "fb" for n, s in (("x", (inputs, 4 * hidden)), ("h", (hidden, 4 * hidden)))}
        for d in "fb":
            self.weights[f"{d}c"] = np.zeros(4 * hidden, np.float32)
            self.weights[f"{d}c"][hidden : 2 * hidden] = 1  # remember at first
        self.weights |= {"o": (rng.normal(size=2 * hidden) / np.sqrt(2 * hidden)).astype(np.float32), "ox": np.zeros(inputs, np.float32), "oc": np.zeros(1, np.float32)}

    @staticmethod
    def pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blocks by (step, page), which of them are real, and for each page its steps in reverse."""
        n = np.array([len(p) for p in pages])
        x = np.zeros((n.max(), len(pages), pages[0].shape[1]), np.float32)
        for i, p in enumerate(pages):
            x[: len(p), i] = p
        steps = np.arange(n.max())[:, None]
        return x, steps < n, np.where(steps < n, n - 1 - steps, steps)

    def _run(self, d: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        k, w = self.hidden, self.weights
        inputs = x @ w[f"{d}x"] + w[f"{d}c"]
        h = c = np.zeros((x.shape[1], k), np.float32)
        out, kept = np.empty((*x.shape[:2], k), np.float32), []
        for t in range(len(x)):
            z = inputs[t] + h @ w[f"{d}h"]
            gates = 1 / (1 + np.exp(-np.clip(z[:, : 3 * k], -30, 30)))  # in, forget, out
            new, before = np.tanh(z[:, 3 * k :]), (h, c)
            c = gates[:, k : 2 * k] * c + gates[:, :k] * new
            squashed = np.tanh(c)
            h = out[t] = gates[:, 2 * k :] * squashed
            kept.append((gates, new, squashed, *before))
        return out, kept

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Log odds that each block belongs to the main text."""
        x, _, back = self.pad(pages)
        cols = np.arange(x.shape[1])
        both = np.concatenate([self._run("f", x)[0], self._run("b", x[back, cols])[0][back, cols]], 2)
        logit = both @ self.weights["o"] + x @ self.weights["ox"] + self.weights["oc"]
        return [logit[: len(p), i] for i, p in enumerate(pages)]

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss, by back-propagation through time."""
        x, real, back = self.pad(pages)
        cols, k, w = np.arange(x.shape[1]), self.hidden, self.weights
        runs = {"f": (x, *self._run("f", x)), "b": (x[back, cols], *self._run("b", x[back, cols]))}
        both = np.concatenate([runs["f"][1], runs["b"][1][back, cols]], 2)
        y = np.zeros(real.shape, np.float32)
        for i, v in enumerate(labels):
            y[: len(v), i] = v
        error = (1 / (1 + np.exp(-np.clip(both @ w["o"] + x @ w["ox"] + w["oc"], -30, 30))) - y) * real / float(real.sum())
        out = {"o": np.einsum("tb,tbk->k", error, both), "ox": np.tensordot(error, x, ([0, 1], [0, 1])), "oc": error.sum(keepdims=True).reshape(1)}
        for d, part in (("f", w["o"][:k]), ("b", w["o"][k:])):
            seen, _, kept = runs[d]
            up = (error if d == "f" else error[back, cols])[:, :, None] * part
            dh = dc = np.zeros((x.shape[1], k), np.float32)
            dz = np.empty((*x.shape[:2], 4 * k), np.float32)
            out[f"{d}h"] = np.zeros_like(w[f"{d}h"])
            for t in range(len(x) - 1, -1, -1):
                gates, new, squashed, h0, c0 = kept[t]
                dh = dh + up[t]
                i, f, o = gates[:, :k], gates[:, k : 2 * k], gates[:, 2 * k :]
                dc = dc + dh * o * (1 - squashed**2)
                dz[t] = np.concatenate([dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1)
                out[f"{d}h"] += h0.T @ dz[t]
                dh, dc = dz[t] @ w[f"{d}h"].T, dc * f
            out[f"{d}x"] = np.tensordot(seen, dz, ([0, 1], [0, 1]))
            out[f"{d}c"] = dz.sum((0, 1))
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 10, batch: int = 60, rate: float = 0.01) -> BlockLabeller:
        """Adam over batches of pages of similar length."""
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        batches = [order[i : i + batch] for i in range(0, len(order), batch)]
        rng, step = np.random.default_rng(0), 0
        mean, square = ({n: np.zeros_like(v) for n, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            for b in rng.permutation(len(batches)):
                step += 1
                for n, g in self.gradients([pages[i] for i in batches[b]], [labels[i] for i in batches[b]]).items():
                    mean[n] = 0.9 * mean[n] + 0.1 * g
                    square[n] = 0.99 * square[n] + 0.01 * g * g
                    self.weights[n] -= rate * (mean[n] / (1 - 0.9**step)) / (np.sqrt(square[n] / (1 - 0.99**step)) + 1e-8)
        return self


@lru_cache(4)
def fitted_labeller(pages: int = 2000, seed: int = 11) -> BlockLabeller:
    """The labeller, trained on ``pages`` generated layouts; the same weights for the same arguments."""
    from effectual.llm.page_layouts import labelled_pages

    found = [(blocks(page), marks) for page, marks in labelled_pages(pages, seed)]
    x = [vectors(b) for b, _ in found]
    y = [np.array([text in marks for text, _, _ in b], np.float32) for b, marks in found]
    return BlockLabeller(x[0].shape[1]).fit(x, y)


def main_texts(pages: list[str | None], model: BlockLabeller) -> list[str]:
    """Main text of each page, one line per block."""
    parsed = [blocks(p or "") for p in pages]
    texts, order = [""] * len(pages), sorted((i for i, b in enumerate(parsed) if b), key=lambda i: len(parsed[i]))
    while order:
        n = max(1, BATCH_BLOCKS // len(parsed[order[-1]]))
        now, order = order[-n:], order[:-n]
        for i, s in zip(now, model.scores([vectors(parsed[i]) for i in now]), strict=True):
            texts[i] = "\n".join(text for (text, _, _), keep in zip(parsed[i], s > 0, strict=True) if keep)
    return texts


def extract_text(pages: DataFrame, html_col: str = "html", model: BlockLabeller | None = None) -> DataFrame:
    """Every row of ``pages`` with the main text of its HTML instead of ``html_col``, in a last column ``text``.

    The article without menus, headers, footers, sidebars, notices, adverts, forms and comments, one line per
    block in page order.  A bidirectional LSTM reads the blocks of the page as a sequence and decides about
    each with all of them in view.  Null and empty pages, and pages without main text, give an empty text.
    Pages are read whole and alone, in one pass and without a shuffle.
    """
    model = model or fitted_labeller()
    others = [c for c in pages.columns if c.lower() != html_col.lower()]
    rows = pages.select(*[F.col(f"`{c}`") for c in others], F.col(html_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = main_texts(b.column(b.num_columns - 1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(texts, pa.string())], names=b.schema.names)

    return rows.mapInArrow(run, rows.schema)
