"""Licence signatures, draws towards a target and vector codes against plain Python versions."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectual.llm import license_scan, queries, resampling, vector_codes

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def table(spark, scale, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet"))


def plain_words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_phrases(text):
    words = plain_words(text)
    return sorted((i, r.label) for r in license_scan.PHRASES for p in [r.pattern.split()] for i in range(len(words)) if words[i : i + len(p)] == p)


# Invented texts.
TEXTS = [None, "", " -- ", "Under the MIT License", "(under the mit license) CC-BY-NC 4.0; under the MIT licence", "cc by nc cc by nc, under\nthe\tmit license apache license version 2.0",
         "Éunder the mit license", "under the mit licenses", "Kunder x y under the ſt mit license", "cc by nc " * 3000]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrases_match_a_plain_search(spark, tmp_path, scale):
    docs = table(spark, scale, "documents")
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(-i, t) for i, t in enumerate(TEXTS, 1)], "doc_id long, text string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.license_mentions(spark, str(tmp_path)).collect()}
    rows = docs.collect()
    assert len(got) == len(rows)
    for r in rows:
        want, g = plain_phrases(r.text), got[r.doc_id]
        starts = [i for i, _ in want] or [None]
        assert (g.n_words, g.n_base, g.first_word, g.last_word) == (len(plain_words(r.text)), len(want), starts[0], starts[-1])
        assert g.base_labels == ",".join(sorted({x for _, x in want}))
        assert set(g.base_labels.split(",")) - {""} <= set(g.labels.split(",")) and (g.score > 0) == (g.labels != "")


def test_signatures_name_licences(spark):
    # Invented lines.
    lines = {"SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3"], "Released under the GNU General Public License, version 3.": ["gpl-3"],
             "GPLv2 or LGPL 2.1": ["gpl-2", "lgpl-2.1"], "see https://www.apache.org/licenses/LICENSE-2.0 for it": ["apache-2"], "This is under the Foo Bar License": [],
             "distributed under the Foo Bar License": ["other"], "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa"], "The BSD 3-Clause License": ["bsd-3"],
             "licensed under the MIT license": ["mit"], "a driving licence": [], "access to the accord": [], "All rights reserved.": ["proprietary"],
             "http://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa"], None: []}
    docs = spark.createDataFrame([(t, 1) for t in lines], "text string, licenses int")
    got = license_scan.scan_licenses(docs)
    assert got.columns == ["text", "licenses", "licenses"]
    assert {r[0]: [x.label for x in r[2].found] for r in got.collect()} == lines
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_every_signature_is_reached():
    rules = (*license_scan.PHRASES, *license_scan.signatures())
    assert len(rules) > 300
    for r in rules:
        runs = license_scan.plain_runs(r.pattern)
        assert any(h in run for run in runs for h in license_scan.HINTS) or re.search(license_scan.SHORT_HINT, "|".join(runs)), r
        assert max(license_scan.plain_runs(r.pattern), key=len).strip(), r


def test_overlaps_keep_the_longer_and_the_earlier(spark):
    rule = license_scan.Rule
    rules = (rule("b", "gpl b c", 1), rule("a", "a gpl b", 1), rule("long", "x gpl y z", 1), rule("short", "gpl y", 1), rule("same", "x gpl y z", 1))
    docs = spark.createDataFrame([("a gpl b c - x gpl y z - gpl y",)], "text string")
    found = license_scan.scan_licenses(docs, phrases=(), rules=rules).first().licenses.found
    assert [(x.start, x.end, x.label) for x in found] == [(1, 4, "b"), (4, 8, "long"), (8, 10, "short")]


def plain_draw(docs, target, share=25, buckets=10_000):
    def features(text):
        w = plain_words(text)
        return [zlib.crc32(x.encode()) % buckets for x in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]

    source, wanted = Counter(b for _, t in docs for b in features(t)), Counter(b for t in target for b in features(t))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    out = {}
    for i, text in docs:
        f = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets)))) for b in f]
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = math.floor(sum(gains) / len(f)) if f else 0
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, t in docs if len(plain_words(t)) >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[: share * len(able) // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_draw_matches_a_plain_version(spark, scale):
    docs, target = table(spark, scale, "documents"), table(spark, scale, "benchmark")
    got = {r.doc_id: [*r][1:] for r in queries.resampled_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).collect()}
    assert got == plain_draw([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])


def test_draw_from_odd_rows(spark):
    # Repeated and missing ids, empty texts, and one id that most rows share.
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(1, long)] * 500 + [(i, long) for i in range(2, 60)] + [(None, long), (None, None), (7, ""), (8, "few words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("mine")).withColumn("place", F.lit(0)).repartition(7)
    got = resampling.resample(docs, docs.limit(0), share=1.0).collect()
    ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert len(got) == len(rows) and [r["rank"] for r in ranked] == list(range(1, 560))
    keys = [(-r.score, r.doc_id is None, r.doc_id or 0) for r in ranked]
    assert keys == sorted(keys)
    assert resampling.resample(docs.limit(0), docs).count() == 0


def plain_codes(rows, parts=16, entries=64, rounds=2):
    ids = sorted(rows)
    x = {i: np.floor(np.array(rows[i], float) * 256).astype(int).reshape(parts, -1) for i in ids}
    books = [[x[i][p] for i in ids[:entries]] for p in range(parts)]

    def assign(i, p):
        return min((int(((x[i][p] - e) ** 2).sum()), j) for j, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for i in ids:
                groups.setdefault(assign(i, p)[1], []).append(x[i][p])
            books[p] = [np.array([int(s) // len(groups[j]) for s in sum(groups[j])]) if j in groups else e for j, e in enumerate(books[p])]
    found = {i: [assign(i, p) for p in range(parts)] for i in ids}
    text = ",".join(str(int(c)) for b in books for e in b for c in e)
    return {i: ("".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_codes_match_plain_search(spark, scale):
    data = [r for r in table(spark, scale, "embeddings").collect() if r.embedding is not None and all(v is not None and math.isfinite(v) for v in r.embedding)]
    want, digest = plain_codes({r.vec_id: r.embedding for r in data})
    got = queries.compressed_vectors(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and {r.codebooks_sha256 for r in got} == {digest}
    by_label = Counter()
    for r in data:
        by_label[r.label] += want[r.vec_id][1]
    assert {r.vec_id: r.label_error for r in got} == {r.vec_id: by_label[r.label] for r in data}


def test_search_of_neighbour_lists_finds_the_nearest_entry():
    rng = np.random.default_rng(2)
    for k, w, top in ((64, 4, 60), (64, 2, 4), (5, 1, 3), (1, 3, 9)):
        book = vector_codes.Codebook(rng.integers(-top, top, (k, w)))  # few distinct values: repeated entries and many ties
        x = rng.integers(-2 * top, 2 * top, (3000, w))
        every = ((x[:, None] - book.entries) ** 2).sum(2)
        at, distance = book.nearest(x)
        assert (at == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_codes_of_odd_vectors(spark):
    rows = [(1, [0.5, 1.0, 2.0]), (1, [0.5, 1.0, 2.0]), (2, None), (3, [float("nan"), 0.0, 0.0]), (4, [None, 0.0, 0.0]), (5, [1e30, -1e30, 0.0]), (6, []), (7, [3.0]), (None, [0.0, 0.0, 0.0])]
    v = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("compressed", F.lit(1)).withColumn("c0", F.lit("x"))
    books = vector_codes.fit_codebooks(v, parts=2, entries=3)
    got = vector_codes.encode(v, books)
    assert got.columns == [*v.columns, "compressed"] and got.count() == 6
    nothing = v.limit(0)
    assert vector_codes.encode(nothing, vector_codes.fit_codebooks(nothing)).count() == 0
