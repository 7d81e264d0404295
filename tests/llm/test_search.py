"""Near duplicates, components and nearest neighbours against brute force."""

import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from effectual.llm import components, nearest, simhash

M = (1 << 64) - 1


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    top = {n: n for n in nodes}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                x, y = find(a), find(b)
                top[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_fingerprints_of_odd_texts():
    for text in (None, "", " \n", "One", "A b", "Äb C d e\x1cf g", "a b c d " * 50, "\x0bx\x0cy\rz"):
        assert simhash.fingerprint(text) & M == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    assert {i: r.simhash & M for i, r in got.items()} == prints
    want = plain_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(want)


def test_every_link_within_three_bits_is_found(spark):
    rng = np.random.default_rng(0)
    seeds = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    prints = [s ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for s in seeds for n in (0, 1, 2, 3, 4, 6)]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = simhash.similar_fingerprints(spark.createDataFrame(rows, "node long, simhash long"))
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    want = plain_components(list(range(len(prints))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: got.get(i, i) for i in want} == want


def test_near_duplicates_of_odd_rows(spark):
    rows = [(3, None), (2, ""), (None, "a b c"), (5, "a b c"), (5, "a b c"), (9, "A B  C"), (7, "x y z w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("simhash", F.lit("other")).withColumn("node", F.lit(1))
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(3, 2), (2, 2), (None, None), (5, 5), (5, 5), (9, 5), (7, 7)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, 300), (300, 200), (5, 5), (None, 1)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {i: 0 for i in range(101)} | {200: 200, 300: 200}


def brute_force(ids, x, queries, k):
    out = {}
    for q in queries:
        scores = sorted(((-float((x[i] * x[q]).sum()), ids[i]) for i in range(len(x)) if ids[i] != ids[q]))
        out[ids[q]] = [i for _, i in scores[:k]]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_of_nearest_neighbours(spark, scale):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "embeddings.parquet"))
    found = {}
    for r in nearest.nearest_neighbours(rows, rows.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    data = rows.orderBy("vec_id").collect()
    x, ids = np.array([r.embedding for r in data], float), [r.vec_id for r in data]
    want = brute_force(ids, x, [i for i, v in enumerate(ids) if v % 20 == 0], 20)
    assert all(len(v) == 20 for v in found.values())
    assert np.mean([len(set(found[q]) & set(v)) / 20 for q, v in want.items()]) >= 0.92


def test_nearest_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [900.0, 5.0]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0]),
            (7, [None, 1.0]), (8, [float("inf"), 0.0]), (2, [1.0, 0.0]), (9, [-1.0, 0.0])]
    v = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("file", F.lit(1))
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest.nearest_neighbours(v, v.where("vec_id IN (0, 4)"), k=3).collect()]
    assert sorted(got) == [(0, 1, 3, 900.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0)]
    assert [r.vec_id for r in nearest.nearest_neighbours(v, v.where("vec_id = 0")).orderBy("rank").collect()] == [3, 1, 2, 9]
    assert nearest.nearest_neighbours(v.limit(0), v).count() == 0


def test_a_query_against_the_common_direction_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.05, (400, 16)) + np.eye(16)[0]
    x[0] = -x[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = [r.vec_id for r in nearest.nearest_neighbours(rows, rows.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == brute_force(list(range(400)), x, [0], 20)[0]
    few = rows.where("vec_id < 15")
    assert nearest.nearest_neighbours(few, few).count() == 15 * 14


def test_neighbours_among_vectors_of_mixed_lengths(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(2000, 32)) * rng.lognormal(0, 1, (2000, 1))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_neighbours(rows, rows.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    want = brute_force(list(range(2000)), x, range(0, 2000, 20), 20)
    recall = np.mean([len(found[q] & set(v)) / 20 for q, v in want.items()])
    assert recall >= 0.99, recall


def test_hashing_leaves_out_a_quarter_of_the_vectors():
    x = np.random.default_rng(5).normal(size=(4000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    files = nearest.filed_under(x, 1)
    sizes = dict(zip(*(v.tolist() for v in np.unique(files, return_counts=True)), strict=True))
    row, file = nearest.probed_files(x[:50], 1, sizes, 0.75, 100)
    met = np.array([sum(sizes[f] for f in file[row == i].tolist()) for i in range(50)])
    assert (met >= 3000).all() and (met < 3200).all()
    assert not len(nearest.probed_files(x[:50], 0, sizes, 0.75, 100)[0])
