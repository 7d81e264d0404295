"""Mixing, packing, URL rules, archives and quoted messages, on small tables made for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from effectual.llm import fixity, mixing, packing, quotes, url_filter
from effectual.llm.common import n_words


def documents(spark, scale="sf0.01"):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet"))


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        given = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if given[s] > most * sizes[s]}
        if not over:
            return target | given
        target |= {s: most * sizes[s] for s in over}
        left, open_ = share * sum(sizes.values()) - sum(target.values()), open_ - over
    return target


def test_targets_match_repeated_sharing(spark):
    rng = random.Random(1)
    for _ in range(4):
        sizes = {f"s{i}": rng.choice([0, 5, 100, 3000, 40_000]) for i in range(9)} | {None: 70}
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
        assert got == pytest.approx(plain_targets(sizes))


@pytest.mark.parametrize("group_rows", [7, 1000])
def test_mix_comes_near_targets(spark, group_rows):
    docs = documents(spark)
    mix = mixing.mix(docs, "doc_id", "source", n_words(F.col("text")), group_rows=group_rows)
    rows = mix.collect()
    assert len(rows) == docs.count()
    assert {r.copies for r in rows} <= {0, 1, 2}
    by_source = {}
    for r in rows:
        s = by_source.setdefault(r.source, [0, r.target, 0])
        s[0] += r.size * r.copies
        s[2] = max(s[2], r.size)
    assert all(abs(taken - target) <= largest for taken, target, largest in by_source.values())
    again = mixing.mix(docs.repartition(5), "doc_id", "source", n_words(F.col("text")), group_rows=group_rows)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_rounding_keeps_expected_copies():
    import numpy as np

    size, frac = np.array([5, 3, 9, 4, 4, 1]), np.full(6, 0.3)
    ups = np.zeros(6)
    for i in range(4000):
        rng = np.random.default_rng(i)
        up, at, p = mixing.settle(frac, size, rng.random(6))
        assert abs((up * size).sum() + (p * size[at] - up[at] * size[at] if at >= 0 else 0) - (frac * size).sum()) < 1e-9
        if at >= 0:
            up[at] = rng.random() < p
        ups += up
    assert np.abs(ups / 4000 - 0.3).max() < 0.03


def test_mix_of_odd_rows(spark):
    rows = [(1, "a", "x y"), (1, "a", "x y"), (None, None, "z"), (2, "a", None), (3, "b", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("mine"))
    assert mixing.mix(docs, "doc_id", "source", n_words(F.col("text"))).count() == 5
    assert mixing.mix(docs.limit(0), "doc_id", "source", n_words(F.col("text"))).count() == 0


def test_packing_places_every_word_once(spark):
    docs = documents(spark).select("doc_id", "text")
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, "w " * 20_000), (-3, "w " * 20_000), (None, "one two")], docs.schema)
    rows = packing.pack(docs.union(extra), with_text=True, buffer_words=100_000).collect()
    words = dict(docs.where("text IS NOT NULL").select("doc_id", n_words(F.col("text"))).collect())
    placed, bins = {}, {}
    for r in rows:
        placed[r.doc_id] = placed.get(r.doc_id, 0) + r.n_words
        assert len((r.text or "").encode().split()) == r.n_words
        if r.n_words:
            bins.setdefault((r.sequence_id, r.capacity), []).append((r.first_slot, r.n_words))
    assert {k: v for k, v in placed.items() if k is not None and k >= 0} == words | {k: 0 for k in placed if k is not None and k >= 0 and k not in words}
    assert placed[-1] == placed[-2] == 0 and placed[-3] == 40_000 and placed[None] == 2
    assert len({s for s, _ in bins}) == len(bins)
    for (_, capacity), parts in bins.items():
        at = 0
        for slot, n in sorted(parts):
            assert slot == at
            at += n
        assert at <= capacity and capacity == min(c for c in packing.CAPACITIES if c >= at)
    assert sum(n for p in bins.values() for _, n in p) >= 0.9 * sum(c for _, c in bins)
    assert packing.pack(docs.limit(0)).count() == 0


def test_best_fit_prefers_cheap_bins():
    where, sizes = packing.best_fit([100, 100, 100], (128, 512), cost=lambda c: c)
    assert sorted(where) == [0, 1, 2] and sizes == [128] * 3
    where, sizes = packing.best_fit([100, 100, 100, 200], (128, 512), cost=lambda c: c)
    assert sizes == [512]


def test_url_rules_and_aliases(spark):
    link = '<head><link rel="canonical" href="{}"></head>'
    pages = [
        (1, "https://WWW.example.org/es/a?x#y", None, "example.org/es/", "block"),
        (2, "http://a.org", None, None, "allow"),
        (3, "http://example.org/en/12", "", "example.org/en/1", "block"),
        (4, None, None, None, "allow"),
        (5, "no scheme", None, None, "allow"),
        (6, "http://a.net/1", link.format("http://b.com/de/2"), None, "block"),
        (7, "http://c.net/1", '<meta http-equiv="refresh" content="0; url=/2">', None, "block"),
        (8, "http://c.net/2#part", link.format("http://a.net/1"), None, "block"),
        (9, "http://d.net/1", link.format("//b.com/de/9"), None, "allow"),
        (9, "http://d.net/1", link.format("http://x.org/"), None, "allow"),
        (10, "http://notorg/", None, None, "allow"),
        (11, "http://com/de/", None, "com/de/", "block"),
        (12, "http://e.net/1", '<link\n  href="http://b.com/de/3"\n  rel="canonical"\n>', None, "block"),
        (13, "http://f.net/1", '<meta\r\n content="0; url=http://b.com/de/4"\r\n http-equiv="refresh">', None, "block"),
    ]
    rows = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string").withColumn("node", F.lit(0))
    got = sorted((r.page_id, r.rule or "", r.verdict) for r in url_filter.filter_urls(rows).collect())
    assert got == sorted((p[0], p[3] or "", p[4]) for p in pages)
    first = url_filter.filter_urls(rows).where("page_id = 1").first()
    assert (first.host, first.path) == ("www.example.org", "/es/a")
    log = spark.createDataFrame([("http://notorg/", "http://b.com/de/2")], "source string, target string")
    assert url_filter.filter_urls(rows, html_col=None, redirects=log).where("page_id = 10").first().verdict == "block"
    assert url_filter.filter_urls(rows.limit(0)).count() == 0


def test_audit_finds_damage_only(spark):
    rows = [(f"f{i % 3}", (i // 3) * 700, f"record {i}") for i in range(3000)] + [(None, 0, "a"), ("f0", None, "b"), ("f1", 5, None), ("f2", 0, "twice")]
    other = [r for r in rows if r[1] != 7000]
    other[50] = (*other[50][:2], "made-up damage")
    other.append(("f9", 3, "new"))
    schema = "file string, offset long, record string"
    a, b = (spark.createDataFrame(r, schema).withColumn("hash", F.lit(1)) for r in (rows, other))
    got = sorted((r.file, r.offset, r.status) for r in fixity.audit(a, b, span=4096, fanout=4).collect())
    assert got == sorted([("f0", 7000, "missing"), ("f1", 7000, "missing"), ("f2", 7000, "missing"), (*other[50][:2], "corrupt"), ("f9", 3, "extra")])
    assert fixity.audit(a, a, span=4096, fanout=4).count() == 0
    assert fixity.audit(a.limit(0), b.limit(0)).count() == 0


def test_conversations_from_quotes(spark):
    # Invented messages.
    texts = {
        1: "Shall we meet?", 2: "> shall  WE meet?\nYes, at noon.\nBring the plans.", 3: "On Monday A wrote:\n> > Shall we meet?\n> Yes, at noon.\n> Bring the plans.\nGood.",
        4: "> Bring the plans.\nWhich ones?", 5: "> nobody said this\nHello", 6: None, 7: "", 8: "Shall we meet?", 9: ">> Shall we meet?\n> Good.\nLate reply",
    }
    rows = spark.createDataFrame([(i, i, t) for i, t in texts.items()] + [(None, 1, "Shall we meet?")], "message_id long, sent long, text string").withColumn("depth", F.lit(1))
    got = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in quotes.conversations(rows).collect()}
    assert got == {1: (1, None, 0, "Shall we meet?"), 2: (1, 1, 1, "Yes, at noon.\nBring the plans."), 3: (1, 2, 2, "Good."), 4: (1, 2, 2, "Which ones?"),
                   5: (5, None, 0, "Hello"), 6: (6, None, 0, None), 7: (7, None, 0, ""), 8: (8, None, 0, "Shall we meet?"), 9: (1, 3, 3, "Late reply"),
                   None: (None, None, None, "Shall we meet?")}
    assert quotes.conversations(rows.limit(0)).count() == 0


def test_near_duplicates_go_whatever_their_ids(spark):
    # Invented texts.
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("apple", "brick", "cloud"))
    rows = [(5, one), (5, two), (5, two), (7, one.upper()), (None, three), (None, three), (None, two), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(5, one), (5, two), (None, three), (3, None)], key=str)


def plain_links(rows):
    """Parents by a search through all earlier messages; ``rows`` hold id, own text, quoted text and the text quoted in that."""
    parents = {}
    for i, _, quoted, before in rows:
        earlier = [r for r in rows if r[0] < i and r[1] == quoted] if quoted else []
        in_context = [r for r in earlier if r[2] == before]
        parents[i] = max(in_context or earlier, default=(None,))[0]
    return parents


def test_random_threads_link_to_the_latest_original(spark):
    # Invented phrases, few enough that most messages share theirs with many others.
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        parent = rows[rng.randrange(max(0, i - 40), i)] if i and rng.random() < 0.7 else (None, None, None, None)
        rows.append((i, rng.choice(["hello", "yes", "no", f"word {i}"]), parent[1], parent[2]))
    texts = [(i, i, "\n".join([f"> > {b}"] * bool(b) + [f"> {q}"] * bool(q) + [own])) for i, own, q, b in rows]
    frame = spark.createDataFrame(texts, "message_id long, sent long, text string").repartition(5)
    got = {r.message_id: r.parent_id for r in quotes.conversations(frame).collect()}
    assert got == plain_links(rows)


def test_conversations_that_open_alike_stay_apart(spark):
    # Invented messages, and one with a very long run of quotation marks.
    texts = [t for c in range(5) for t in ("Hello", f"> Hello\nanswer {c}", f"> > Hello\n> answer {c}\nthanks {c}")] + [">" * 200_000 + " deep"]
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "message_id long, sent long, text string")
    got = {r.message_id: r.conversation_id for r in quotes.conversations(rows).collect()}
    assert got == {i: i - i % 3 for i in range(15)} | {15: 15}
