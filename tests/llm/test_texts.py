"""Quality rules, personal data and main text, on small texts made for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from effectual.llm import html_text, page_layouts, pii, quality

# Invented addresses and numbers.
TEXTS = [
    None, "", " ", "1.2.3.4.5.6.7.8 a@b.c_d@e.f x@y.. é@a.b 😀 a@b.co", "4111 1111 1111 1111 1 and 4111-1111-1111-1111", "5  4111111111111111",
    "+1 (234) 567-8901 +12 3 +1-2-3", "@@ a@-.- a.b@c.d.", "000255.1.1.1 256.1.1.1.1", "9" * 50 + " " + "4" * 15 + "a", "1 " * 2000 + "x",
    "a.b" * 100 + "@" + "c.d" * 2000, "4111 1111 1111 1111 4111 1111", "4012888888881881 +4012888888881881 10.0.0.1@x.org",
]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    d = [int(c) for c in digits][::-1]
    return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255 or kind == "phone" and 9 <= len(digits) <= 15
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)):
                yield f"{kind}:{m.start()}:{m.end()}"


@pytest.fixture(scope="module")
def judge(spark):
    return pii.fit_judge(spark)


def test_base_spans_match_plain_patterns(spark, judge):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id long, text string").withColumn("spans", F.lit(1)).drop("spans")
    for r in pii.find_personal_data(docs, judge=judge).select("text", pii.span_list(F.col("base_spans")).alias("got")).collect():
        assert r.got == ",".join(plain_spans(r.text)), r.text


def test_judged_spans_follow_context(spark, judge):
    texts = ["please call (555) 123-4567 or write to someone (at) host (dot) org", "order 555 123 4567, version 4111.1111.1111.1112",
             "my visa 4111.1111.1111.1112 thanks", "the 2020 2021 2022 seasons and pages 10-20"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in pii.find_personal_data(docs, judge=judge).select(pii.redact(F.col("text"), F.col("spans"))).collect()]
    assert got == ["please call [PHONE] or write to [EMAIL]", texts[1], "my visa [CARD] thanks", texts[3]]


def test_short_addresses_and_unbroken_numbers_are_found(spark, judge):
    # Invented addresses and numbers.
    texts = {"login from 2001:db8::1 today": "login from [IP] today", "it was fe80::12ab:9, again": "it was [IP], again",
             "call 030 12345678": "call [PHONE]", "phone 5551234": "phone [PHONE]", "phone 5551234567.": "phone [PHONE].", "call 1 (800) 555-1234": "call [PHONE]",
             "call 555 123 4567 (2 lines)": "call [PHONE] (2 lines)"}
    same = ["order 5551234567", "the 12345678 rows", "std::dec and add::bad", "every x[1::2] of it", "at 10:30:45 sharp"]
    docs = spark.createDataFrame([(t,) for t in [*texts, *same]], "text string")
    got = {r[0]: r[1] for r in pii.find_personal_data(docs, judge=judge).select("text", pii.redact(F.col("text"), F.col("spans"))).collect()}
    assert got == texts | {t: t for t in same}


def test_trees_as_expression_equal_the_model(spark, judge):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = pii.training_candidates(spark, 100)
    scored = judge.trees.transform(VectorAssembler(inputCols=list(pii.FEATURES), outputCol="features").transform(rows))
    x = F.struct(*pii.FEATURES)
    assert scored.where(F.abs(vector_to_array("rawPrediction")[1] - pii._score(judge.trees, x)) > 1e-9).count() == 0


def test_repeated_windows_match_plain_search():
    for text in ("a b c d e f g h a b c d e f g h", "x " * 30, "a b c d e f g h i j", "p q " * 6 + "z " + "p q " * 6, ""):
        words = text.encode().split()
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
        assert quality.repeated_window_words(words) == len(covered)


def test_quality_rules(spark):
    prose = " ".join(hashlib.md5(str(i).encode()).hexdigest()[: 2 + i % 7] for i in range(300))
    rows = [("prose", prose), ("null", None), ("empty", ""), ("short", "just a few words"), ("repeats", "spam and eggs " * 200),
            ("runs", " ".join(w for i in range(9) for w in [f"word{i}"] * 7)), ("hidden", prose + " " + "=" * 40_000), ("two", prose), ("two", prose)]
    docs = spark.createDataFrame(rows, "name string, text string").withColumn("n_words", F.lit("mine")).withColumn("c0", F.lit(None).cast("int"))
    got = quality.quality_rules(docs)
    assert got.columns == [*docs.columns, "quality"]
    kept = {r.name: r.quality.kept for r in got.collect()}
    assert kept == {"prose": True, "null": False, "empty": False, "short": False, "repeats": False, "runs": False, "hidden": False, "two": True}
    one = next(r.quality for r in quality.quality_rules(spark.createDataFrame([("a #b\n\na #b\n \x0bc|é",)], "text string")).collect())
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines) == (5, 9, 3, 1)
    assert quality.quality_rules(docs.limit(0)).count() == 0


def test_main_text_of_held_out_layouts():
    model, wrong, total = html_text.fitted_labeller(), 0, 0
    for page, marks in page_layouts.labelled_pages(200, seed=99):
        found = html_text.blocks(page)
        kept = model.scores([html_text.vectors(found)])[0] > 0
        total += len(found)
        wrong += sum(bool(k) != (text in marks) for k, (text, _, _) in zip(kept, found, strict=True))
    assert wrong <= 0.015 * total


def test_gradients_match_differences():
    import numpy as np

    rng = np.random.default_rng(0)
    model = html_text.BlockLabeller(3, hidden=2)
    model.weights = {n: v.astype(np.float64) for n, v in model.weights.items()}
    pages, labels = [rng.normal(size=(n, 3)) for n in (4, 2)], [np.array([1.0, 0, 0, 1]), np.array([0.0, 1])]

    def loss():
        s, y = np.concatenate(model.scores(pages)), np.concatenate(labels)
        return float(np.mean(np.log1p(np.exp(-s * (2 * y - 1)))))

    for name, gradient in model.gradients(pages, labels).items():
        flat = model.weights[name].reshape(-1)
        for i in range(0, flat.size, 3):
            flat[i] += 1e-3
            up = loss()
            flat[i] -= 2e-3
            down = loss()
            flat[i] += 1e-3
            assert abs((up - down) / 2e-3 - gradient.reshape(-1)[i]) < 1e-3, name


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "<article><p>Fish &amp; chips\n  with <b>salt</b> for all of us<p>and more of it here</article><script>var a='<p>no</p>'</script>"),
             (4, "<div"), (4, "<!-- <p>x</p>"), (5, "<nav><a href=x>Home</a></nav>")]
    rows = spark.createDataFrame(pages, "page_id long, html string").withColumn("id", F.lit("k"))
    got = [(r.page_id, r.text) for r in html_text.extract_text(rows).collect()]
    assert got == [(1, ""), (2, ""), (3, "Fish & chips with salt for all of us\nand more of it here"), (4, ""), (4, ""), (5, "")]
    assert html_text.extract_text(rows.limit(0)).count() == 0


@pytest.mark.parametrize("tag", ["object", "svg", "select", "template", "textarea"])
def test_text_after_unclosed_elements_is_kept(tag):
    page = f"<article><p>The first part of the text.</p><{tag} class=x><p>The second part of it all.</p><p>And the third one, too.</p></article>"
    assert [t for t, _, _ in html_text.blocks(page)] == ["The first part of the text.", "The second part of it all.", "And the third one, too."]
    closed = page.replace("<p>And", f"</{tag}><p>And")
    assert [t for t, _, _ in html_text.blocks(closed)] == ["The first part of the text.", "And the third one, too."]


def test_pages_without_end_tags_take_little_work():
    import time

    start = time.monotonic()
    cells = html_text.blocks("<table>" + "<tr><td>some text" * 20_000)
    assert len(cells) == 20_000 and (cells[1][1] == cells[-1][1]).all()
    assert len(html_text.blocks("<a " * 300_000)) == 1
    assert len(html_text.blocks("<div>x" * 20_000)) == 20_000
    assert time.monotonic() - start < 60


def test_texts_with_very_many_matches(spark, judge):
    # Made-up address list.
    line = "mail a.b@c.org or call 555 123 4567 today, "
    docs = spark.createDataFrame([(line * 20_000, "mine")], "text string, spans string")
    found = pii.find_personal_data(docs, judge=judge)
    assert found.columns == ["text", "spans", "base_spans"]
    got = found.select(F.size("base_spans").alias("base"), F.size("spans").alias("every"), pii.redact(F.col("text"), F.col("spans")).alias("text")).first()
    assert (got.base, got.every) == (20_000, 40_000)
    assert got.text == "mail [EMAIL] or call [PHONE] today, " * 20_000
    assert pii.find_personal_data(docs.limit(0), judge=judge).count() == 0


def test_the_end_of_a_text_is_judged():
    import zstandard

    prose = " ".join(hashlib.md5(str(i).encode()).hexdigest()[: 2 + i % 7] for i in range(3000))[:8192]
    packer = zstandard.ZstdCompressor(level=3)
    assert quality.judge(prose + " " + "=" * 3999, packer)[7] > 0 == quality.judge(prose, packer)[7]
