"""Personal data in texts: exact patterns, and further candidates judged by boosted trees.

Everything here is a DataFrame expression or a Spark ML estimator, so the texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectual.llm.common import given, running

KINDS = ("email", "ip", "card", "phone")

# Patterns are anchored at the start of a run and use possessive quantifiers: each text is read
# once, without backtracking, however long its runs of digits or letters are.
_LOCAL = r"A-Za-z0-9._%+-"
_BASE = {
    "email": (r"@", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][\x20-]?[0-9][\x20-]?[0-9]",
             r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}

_HEX = "[0-9A-Fa-f]{1,4}"
#: What may stand between two digits of a telephone number; a parenthesis opens only around an area code.
_GAP = r"(?:[\x20./-]{1,2}|\)[\x20./-]{0,2}|[\x20./-]?\((?=[0-9]{2,5}\)))?"
_OPEN, _CLOSE = r"\x20?[\[({<]\x20?", r"\x20?[\])}>]\x20?"
#: Generators of further candidates.  They aim at recall: most of what they propose is no personal
#: data, and their spans overlap each other and the base spans.
_MORE = {
    "email": (r"[\[({<]\x20?(?:at|AT|@)\x20?[\])}>]",
              rf"(?<![{_LOCAL}])[{_LOCAL}]{{1,64}}+{_OPEN}(?:at|AT|@){_CLOSE}[A-Za-z0-9-]{{1,63}}+"
              rf"(?:(?:\.|{_OPEN}(?:dot|DOT|\.){_CLOSE})[A-Za-z0-9-]{{1,63}}+){{1,5}}+"),
    "ip": (r":[0-9A-Fa-f]{0,4}:",
           rf"(?<![0-9A-Fa-f:])(?:{_HEX}:){{7}}{_HEX}(?![0-9A-Fa-f:])"
           rf"|(?:(?<![\w:])|(?<=[G-Zg-z]:))(?:{_HEX}(?::{_HEX}){{0,6}}+::(?:{_HEX}(?::{_HEX}){{0,5}}+)?|::{_HEX}(?::{_HEX}){{0,6}}+)(?!:?\w|::)"),
    "card": (r"[0-9][\x20./-]?[0-9][\x20./-]?[0-9]",
             r"(?<![0-9])(?<![0-9][\x20./-])[0-9](?:[\x20./-]?[0-9]){12,18}+(?![\x20./-]?[0-9])"),
    "phone": (r"[0-9](?:[\x20()./-]{1,2}[0-9]|[0-9]{6})",
              rf"(?<![0-9+])(?<![0-9][\x20()./-])(?:\(?[0-9](?:{_GAP}[0-9]){{6,11}}+(?!{_GAP}[0-9])"
              r"|\(?[0-9]{2,5}[)]?(?:[\x20./-]{1,2}[0-9]{2,5}){1,4}+(?![\x20./-]?[0-9]))"),
}

_CUES = {
    "email": r"(?i)(?:e-?mail|mail|write|contact|reach)\W{0,3}(?:\w+\W{1,3}){0,2}$",
    "ip": r"(?i)(?:\bip\b|address|host|server|login from)\W{0,3}(?:\w+\W{1,3}){0,2}$",
    "card": r"(?i)(?:card|visa|mastercard|amex|credit|debit|payment)\W{0,3}(?:\w+\W{1,3}){0,2}$",
    "phone": r"(?i)(?:phone|call|tel|mobile|cell|fax|dial|ring)\W{0,3}(?:\w+\W{1,3}){0,2}$",
}
_DECOY_CUE = (r"(?i)(?:order|isbn|issn|serial|version|invoice|tracking|part|item|model|page|section|code|case|ticket|"
              r"number of|[#$€£])\W{0,3}(?:\w+\W{1,3}){0,1}$")

FEATURES = (*(f"is_{k}" for k in KINDS), "digits", "luhn", "separators", "parenthesis", "own_cue", "decoy_cue", "unit_after")


class Judge(NamedTuple):
    """Fitted trees, with the least score that counts for each kind."""

    trees: GBTClassificationModel
    thresholds: dict[str, float]


def _matches(text: Column, guard: str, pattern: str) -> Column:
    """Array of (start, end, value, before, after) of a pattern's matches; a text failing ``guard`` has none."""
    def placed(values: Column, gaps: Column) -> Column:
        sizes = F.transform(values, lambda x, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(x).alias("value")))
        ends = running(sizes, F.lit(0), lambda at, x: at + x["gap"] + x["value"])
        return given(ends, lambda ends: F.transform(values, lambda x, i: F.struct(
            (F.get(ends, i) - F.length(x)).alias("start"), F.get(ends, i).alias("end"), x.alias("value"),
            F.right(F.get(gaps, i), F.lit(32)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(8)).alias("after"))))

    found = given(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: given(F.split(text, pattern, -1), lambda gaps: placed(values, gaps)))
    nothing = F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, end: INT, value: STRING, before: STRING, after: STRING>>)")
    return F.when(text.rlike(guard), found).otherwise(nothing)


def _valid(kind: str, x: Column) -> Column:
    """Whether a base match is one: octets up to 255, a Luhn check digit, 9 to 15 digits."""
    if kind == "ip":
        return x.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return F.call_function("luhn_check", F.regexp_replace(x, "[^0-9]", ""))
    if kind == "phone":
        return F.length(F.regexp_replace(x, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _features(kind: str, value: Column, before: Column, after: Column) -> list[Column]:
    digits = F.regexp_replace(value, "[^0-9]", "")
    flags = [F.lit(k == kind) for k in KINDS]
    flags += [F.length(digits), F.call_function("luhn_check", digits), F.length(value) - F.length(F.regexp_replace(value, r"[\x20./-]", "")),
              F.contains(value, F.lit("(")), before.rlike(_CUES[kind]), before.rlike(_DECOY_CUE),
              after.rlike(r"(?i)^\x20?(?:%|kg|km|cm|mm|mb|gb|usd|eur|dollars|pages|people|am|pm)\b")]
    return [F.coalesce(f.cast("double"), F.lit(0.0)).alias(n) for f, n in zip(flags, FEATURES, strict=True)]


def training_candidates(spark: SparkSession, rows: int) -> DataFrame:
    """Labelled candidates in invented contexts: ``kind``, ``label``, ``held_out`` and the features.

    Private ones follow a cue of their kind, or have a format that little else has; the others are order
    numbers, versions, amounts and ranges of the same shapes.
    """
    def pick(salt: int, *options: str) -> Column:
        return F.element_at(F.array(*[F.lit(o) for o in options]),
                            (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))) + 1).cast("int"))

    def number(salt: int, n: int) -> Column:
        return F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**n)).cast("string"), n, "0")

    base = spark.range(rows).withColumn("private", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)) == 1)
    cue = {"email": pick(2, "mail ", "contact me: ", "write to ", "e-mail "), "ip": pick(2, "ip ", "from host ", "server "),
           "card": pick(2, "card ", "visa: ", "my credit card ", "payment card "),
           "phone": pick(2, "call ", "phone: ", "tel. ", "my mobile ", "fax ")}
    plain, decoy = pick(3, "the ", "and ", "of a ", "in "), pick(4, "order ", "version ", "isbn ", "invoice ", "serial ", "$", "page ")
    sep = pick(5, " ", "-", ".")
    groups = [number(10 + i, 4) for i in range(4)]
    form = F.pmod(F.col("id"), F.lit(6))
    short = form < 3
    tail = F.lower(F.hex(F.pmod(F.xxhash64("id", F.lit(28)), F.lit(65536))))
    value = {
        "email": F.concat(F.lit("someone"), number(6, 2), pick(7, " [at] ", "(at)", " (at) "), F.lit("host"), pick(8, " [dot] ", "."), F.lit("org")),
        "ip": F.when(short & F.col("private"), F.concat(pick(14, "2001:db8::", "fe80::", "2001:db8:12::7:"), tail))
               .when(short, pick(14, "add::bad", "1::2", "::3", "a::b", "feed::dad"))
               .otherwise(F.concat_ws(":", *[F.lower(F.hex(F.pmod(F.xxhash64("id", F.lit(20 + i)), F.lit(65536)))) for i in range(8)])),
        "card": F.concat(groups[0], sep, groups[1], sep, groups[2], sep, groups[3]),
        "phone": F.when(form == 1, F.concat(number(9, 3), sep, number(10, 8)))
                  .when(form == 2, F.left(number(9, 12), F.pmod(F.xxhash64("id", F.lit(15)), F.lit(6)).cast("int") + 7))
                  .when(F.pmod(F.col("id"), F.lit(3)) == 0, F.concat(F.lit("("), number(9, 3), F.lit(") "), number(10, 3), sep, number(11, 4)))
                  .otherwise(F.concat(number(9, 3), sep, number(10, 3), sep, number(11, 4))),
    }
    frames = []
    for kind in KINDS:
        # Addresses written out are private in any context; numbers only after a cue.
        private = cue[kind] if kind in ("card", "phone") else F.when(F.pmod(F.col("id"), F.lit(2)) == 0, cue[kind]).otherwise(plain)
        other = F.when(F.pmod(F.col("id"), F.lit(2)) == 0, decoy).otherwise(plain) if kind in ("card", "phone") else decoy
        if kind == "ip":  # names and slices in program text look like short addresses
            other = F.when(short, plain).otherwise(decoy)
        before = F.when(F.col("private"), private).otherwise(other)
        after = F.when(F.col("private"), F.lit(" or so")).otherwise(pick(12, " pages", " kg", " or so", " and", "%"))
        frames.append(base.select(F.lit(kind).alias("kind"), F.col("private").cast("double").alias("label"),
                                  (F.pmod(F.xxhash64("id", F.lit(13)), F.lit(4)) == 0).alias("held_out"),
                                  *_features(kind, value[kind], before, after)))
    return reduce(DataFrame.union, frames)


def fit_judge(spark: SparkSession, rows: int = 1500, precision: float = 0.99, seed: int = 5) -> Judge:
    """Boosted trees over ``rows`` invented candidates of each kind, with calibrated thresholds.

    The threshold of a kind is the least score from which at least ``precision`` of the held-out candidates
    (a quarter) are private.  A kind that never gets there is not extended (threshold infinity).
    """
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(training_candidates(spark, rows))
    data = data.select("kind", "label", "held_out", "features").coalesce(1).cache()
    trees = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.4, maxBins=16, seed=seed).fit(data.where("NOT held_out"))
    scored = trees.transform(data.where("held_out")).select("kind", "label", vector_to_array("rawPrediction")[1].alias("score"))
    ranked = Window.partitionBy("kind").orderBy(F.desc("score"))
    found = (scored.withColumn("right", F.avg("label").over(ranked)).where(F.col("right") >= precision)
             .groupBy("kind").agg(F.min("score").alias("score")).collect())
    data.unpersist()
    return Judge(trees, {r["kind"]: r["score"] - 1e-9 for r in found})


def _score(model: GBTClassificationModel, x: Column) -> Column:
    """The trees' weighted sum, which is rawPrediction, as an expression over the fields of ``x``."""
    def walk(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(x[FEATURES[split.featureIndex()]] <= split.threshold(), walk(node.leftChild())).otherwise(walk(node.rightChild()))

    trees = [walk(t._call_java("rootNode")) * w for t, w in zip(model.trees, model.treeWeights, strict=True)]
    return reduce(lambda a, b: a + b, trees)


def _span(rank: int, x: Column, *more: Column) -> Column:
    return F.struct(F.lit(rank).alias("rank"), x["start"].alias("start"), x["end"].alias("end"), *more)


def _base_spans(text: Column, rank: int, kind: str) -> Column:
    valid = F.filter(_matches(text, *_BASE[kind]), lambda x: _valid(kind, x["value"]))
    return F.transform(valid, lambda x: _span(rank, x))


def _judged_spans(text: Column, rank: int, kind: str, judge: Judge) -> Column:
    """Candidates of a kind whose score reaches its threshold, with the score."""
    rows = F.transform(_matches(text, *_MORE[kind]),
                       lambda x: _span(rank, x, *_features(kind, x["value"], x["before"], x["after"])))
    scored = F.transform(rows, lambda x: _span(rank, x, _score(judge.trees, x).alias("score")))
    return F.filter(scored, lambda x: x["score"] >= judge.thresholds[kind])


def _apart(more: Column, base: Column) -> Column:
    """Those of ``more`` that meet no span of ``base``, in text order."""
    def mixed(kind: int, spans: Column) -> Column:
        return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("judged"), x.alias("span")))

    def look(rows: Column) -> Column:
        # The furthest end of the base spans before each span, and the nearest start of those behind it.
        ends = running(rows, F.lit(0), lambda end, x: F.when(x["judged"] == 0, F.greatest(end, x["span"]["end"])).otherwise(end))
        starts = F.reverse(running(F.reverse(rows), F.lit(2**31 - 1), lambda start, x: F.when(x["judged"] == 0, x["start"]).otherwise(start)))
        return given(ends, lambda ends: given(starts, lambda starts: F.filter(rows, lambda x, i: (x["judged"] == 1) & (F.get(ends, i) <= x["start"])
                                                                               & (F.get(starts, i) >= x["span"]["end"]))))

    scored = F.transform(base, lambda x: F.struct(x["rank"].alias("rank"), x["start"].alias("start"), x["end"].alias("end"), F.lit(0.0).alias("score")))
    return F.transform(given(F.array_sort(F.concat(mixed(0, scored), mixed(1, more))), look), lambda x: x["span"])


def _best(spans: Column) -> Column:
    """The best-scored of spans that meet, which are in text order."""
    def better(kept: Column, x: Column) -> Column:
        wins = F.struct(x["score"], -x["rank"], -x["start"]) > F.struct(kept["score"], -kept["rank"], -kept["start"])
        return F.when((x["start"] >= kept["end"]) | wins, x).otherwise(kept)

    none = F.expr("struct(0 AS rank, -1 AS start, -1 AS end, CAST(0 AS DOUBLE) AS score)")
    return given(running(spans, none, better), lambda kept: F.filter(kept, lambda x, i: F.coalesce(F.get(kept, i + 1)["start"] >= x["end"], F.lit(True))))


def find_personal_data(docs: DataFrame, text_col: str = "text", judge: Judge | None = None) -> DataFrame:
    """Every row of ``docs`` with its ``base_spans`` and ``spans`` of personal data; input columns of these names are replaced.

    A span is a struct of ``rank`` (position of the kind in ``KINDS``), ``start`` and ``end`` (code points,
    end exclusive); both arrays are in that order.  Base spans match exact patterns: e-mail and IPv4 addresses,
    card numbers with a valid check digit and international phone numbers.  ``spans`` has these and further
    ones: generators propose spelled-out addresses, full and shortened IPv6 addresses, grouped card numbers and
    national phone numbers with or without separators; boosted trees score their format and context; those over their kind's threshold stay, the best
    where they overlap, unless a base span covers the place already.  Null and empty texts have no spans.
    The work on a text grows with its length and its matches, however many there are.
    """
    judge = judge or fit_judge(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = F.concat(*[_base_spans(text, rank, kind) for rank, kind in enumerate(KINDS)])
    more = [_judged_spans(text, rank, kind, judge) for rank, kind in enumerate(KINDS) if kind in judge.thresholds]
    if not more:
        return docs.withColumn("base_spans", base).withColumn("spans", F.col("base_spans"))
    found = docs.withColumns({"base_spans": base, "__more": F.concat(*more)})
    extra = F.transform(_best(_apart(F.col("__more"), F.col("base_spans"))), lambda x: F.struct(x["rank"].alias("rank"), x["start"].alias("start"), x["end"].alias("end")))
    return (found.withColumn("spans", F.when(F.size("__more") > 0, F.array_sort(F.concat("base_spans", extra))).otherwise(F.col("base_spans"))).drop("__more"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["rank"]), x["start"], x["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by the name of its kind in brackets; spans that meet are one."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["rank"].alias("rank"))))

    def join(kept: Column, x: Column) -> Column:
        both = F.struct(kept["start"].alias("start"), F.greatest(kept["end"], x["end"]).alias("end"), kept["rank"].alias("rank"))
        return F.when(x["start"] >= kept["end"], x).otherwise(both)

    def part(merged: Column, i: Column) -> Column:
        """The text up to the end of a block of spans, from the end of the block before; cut out once, as finding a place takes a walk from the start."""
        block, start = F.slice(merged, i + 1, 256), F.coalesce(F.get(merged, i - 1)["end"], F.lit(0))
        return given(F.struct(block.alias("spans"), start.alias("start")), lambda b: given(
            F.substring(text, b["start"] + 1, F.element_at(b["spans"], -1)["end"] - b["start"]), lambda piece: F.array_join(F.transform(b["spans"], lambda x, j: given(
                F.coalesce(F.get(b["spans"], j - 1)["end"], b["start"]),
                lambda at: F.concat(F.substring(piece, at - b["start"] + 1, x["start"] - at), F.get(names, x["rank"])))), "")))

    def replaced(merged: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.size(merged) - 1, F.lit(256)), lambda i: part(merged, i))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.element_at(merged, -1)["end"] + 1, F.length(text)))

    states = running(ordered, F.expr("struct(-1 AS start, -1 AS end, 0 AS rank)"), join)
    merged = given(states, lambda s: F.filter(s, lambda x, i: F.coalesce(F.get(s, i + 1)["start"] != x["start"], F.lit(True))))
    return F.when(F.size(spans) > 0, given(merged, replaced)).otherwise(text)
