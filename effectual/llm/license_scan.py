"""Licences that texts mention, by ordered signature rules.

Everything here is a DataFrame expression, so the texts never leave the JVM.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectual.llm import license_rules
from effectual.llm.common import given, running

#: What separates words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Every match of every rule contains one of these, inside a word, so that most texts are done after a plain search for them.
HINTS = ("licen", "gpl", "apache", "bsd", "commons", "permission", "domain", "proprietary", "reserved", "personal", "warranty", "redistribut", "endorse", "acknowledg",
         "waived", "gnu", "mozilla", "eclipse", "scripts", "attribution", "wtfpl", "openrail", "cc0")
#: Or this one, which is too short for a plain search.
SHORT_HINT = r"(?i)(?<![a-z0-9])cc(?![a-z0-9])"


class Rule(NamedTuple):
    """A signature; rules are applied in their order, and an earlier one wins where two find the same place."""

    label: str
    pattern: str
    certainty: float


#: Phrases that always count, wherever they stand.
PHRASES = (Rule("mit", "under the mit license", 1.0), Rule("apache-2", "apache license version 2", 1.0), Rule("cc-by-nc", "cc by nc", 1.0))


def signatures() -> tuple[Rule, ...]:
    """All further rules: identifiers, notices, addresses, names, and mentions of unknown licences."""
    groups = ((license_rules.identifier_patterns(), 1.0), (license_rules.lines(license_rules.NOTICES), 0.9), (license_rules.lines(license_rules.ADDRESSES), 0.9),
              (license_rules.lines(license_rules.NAMES), 0.8), (license_rules.lines(license_rules.MENTIONS), 0.5))
    return tuple(Rule(label, pattern, certainty) for rules, certainty in groups for label, pattern in rules)


def plain_runs(pattern: str) -> list[str]:
    """The plain texts that every match of a pattern contains, with the spaces around the match."""
    runs, depth = [""], 0
    for token in re.findall(r"\((?:\?:)?|\)(?:[?*+]|\{[^}]*\})?|\[[^]]*\](?:[?*+]|\{[^}]*\})?|.\?|.", f" {pattern} "):
        depth += token[0] == "("
        depth -= token[0] == ")"
        if depth or len(token) > 1 or not (token.isalnum() or token == " "):
            runs.append("")
        else:
            runs[-1] += token
    return runs


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(line: Column, rule: Column) -> Column:
    """Matches of a rule in a line of words: first word, end (exclusive) and the rule's number."""
    between, found = F.split(line, rule["pattern"], -1), F.regexp_extract_all(line, rule["pattern"], F.lit(0))
    # Words up to each match: a space for every word before it, in the gaps and in earlier matches.
    steps = F.zip_with(between, found, lambda gap, match: F.struct(_spaces(gap).alias("gap"), _spaces(match).alias("match")))
    nothing = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end"))
    at = running(F.filter(steps, lambda x: x["match"].isNotNull()), nothing,
                 lambda s, x: F.struct((s["end"] + x["gap"]).alias("start"), (s["end"] + x["gap"] + x["match"]).alias("end")))
    return F.transform(at, lambda x: F.struct(x["start"].alias("start"), (-x["end"] - 1).alias("back"), rule["number"].alias("rule")))


def _constant(value: list, kind: str) -> Column:
    """A nested value as one constant, which Spark parses once."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _table(rules: tuple[Rule, ...]) -> Column:
    """The rules as an array, grouped by keyword."""
    groups: dict[str, list[dict]] = {}
    for i, r in enumerate(rules):
        groups.setdefault(max(plain_runs(r.pattern), key=len), []).append({"pattern": f"(?i)(?<= ){r.pattern}(?= )", "number": i})
    return _constant([{"keyword": k, "rules": g} for k, g in groups.items()], "array<struct<keyword: string, rules: array<struct<pattern: string, number: int>>>>")


def _resolve(found: Column, n_phrases: int) -> Column:
    """Detections in text order without those that a longer or an earlier rule's suppresses; phrases always stay."""
    def outside(x: Column, i: Column, reach: Column) -> Column:
        return (x["rule"] < n_phrases) | F.coalesce(F.get(reach, i - 1) < -x["back"], F.lit(True))

    def wins(x: Column, i: Column, rest: Column) -> Column:
        before, after = F.get(rest, i - 1), F.get(rest, i + 1)
        lost = ((-before["back"] > x["start"]) & (before["rule"] < x["rule"])) | ((after["start"] < -x["back"]) & (after["rule"] < x["rule"]))
        return (x["rule"] < n_phrases) | ~F.coalesce(lost, F.lit(False))

    # In order of start, a detection is contained in another if one before it reaches as far.
    whole = given(running(found, F.lit(-1), lambda end, x: F.greatest(end, -x["back"])), lambda reach: F.filter(found, lambda x, i: outside(x, i, reach)))
    return given(whole, lambda rest: F.filter(rest, lambda x, i: wins(x, i, rest)))


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: tuple[Rule, ...] = PHRASES, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """Every row of ``docs`` with a struct ``licenses`` of what its text says about licences.

    ``n_words`` and ``found``, which holds a struct per detection, in text order: ``start`` (its first word, from 0), ``end`` (exclusive), ``label``,
    ``certainty`` (0 to 1) and ``phrase``.  That is true for the ``phrases``, which are found wherever they stand; the others come from the signature ``rules``.

    A rule is tried only on texts that contain its keyword.  A detection that lies inside a longer one, or covers the same words as an earlier rule's, is
    dropped; of two neighbours that overlap otherwise, the earlier rule's stays.  Words are runs of ASCII letters and digits and non-ASCII characters;
    upper case counts as lower case for A to Z.  Null and empty texts have no words and no licences.  An input column ``licenses`` keeps its place before the new one.
    """
    every = (*phrases, *(signatures() if rules is None else rules))
    names = [f"c{i}" for i in range(len(docs.columns))]  # columns of any name, repeated or clashing ones too
    at = [c.lower() for c in docs.columns].index(text_col.lower())
    text = F.coalesce(F.col(names[at]).cast("string"), F.lit(""))
    hints = F.array(*[F.lit(h) for h in HINTS])
    hinted = given(F.lower(text), lambda low: F.exists(hints, lambda h: F.contains(low, h))) | text.rlike(SHORT_HINT)

    def search(line: Column, low: Column) -> Column:
        tried = F.flatten(F.transform(F.filter(_table(every), lambda g: F.contains(low, g["keyword"])), lambda g: g["rules"]))
        found = F.flatten(F.transform(F.filter(tried, lambda r: F.regexp_like(line, r["pattern"])), lambda r: _places(line, r)))
        return given(F.array_sort(found), lambda x: _resolve(x, len(phrases)))

    line = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, _BETWEEN, " ")), F.lit(" "))
    found = F.when(hinted, given(line, lambda line: given(F.lower(line), lambda low: search(line, low))))
    found = F.coalesce(found, F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, back: INT, rule: INT>>)"))
    labels, certainty = _constant([r.label for r in every], "array<string>"), _constant([r.certainty for r in every], "array<double>")
    shown = F.transform(found, lambda x: F.struct(x["start"].alias("start"), (-x["back"]).alias("end"), F.get(labels, x["rule"]).alias("label"),
                                                  F.get(certainty, x["rule"]).alias("certainty"), (x["rule"] < len(phrases)).alias("phrase")))
    licenses = F.struct(F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"), shown.alias("found"))
    return docs.toDF(*names).select(*names, licenses.alias("licenses")).toDF(*docs.columns, "licenses")
