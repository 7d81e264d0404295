"""Conversations rebuilt from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectual.llm.common import cut

_QUOTED = r"^(?:\x20?>)++"
#: The line that mail programs put above a quotation.
_ATTRIBUTION = r"(?i)^\s*+(?:on|am|le|el)\b.*(?:wrote|schrieb|a écrit|escribió)\s*+:\s*+$"


def _lines(text: Column) -> Column:
    """Lines of a text with their level, the number of quotation marks before them; attributions belong to none."""
    def split(line: Column) -> Column:
        plain = F.regexp_replace(line, _QUOTED, "")
        level = F.length(F.replace(F.regexp_extract(line, _QUOTED, 0), F.lit(" "), F.lit("")))
        return F.struct(F.when(~plain.rlike(_ATTRIBUTION), level).alias("level"), F.regexp_replace(line, _QUOTED + r"\x20?", "").alias("line"))

    return F.transform(F.split(text, r"\r?\n"), split)


def _passage(level: int) -> Column:
    """The lines of one level, of the column ``lines``."""
    return F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["line"])


def _hash(passage: Column) -> Column:
    """Hash of a passage whatever its case, white space and line breaks; null if it has no text."""
    plain = F.trim(F.regexp_replace(F.lower(passage), r"\s++", " "))
    return F.when(plain != "", F.md5(plain))


def latest_before(rows: DataFrame, parts: int) -> DataFrame:
    """For every row with an ``ask``, the largest ``message`` below its own among the rows of its ``key`` without one, or null.

    Rows are dealt out by ranges of key and message, so that a key which very many rows share spans several tasks.  Each
    task looks back inside its range; what a range finds nothing for gets the last offer of the ranges before it.
    """
    dealt = cut(rows.repartitionByRange(parts, "key", "message").withColumn("part", F.spark_partition_id()))
    offer = F.when(F.col("ask").isNull(), F.col("message"))
    here = Window.partitionBy("key", "part").orderBy("message", F.col("ask").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range of the key
    carried = dealt.groupBy("key", "part").agg(F.max(offer).alias("last")).withColumn("carried", F.max("last").over(before)).drop("last")
    found = dealt.withColumn("found", F.last(offer, ignorenulls=True).over(here)).where("ask IS NOT NULL")
    return found.join(carried.where("carried IS NOT NULL"), ["key", "part"], "left").select("message", "ask", F.coalesce("found", "carried").alias("found"))


def conversations(messages: DataFrame, id_col: str = "message_id", order_col: str = "sent", text_col: str = "text") -> DataFrame:
    """Every row of ``messages`` in its conversation, with the quotations taken out of its text.

    Adds ``conversation_id`` (id of the first message), ``parent_id`` and ``depth`` (number of replies up to the first
    message), in place of input columns of these names; ordered by ``conversation_id``, ``depth`` and ``order_col``, a conversation reads in the order of its replies.

    A line's level is its number of leading ``>``.  What a message quotes at the first level is looked up, by a hash of the
    normalised passage, among what earlier messages say themselves.  A message that also quoted the same passage as the second
    level shows comes first, then any with the whole passage, then one that contains the longest line quoted; among several of a sort, the latest before the
    reply counts.

    Messages that quote nothing, or nothing known, start a conversation.  Null texts say and quote nothing.  Rows that repeat an
    id share the parent found for it; rows without an id stand alone, with no conversation.
    """
    messages = messages.drop("conversation_id", "parent_id", "depth")
    read = messages.where(F.col(id_col).isNotNull()).select(F.struct(F.col(order_col).alias("sent"), F.col(id_col).alias("id")).alias("message"),
                                                            _lines(F.coalesce(F.col(text_col), F.lit(""))).alias("lines"))
    own, quoted, before = (_hash(F.array_join(_passage(level), "\n")) for level in range(3))
    longest = F.element_at(F.array_sort(F.transform(_passage(1), lambda x: F.struct(F.length(x).alias("n"), x.alias("line")))), -1)["line"]
    said = cut(read.select("message", own.alias("own"), quoted.alias("quoted"), before.alias("before"), F.when(F.size(_passage(1)) > 0, _hash(longest)).alias("line"),
                           F.array_distinct(F.transform(_passage(0), _hash)).alias("lines")))

    def key(kind: str, *parts: str) -> Column:
        return F.when(F.col(parts[0]).isNotNull(), F.concat_ws(" ", F.lit(kind), *[F.coalesce(p, F.lit("-")) for p in parts]))

    offers = F.concat(F.array(key("context", "own", "quoted"), key("whole", "own")), F.transform("lines", lambda x: F.concat(F.lit("line "), x)))
    asks = F.array(*[F.struct(F.lit(i).alias("ask"), k.alias("key")) for i, k in enumerate((key("context", "quoted", "before"), key("whole", "quoted"), key("line", "line")))])
    rows = said.select("message", F.lit(None).cast("int").alias("ask"), F.explode(offers).alias("key")).union(
        said.where("quoted IS NOT NULL").select("message", F.explode(asks).alias("x")).select("message", "x.ask", "x.key")).where("key IS NOT NULL")
    found = latest_before(rows, int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    best = F.coalesce(*[F.max(F.when(F.col("ask") == i, F.col("found"))) for i in range(3)])
    parents = found.groupBy("message").agg(best["id"].alias("parent")).groupBy(F.col("message.id").alias("id")).agg(F.min("parent").alias("parent"))
    places = _climb(said.select(F.col("message.id").alias("id")).distinct().join(parents, "id", "left"))
    texts = messages.withColumn("lines__", _lines(F.col(text_col)))
    told = F.trim(F.array_join(F.transform(F.filter("lines__", lambda x: x["level"] == 0), lambda x: x["line"]), "\n"))
    return texts.withColumn(text_col, told).drop("lines__").join(places, F.col(id_col) == F.col("__id"), "left").drop("__id")


def _climb(parents: DataFrame) -> DataFrame:
    """First message and depth for every ``id``: each turn doubles the number of steps that a message looks up."""
    state = cut(parents.select("id", "parent", F.coalesce("parent", "id").alias("top"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"),
                               F.col("parent").isNull().alias("done")))
    while not state.where("NOT done").isEmpty():
        above = state.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        moved = (state.where("NOT done").join(above, "top", "left")
                 .select("id", "parent", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                         F.coalesce("ends", F.lit(True)).alias("done")))
        state = cut(state.where("done").union(moved))
    return state.select(F.col("id").alias("__id"), F.col("top").alias("conversation_id"), F.col("parent").alias("parent_id"), "depth")
