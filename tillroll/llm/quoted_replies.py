"""Rebuild conversations from messages that quote what they reply to.

Mail and forum archives often lack thread ids, but replies carry the text that they
answer behind ``>`` signs.  A message is taken apart into its own text and what it
quotes at each level.  Quoted passages are normalised and hashed, and looked up
among the texts that others wrote in the same mailbox.  Following the links back
gives each message its conversation and its place there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

#: Repeats of groups are possessive: others take a stack frame for each repeat.
_MARKS = r"^(?:[ \t]*+>)++"
_INTRODUCTION = r"^[ \t>]*(?:On|Le|Am|El) .{0,200}(?:wrote|écrit|schrieb|escribió) ?:[ \t]*$"
_CUT = "\u0001"


def _depth(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _normal(text: Column) -> Column:
    """The same for texts that differ in case, white space or line breaks only."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _at_depth(lines: Column, depth: Column) -> Column:
    """The text at one quote level; where other levels come between, a mark is left."""
    return F.array_join(F.transform(lines, lambda line: F.when(line["depth"] == depth, line["said"])
                                    .otherwise(F.lit(_CUT))), "\n")


def _whole(text: Column) -> Column:
    return _normal(F.replace(text, F.lit(_CUT), F.lit("\n")))


def _paragraphs(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, r"\n[ \t]*\n"), _normal), lambda p: p != "")


def _passages(text: Column) -> Column:
    """What stands together at one quote level, each followed by its paragraphs, the longest first.

    Paragraphs of less than half the longest one's length are left out: greetings and
    closings stand in many messages.
    """
    longest_first = lambda values: F.array_sort(values, lambda a, b: F.length(b) - F.length(a))
    main = lambda values: F.flatten(F.transform(F.array(values), lambda sorted_once: F.filter(
        sorted_once, lambda p: 2 * F.length(p) >= F.length(F.get(sorted_once, F.lit(0))))))
    return F.flatten(F.transform(F.split(text, f"(?:{_CUT}\n?+)++"), lambda passage: F.concat(
        F.filter(F.array(_normal(passage)), lambda p: p != ""), main(longest_first(_paragraphs(passage))))))


def split_quotes(messages: DataFrame) -> DataFrame:
    """Add ``own_text``, the ``keys`` by which others may quote it, and the keys that it ``quotes``.

    Both begin with a key over two levels: a message with what it answers, which
    tells apart equal messages such as a mere "thanks".  The keys of the whole text and
    of single passages follow.  Quotes of all levels are listed, the nearest first, so
    where the message answered is missing, the one before it takes its place.
    """
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\r?\n"), lambda line: ~line.rlike(_INTRODUCTION))
    parts = messages.withColumn("__lines", F.transform(lines, lambda line: F.struct(
        _depth(line).alias("depth"), F.regexp_replace(line, _MARKS + " ?", "").alias("said"))))
    depths = F.array_sort(F.array_distinct(F.filter(F.col("__lines")["depth"], lambda depth: depth > 0)))
    own = F.regexp_replace(_at_depth(F.col("__lines"), F.lit(0)), f"{_CUT}\n?", "")
    parts = parts.withColumns({
        "own_text": F.ltrim(F.rtrim(own, F.lit(" \t\n\x0b\x0c\r"))),
        "__levels": F.filter(F.transform(depths, lambda depth: _at_depth(F.col("__lines"), depth)),
                             lambda text: _whole(text) != "")})
    parts = parts.withColumn("__wholes", F.transform("__levels", _whole))
    level = lambda n: F.coalesce(F.get("__wholes", n), F.lit(""))
    both = lambda a, b: F.md5(F.concat(a, F.lit(_CUT), b).cast("binary"))
    single = lambda values: F.transform(values, lambda p: F.md5(p.cast("binary")))
    return parts.select(
        *messages.columns, "own_text",
        F.when(F.col("own_text") != "", F.array_distinct(F.concat(
            F.array(both(_normal(F.col("own_text")), level(F.lit(0)))),
            single(F.array(_normal(F.col("own_text")))), single(_paragraphs(F.col("own_text")))))).alias("keys"),
        F.array_distinct(F.flatten(F.transform("__levels", lambda text, n: F.concat(
            F.array(both(level(n), level(n + 1))), single(F.array(level(n))), single(_passages(text)))))).alias("quotes"))


def find_parents(parts: DataFrame) -> DataFrame:
    """``message_id`` and the ``parent_id`` of each message that quotes an earlier one.

    Of equal texts in a mailbox the latest before the reply counts.  Texts and quotes
    are lined up by time and cut into stretches, so one that thousands wrote is
    spread over tasks; what a stretch begins with is carried over from those before.
    """
    sent = F.struct("sent_at", "message_id").alias("sent")
    parts = parts.filter("message_id IS NOT NULL AND mailbox IS NOT NULL")
    written = parts.select("mailbox", sent, F.lit(None).cast("int").alias("rank"), F.explode("keys").alias("key"))
    asked = parts.select("mailbox", sent, F.posexplode("quotes").alias("rank", "key"))
    lined_up = cut_lineage(written.unionByName(asked).repartitionByRange("mailbox", "key", "sent")
                           .withColumn("stretch", F.spark_partition_id())
                           .withColumn("original", F.when(F.col("rank").isNull(), F.col("sent"))))
    earlier = Window.partitionBy("mailbox", "key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (lined_up.groupBy("mailbox", "key", "stretch").agg(F.max("original").alias("original"))
               .select("mailbox", "key", "stretch", F.max("original").over(earlier).alias("carried"))
               .filter("carried IS NOT NULL"))  # at most one for each stretch
    so_far = (Window.partitionBy("mailbox", "key", "stretch").orderBy("sent", F.col("rank").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (lined_up.withColumn("original", F.max("original").over(so_far)).filter("rank IS NOT NULL")
            .join(F.broadcast(carried), ["mailbox", "key", "stretch"], "left")
            .withColumn("original", F.coalesce("original", "carried")).filter("original IS NOT NULL")
            .groupBy(F.col("sent.message_id").alias("message_id"))
            .agg(F.min(F.struct("rank", "original"))["original"]["message_id"].alias("parent_id")))


def find_roots(parents: DataFrame) -> DataFrame:
    """The first message that each reply leads back to, and how many replies lie between.

    Each turn doubles the stretch that a message has gone back, so a conversation of
    a million replies takes twenty turns; messages that have arrived leave the work.
    """
    jumps = cut_lineage(parents.select("message_id", F.col("parent_id").alias("root"), F.lit(1).cast("long").alias("depth")))
    done = None
    while True:
        ahead = jumps if done is None else jumps.unionByName(done)
        step = ahead.select(F.col("message_id").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"))
        moved = cut_lineage(jumps.join(step, "root", "left").select(
            "message_id", F.coalesce("further", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("further").isNull().alias("there")))
        arrived = moved.filter("there").drop("there")
        done = arrived if done is None else done.unionByName(arrived)
        jumps = moved.filter("NOT there").drop("there")
        if jumps.isEmpty():
            return done


def build_conversations(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, in the order of replies.

    ``messages`` has ``message_id``, ``mailbox``, ``sent_at``, ``role`` and ``text``.
    ``conversation_id`` is the id of the first message and ``depth`` the number of
    replies from there.  A message that quotes nothing known begins a conversation;
    so does one with a null text, id or mailbox.  Repeated rows stay.
    """
    parts = cut_lineage(split_quotes(messages.select("message_id", "mailbox", "sent_at", "role", "text")))
    parents = cut_lineage(find_parents(parts))
    placed = parts.join(parents, "message_id", "left").join(find_roots(parents), "message_id", "left")
    return (placed.select(F.coalesce("root", "message_id").alias("conversation_id"),
                          F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "message_id", "parent_id",
                          "sent_at", "role", F.col("own_text").alias("text"))
            .repartitionByRange("conversation_id", "depth", "sent_at", "message_id")
            .sortWithinPartitions("conversation_id", "depth", "sent_at", "message_id"))
