"""Conversations rebuilt from messages that quote one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize


def quoted_lines(text: str) -> Column:
    """The lines of a message as structs of ``level``, the number of leading ``>``, and ``body``."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), r"\r?\n")
    mark = r"^(?:[ \t]*>)*"
    return F.transform(
        lines,
        lambda line: F.struct(
            F.regexp_count(F.regexp_extract(line, mark, 0), F.lit(">")).alias("level"),
            F.when(F.startswith(F.ltrim(line), F.lit(">")), F.ltrim(F.regexp_replace(line, mark, ""))).otherwise(line).alias("body"),
        ),
    )


def _passage(body: Column) -> Column:
    """A line without regard to case and white space, for comparing quotes with originals."""
    return F.lower(F.trim(F.regexp_replace(body, r"\s+", " ")))


def _levels(lines: Column) -> Column:
    """One hash per level of quotation, from the message's own text down, of all passages there in order."""
    said = F.filter(F.transform(lines, lambda x: F.struct(x["level"], _passage(x["body"]).alias("passage"))), lambda x: x["passage"] != "")
    deepest = F.coalesce(F.array_max(F.transform(said, lambda x: x["level"])), F.lit(0))
    at = lambda level: F.transform(F.filter(said, lambda x: x["level"] == level), lambda x: x["passage"])
    return F.transform(F.sequence(F.lit(0), deepest), lambda level: F.when(F.size(at(level)) > 0, F.xxhash64(at(level))).otherwise(0))


def _latest_before(asked: DataFrame, written: DataFrame) -> DataFrame:
    """Add ``original`` to ``asked``: the latest earlier message in ``written`` with the same ``hash`` and ``size``.

    Messages are looked up within a span of time first, and the last one of
    each earlier span is carried forward, so a passage that many messages
    share is spread over the spans.
    """
    key = ["hash", "size"]
    rows = asked.withColumn("wrote", F.lit(False)).unionByName(written.withColumn("wrote", F.lit(True)), allowMissingColumns=True)
    rows = materialize(rows.withColumn("source", F.when(F.col("wrote"), F.col("message"))), "quotations")
    spans = rows.groupBy(*key, "span").agg(F.max("source").alias("last"))
    earlier = Window.partitionBy(*key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(*key, "span", F.max("last").over(earlier).alias("carried"))
    # A message comes before its own text here, so it never answers itself.
    inside = Window.partitionBy(*key, "span").orderBy("message", "wrote").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("near", F.max("source").over(inside)).where("not wrote").join(carried, [*key, "span"])
    return found.withColumn("original", F.coalesce("near", "carried")).where("original is not null and original < message")


def link_quotations(messages: DataFrame, *, id_col: str = "id", sent_col: str = "sent", text_col: str = "text") -> DataFrame:
    """Find the message that each message answers by the passages it quotes.

    Returns one row per input row: ``id``, ``sent``, ``parent`` and ``text``
    without quoted lines. The parent is the latest earlier message that reads
    like all that is quoted, with its own quotes as far down as the answer
    repeats them; they tell apart messages of the same words. If there is none,
    as where an answer quotes single lines, each quoted line belongs to the
    latest earlier message that wrote it itself. The parent is then the one
    that the least nested matching quotes come from, and of several the one
    most text is quoted from, then the latest. A quote without original links
    to nothing, so a nested quote can stand in for a missing message.

    Ties in time are ordered by id; a NULL time comes first. NULL and empty
    texts quote nothing. Rows that repeat an id are parts of one message, sent
    when its first part was, and have one parent. A message without an id can
    answer others but has no answers.
    """
    rows = materialize(messages.select(F.col(id_col).alias("id"), F.col(sent_col).alias("sent"), F.col(text_col).alias("body")), "quotations")
    place = F.struct("sent")
    begun = rows.where("id is not null").groupBy("id").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    begun = begun.where("first != last").select("id", "first")
    first = F.when(F.col("first").isNull(), F.col("sent")).otherwise(F.col("first.sent"))
    placed = rows.join(begun, "id", "left").select(F.struct(first.alias("sent"), "id").alias("message"), "sent", "body")
    # The ranges of a sort by time are the spans, so there are as many as the cluster has shuffle partitions.
    spread = materialize(placed, "quotations").repartitionByRange("message").select(
        "message", "sent", F.spark_partition_id().alias("span"), quoted_lines("body").alias("lines")
    )
    spread = materialize(spread.withColumn("levels", _levels(F.col("lines"))), "quotations")
    lines = spread.select("message", "span", F.inline("lines")).select(
        "message", "span", "level", _passage(F.col("body")).alias("passage")
    ).where("passage != ''")
    lines = lines.select("message", "span", "level", F.xxhash64("passage").alias("hash"), F.length("passage").alias("size"))
    # Whole texts have the number of their levels, below zero, as size.
    deep = F.size("levels")
    whole = spread.where(F.col("levels")[0] != 0).select("message", "span", "levels", F.explode(F.sequence(F.lit(1), deep)).alias("n"))
    whole = whole.select("message", "span", F.xxhash64(F.slice("levels", F.lit(1), F.col("n"))).alias("hash"), (-F.col("n")).alias("size"))
    quoted = spread.where((deep > 1) & (F.get("levels", F.lit(1)) != 0)).select(
        "message", "span", F.lit(0).alias("level"), F.xxhash64(F.slice("levels", F.lit(2), deep - 1)).alias("hash"), (1 - deep).alias("size")
    )
    asked = quoted.union(lines.where("level > 0")).groupBy("message", "span", "level", "hash", "size").agg(F.count("*").alias("times"))
    written = whole.union(lines.where("level = 0").drop("level")).where("message.id is not null").distinct()
    parents = (
        _latest_before(asked, written)
        .groupBy("message", "original")
        .agg(F.min("level").alias("level"), F.sum(F.col("size") * F.col("times")).alias("quoted"))
        .groupBy("message")
        .agg(F.max(F.struct(-F.col("level"), "quoted", "original")).alias("best"))
        .select(F.col("message").alias("answer"), F.col("best.original").alias("parent"))
    )
    own = F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["body"])
    return spread.join(parents, F.col("message").eqNullSafe(F.col("answer")), "left").select(
        "message.id", "sent", F.col("parent.id").alias("parent"), F.trim(F.array_join(own, "\n"), F.lit("\n")).alias("text")
    )


def build_conversations(messages: DataFrame, **columns: str) -> DataFrame:
    """Conversations in reply order, without quotes.

    Adds ``conversation``, the id of the first message, and ``depth``, the
    number of answers between it and the message, to the result of
    :func:`link_quotations`. Rows are sorted by conversation, depth, time and
    id. Messages that neither quote nor are quoted are conversations of their
    own. Each pass doubles how far a message sees up its chain of answers, and
    passes end when all see the first message.
    """
    linked = materialize(link_quotations(messages, **columns), "conversations")
    chains = linked.groupBy("id").agg(F.min("parent").alias("top")).where("id is not null and top is not null")
    chains = chains.select("id", "top", F.lit(1).cast("bigint").alias("depth"), F.lit(True).alias("open"))
    chains = materialize(chains, "conversations")
    while not chains.where("open").isEmpty():
        above = chains.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        longer = chains.where("open").join(above, "top", "left").select(
            "id", F.coalesce("next", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("open"),
        )
        chains = materialize(longer.union(chains.where("not open")), "conversations")
    return (
        linked.join(chains.drop("open"), "id", "left")
        .select(F.coalesce("top", "id").alias("conversation"), F.coalesce("depth", F.lit(0)).alias("depth"), "id", "parent", "sent", "text")
        .orderBy("conversation", "depth", "sent", "id")
    )
