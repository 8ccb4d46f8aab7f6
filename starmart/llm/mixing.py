"""Mixing document sources to target weights."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import materialize
from starmart.sources.tables import read_table

#: Rows of a table that may be sent to every executor.
BROADCAST_ROWS = 100_000
#: Ranges of keys with the words that a document in them may have.
PICKS = "array<struct<after: bigint, stop: bigint, most: double>>"


def word_count(text: str | Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def fill_targets(sources: DataFrame, total: float | Column, max_epochs: float = 2.0) -> DataFrame:
    """Share ``total`` words among sources by weight, none above ``max_epochs`` times its size.

    ``sources`` has one row per source with ``source_size`` and ``weight``;
    ``target`` is added. What a full source cannot take goes to the others in
    proportion to their weights, again and again until it fits. That ends
    with one water level: a source is full exactly if everything fits in when
    all are filled to the level at which it overflows, so ordered sums over
    the sources find the same targets without repeating. A source without a
    positive weight gets nothing, and if ``total`` exceeds all limits, every
    source is full.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    by_level = Window.orderBy("_level")
    everyone = Window.partitionBy()
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_limit", F.when(F.col("_weight") > 0, limit).otherwise(0.0))
        .withColumn("_level", F.when(F.col("_weight") > 0, F.col("_limit") / F.col("_weight")).otherwise(0.0))
        .withColumn("_above", F.sum("_weight").over(everyone) - F.sum("_weight").over(by_level))
        .withColumn("_full", F.sum("_limit").over(by_level) + F.col("_level") * F.col("_above") <= total)
        .withColumn("_rest", total - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(everyone))
        .withColumn("_open", F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(everyone))
        .withColumn("target", F.when(F.col("_full"), F.col("_limit")).otherwise(F.col("_weight") * F.col("_rest") / F.col("_open")))
        .drop("_weight", "_limit", "_level", "_above", "_full", "_rest", "_open")
    )


def _bounded(table: DataFrame) -> DataFrame:
    """``table``, sent to every executor if it is small enough."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def plan_mix(
    docs: DataFrame, weights: tuple[float, ...], *, share: float, max_epochs: float = 2.0, seed: int = 0,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """How often to take the documents of each source.

    Sources in code point order, NULL last, get ``weights`` in turn, and
    together ``share`` times the words of all documents. Returns per source
    its size, its ``target``, ``whole`` (how often every document is taken)
    and ``picks``: documents whose seeded key lies between ``after`` and
    ``stop``, and that have ``most`` words or less, are taken once more.

    Documents are picked in the order of their keys until one does not fit
    into the words still missing. It is passed over, and picking goes on behind
    it with those that fit, until none is left that does. If one more document
    then comes nearer to the target than none, the nearest is taken too.

    Words are summed per range of keys first, and single documents are only
    looked at in the range that holds the stop. Both steps see about the
    square root of the number of documents, whatever share a source has.
    """
    size = word_count(text_col)
    rows = materialize(
        docs.select(F.col(source_col).alias("source"), size.alias("size"), _key(id_col, seed).alias("key")), "mix"
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighted = materialize(totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)), "mix")
    total, n = weighted.agg(F.sum("source_size"), F.sum("n")).first()
    targets = fill_targets(weighted.drop("n"), F.lit(share * (total or 0)), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(
        targets.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix"
    )

    shift = 63 - max(1, math.ceil(math.log2(n or 1) / 2))
    rows = rows.withColumn("part", F.shiftright("key", shift))
    few = targets.count() <= BROADCAST_ROWS
    near = F.broadcast if few else lambda table: table
    ordered = Window.partitionBy("_source").orderBy("part")
    picks = None
    left = targets.select(F.col("source").alias("_source"), F.lit(-1).cast("bigint").alias("after"), F.col("rest").alias("most")).where("most >= 1")
    while not left.isEmpty():
        fitting = rows.join(near(left), F.col("source").eqNullSafe(F.col("_source"))).where("key > after and size <= most")
        edges = (
            fitting.groupBy("_source", "part", "most")
            .agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(ordered) - F.col("words"))
            .where("before <= most and most < before + words")
            .select(F.col("_source").alias("_edge"), F.col("part").alias("_part"), "before")
        )
        inside = fitting.join(near(materialize(edges, "mix")), F.col("_source").eqNullSafe(F.col("_edge")) & (F.col("part") == F.col("_part")))
        reached = F.col("before") + F.sum("size").over(Window.partitionBy("_edge").orderBy("key"))
        stops = (
            inside.withColumn("reached", reached)
            .groupBy("_edge", "before")
            .agg(F.min(F.when(F.col("reached") > F.col("most"), F.col("key"))).alias("stop"), F.max(F.when(F.col("reached") <= F.col("most"), F.col("reached"))).alias("last"))
            .select("_edge", "stop", F.coalesce("last", "before").alias("words"))
        )
        # Without a stop all that fit are taken, and nothing fits any more.
        every = fitting.groupBy(F.col("_source").alias("_every")).agg(F.sum("size").alias("all"))
        step = (
            left.join(stops, F.col("_source").eqNullSafe(F.col("_edge")), "left")
            .join(every, F.col("_source").eqNullSafe(F.col("_every")), "left")
            .select("_source", "after", "stop", "most", (F.col("most") - F.coalesce("words", "all", F.lit(0))).alias("missing"))
        )
        step = materialize(step, "mix")
        picks = step if picks is None else picks.union(step)
        left = step.where("stop is not null and missing >= 1").select("_source", F.col("stop").alias("after"), F.col("missing").alias("most"))
    if picks is None:
        return targets.select("source", "source_size", "target", "whole", F.array().cast(PICKS).alias("picks"))
    pick = F.struct("after", F.coalesce("stop", F.lit((1 << 63) - 1)).alias("stop"), "most")
    picks = picks.groupBy("_source").agg(F.collect_list(pick).cast(PICKS).alias("picks"), F.min("missing").alias("missing"))
    picks = materialize(picks, "mix")
    over = F.col("size") - F.col("missing")
    nearest = (
        rows.join(near(picks), F.col("source").eqNullSafe(F.col("_source")))
        .where((over > 0) & (over < F.col("missing")) & ~_picked(F.col("picks"), F.col("key"), F.col("size")))
        .groupBy(F.col("_source").alias("_filled"))
        .agg(F.min(F.struct("size", "key")).alias("one"))
        .select("_filled", F.array(F.struct(F.col("one.key") - 1, F.col("one.key") + 1, "one.size")).cast(PICKS).alias("more"))
    )
    return (
        targets.join(picks, F.col("source").eqNullSafe(F.col("_source")), "left")
        .join(nearest, F.col("source").eqNullSafe(F.col("_filled")), "left")
        .select("source", "source_size", "target", "whole", F.concat("picks", F.coalesce("more", F.array().cast(PICKS))).alias("picks"))
    )


def _picked(picks: Column, key: Column, size: Column) -> Column:
    """Whether a document is among ``picks``; its size is only asked for if its key is."""
    most = F.array_max(F.transform(F.filter(picks, lambda p: (p["after"] < key) & (key < p["stop"])), lambda p: p["most"]))
    return F.when(most.isNull(), False).otherwise(size <= most)


def _key(id_col: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)


def _copies(id_col: str, seed: int, size: Column) -> Column:
    return F.col("_mix.whole") + _picked(F.col("_mix.picks"), _key(id_col, seed), size).cast("int")


def _with_plan(docs: DataFrame, plan: DataFrame, source_col: str) -> DataFrame:
    plan = materialize(plan.select(F.struct(*plan.columns).alias("_mix")), "mix")
    return docs.join(_bounded(plan), F.col(source_col).eqNullSafe(F.col("_mix.source")))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...], *, share: float, seed: int = 0,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options,
) -> DataFrame:
    """``docs`` with every row repeated as often as :func:`plan_mix` says, or left out.

    The choice depends on the ids, the sizes and the seed alone, so reruns agree.
    Equal rows are taken together. A NULL source is a source of
    its own, and NULL or empty texts count no words.
    """
    plan = plan_mix(docs, weights, share=share, seed=seed, id_col=id_col, source_col=source_col, text_col=text_col, **options)
    copies = F.explode(F.array_repeat(F.lit(0), _copies(id_col, seed, word_count(docs[text_col]))))
    return _with_plan(docs, plan, source_col).select(*(docs[c] for c in docs.columns), copies.alias("_copy")).drop("_copy")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from each document when sources weigh 3, 1, 2 in turn and share 150% of all words."""
    docs = read_table(spark, sf_dir, "documents")
    rows = materialize(docs.select("doc_id", "source", word_count("text").alias("size")), "mix")
    plan = plan_mix(docs, (3, 1, 2), share=1.5)
    return _with_plan(rows, plan, "source").select(
        "doc_id", "size", "_mix.source_size", "_mix.target", (F.col("size") * _copies("doc_id", 0, F.col("size"))).alias("taken")
    )
