"""Near-duplicate documents by SimHash and multi-index hashing."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.llm.graph import connected_components
from starmart.llm.worker_memory import release
from starmart.session import materialize
from starmart.sources.tables import read_table

HASH_SEED = 42


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Every shingle of ``shingle`` words counts as often as it occurs; a text
    with fewer words is one shingle, and one without words has fingerprint 0.
    A bit is set when more than half of the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """:func:`simhash` of a text column, as a signed bigint."""

    @pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        release()
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _segments(max_bits: int) -> list[int]:
    """Masks that split 64 bits into so many segments that two fingerprints
    within ``max_bits`` differ by one bit at most in at least one of them."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    ``fingerprints`` has one bigint column without repeats. Each fingerprint
    is stored once per segment. Each also looks up, per segment, its own value
    and every value one bit away; whatever it finds is compared in full.

    Spark takes the lookups for as small as the fingerprints they are made
    from, so the join is told to shuffle both sides instead of broadcasting one.
    """
    fp = fingerprints.columns[0]
    masks = _segments(max_bits)
    tables = F.array(*(F.struct(F.lit(i).alias("segment"), F.lit(_signed(m)).alias("mask")) for i, m in enumerate(masks)))
    balls = F.array(
        *(
            F.struct(F.lit(i).alias("segment"), F.lit(_signed(m)).alias("mask"), F.lit(_signed(flip)).alias("flip"))
            for i, m in enumerate(masks)
            for flip in (0, *(1 << bit for bit in range(64) if m >> bit & 1))
        )
    )
    stored = fingerprints.select(F.col(fp).alias("b"), F.inline(tables)).select(
        "b", "segment", F.col("b").bitwiseAND(F.col("mask")).alias("value")
    )
    probes = fingerprints.select(F.col(fp).alias("a"), F.inline(balls)).select(
        "a", "segment", F.col("a").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask")).alias("value")
    )
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return (
        probes.join(stored.hint("merge"), ["segment", "value"])
        .where(near)
        .select("a", "b")
        .distinct()
    )


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """Every row's ``id``, ``tie`` (a hash of its text), fingerprint ``fp``, ``group`` and the group's smallest id ``first``."""
    rows = docs.select(F.col(id_col).alias("id"), _tie(text_col).alias("tie"), fingerprint(text_col, shingle).alias("fp"))
    rows = materialize(rows, "simhash")
    distinct = materialize(rows.groupBy("fp").agg(F.min("id").alias("first")), "simhash")
    groups = connected_components(near_fingerprints(distinct.select("fp"), max_bits))
    member = distinct.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("group")
    )
    lowest = member.groupBy("group").agg(F.min("first").alias("first"))
    return rows.join(member.select("fp", "group").join(lowest, "group"), "fp")


def _tie(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` or less.

    Returns one row per input row: the id column, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id in its group. Copies are
    folded into one fingerprint before any search, so a group of copies costs
    as much as one document. NULL and empty texts have fingerprint zero and
    are linked like any other; a NULL id is never the smallest one unless its
    whole group has none. Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle, max_bits).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: that of the smallest id.

    Rows without an id, or with the same one, only give way to near duplicates of their text.
    """
    groups = _grouped(docs, id_col, text_col, shingle, max_bits).groupBy("group")
    kept = groups.agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "tie")).alias("kept")).select(
        F.col("kept.id").alias("_kept"), F.col("kept.tie").alias("_kept_tie")
    )
    same = F.col(id_col).eqNullSafe(F.col("_kept")) & (F.col("_tie") == F.col("_kept_tie"))
    return docs.withColumn("_tie", _tie(text_col)).join(kept, same, "left_semi").dropDuplicates([id_col, "_tie"]).drop("_tie")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, at most three differing bits."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
