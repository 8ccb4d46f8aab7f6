"""Verbatim benchmark passages in training documents, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructType

from starmart.llm.worker_memory import release
from starmart.sources.tables import read_table

#: Words matched in a row before a passage counts as copied.
WINDOW = 10
#: Benchmark characters held by a task at once; a larger benchmark takes several passes.
BLOCK_CHARS = 16_000_000
#: Words in one suffix array.
SHARD_WORDS = 1_000_000

# Letters, digits and everything beyond ASCII stay, with A-Z lower-cased; the rest separates words.
_WORD_BYTES = bytes(
    b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; NULL has none."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _keys(ids: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(ids, ">u4").view(f"S{4 * ids.shape[1]}").ravel()


class BenchmarkSuffixes:
    """Every suffix of a block of benchmark items, cut to ``window`` words, ready for lookup.

    An item shorter than the window has one suffix: all of it. Items without
    words have none.
    """

    def __init__(self, items: list[tuple], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        by_text: dict[bytes, list] = {}
        for item_id, text in items:
            if found := words(text):
                ids = np.fromiter((self.numbers.setdefault(w, len(self.numbers) + 1) for w in found), np.uint32, len(found))
                by_text.setdefault(ids.tobytes(), []).append(item_id)
        self.item_ids = list(by_text.values())
        sizes = np.array([len(t) // 4 for t in by_text], np.int64)
        # Zeros fill up texts that are shorter than the window.
        ids = np.frombuffer(b"".join(t.ljust(4 * window, b"\0") for t in by_text) or bytes(4 * window), np.uint32)
        count = np.maximum(sizes - window, 0) + 1
        self.owners = np.repeat(np.arange(len(sizes), dtype=np.int32), count)
        self.offsets = (np.arange(len(self.owners)) - np.repeat(np.cumsum(count) - count, count)).astype(np.int32)
        self.lengths = np.minimum(sizes, window).astype(np.int32)[self.owners]
        at = np.arange(len(self.owners)) + self.owners.astype(np.int64) * (window - 1)
        table = np.lib.stride_tricks.sliding_window_view(ids.astype(">u4"), window)
        self.first_key = _keys(table[at])
        self.short = np.flatnonzero(self.lengths < window)
        inside = np.arange(window) < self.lengths[self.short, None]
        self.short_last_key = _keys(np.where(inside, table[at[self.short]], 0xFFFFFFFF))

    def matches(self, texts: list[list[bytes]]) -> tuple[np.ndarray, ...]:
        """All longest verbatim matches in a shard of documents.

        Returns arrays of document index, item text index, first word and
        number of words. Suffixes that hold a word no item has before they
        reach the shortest item suffix cannot match and stay out of the array.
        """
        none = (np.zeros(0, np.int64),) * 4
        if not len(self.lengths):
            return none
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.zeros(starts[-1] + self.window, np.int64)
        for at, text in zip(starts.tolist(), texts):
            ids[at : at + len(text)] = np.fromiter(map(self.numbers.get, text, repeat(0)), np.int64, len(text))
        gaps = np.flatnonzero(ids == 0)
        reach = np.repeat(gaps, np.diff(gaps, prepend=-1)) - np.arange(gaps[-1] + 1)
        suffixes = np.flatnonzero(reach >= self.lengths.min())
        keys = _keys(np.lib.stride_tricks.sliding_window_view(ids, self.window)[suffixes])
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        low = np.searchsorted(keys, self.first_key, "left")
        high = np.searchsorted(keys, self.first_key, "right")
        high[self.short] = np.searchsorted(keys, self.short_last_key, "right")
        count = high - low
        if not count.sum():
            return none
        which = np.repeat(np.arange(len(count)), count)
        at = suffixes[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
        # Matches that continue one another along the same item are one longer match.
        owner, shift = self.owners[which], at - self.offsets[which]
        order = np.lexsort((at, shift, owner))
        which, at, owner, shift = which[order], at[order], owner[order], shift[order]
        begins = np.r_[True, (np.diff(owner) != 0) | (np.diff(shift) != 0) | (np.diff(at) != 1)]
        ends = np.r_[begins[1:], True]
        first = at[begins]
        doc = np.searchsorted(starts, first, "right") - 1
        return doc, owner[begins], first - starts[doc], at[ends] + self.lengths[which[ends]] - first


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[Broadcast[BenchmarkSuffixes]]:
    """The benchmark in blocks, of which the driver holds one at a time."""
    items = benchmark.select(id_col, text_col)
    size = items.agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0))).first()[0]
    n = 1 + size // BLOCK_CHARS
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(n)) == k)
        yield benchmark.sparkSession.sparkContext.broadcast(BenchmarkSuffixes(block.collect(), window))


def _shards(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Consecutive documents as word lists, with the index of the first."""
    first, shard, size = 0, [], 0
    for i, text in enumerate(texts):
        shard.append(words(text.as_py()))
        size += len(shard[-1])
        if size >= SHARD_WORDS:
            yield first, shard
            first, shard, size = i + 1, [], 0
    if shard:
        yield first, shard


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """Where each document repeats ``window`` or more words of a benchmark item in a row.

    Returns one row per input row: the id, ``n_words`` and ``matches``, an
    array of (item, start, length) counted in words. Items shorter than the
    window match as a whole. Documents are indexed where they lie, a suffix
    array for every million words, and each benchmark suffix is searched in
    every array. The benchmark is held in memory in blocks of bounded size,
    and a benchmark of several blocks takes as many passes. NULL and empty
    texts have no words and no matches; an empty benchmark matches nothing.
    """
    item_type = benchmark.schema[item_col].dataType
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    arrow_type = to_arrow_type(item_type)
    match = StructType().add("item", item_type).add("start", LongType()).add("length", LongType())
    out = StructType([*keyed.drop("text").schema.fields]).add("n_words", LongType()).add("matches", ArrayType(match))
    passes = []
    for shared in _blocks(benchmark, item_col, item_text_col, window):
        def search(batches, shared=shared):
            release()
            suffixes = shared.value
            for batch in batches:
                for first, shard in _shards(batch["text"]):
                    doc, item, start, length = suffixes.matches(shard)
                    order = np.lexsort((start, doc))
                    doc, item, start, length = doc[order], item[order], start[order], length[order]
                    copies = np.array([len(x) for x in suffixes.item_ids], np.int64)[item]
                    ids = list(chain.from_iterable(suffixes.item_ids[i] for i in item.tolist()))
                    doc, start, length = (np.repeat(x, copies) for x in (doc, start, length))
                    ends = np.searchsorted(doc, np.arange(len(shard) + 1))
                    own = batch.slice(first, len(shard))
                    found = pa.StructArray.from_arrays(
                        [pa.array(ids, arrow_type), pa.array(start), pa.array(length)], ["item", "start", "length"]
                    )
                    yield pa.RecordBatch.from_arrays(
                        [
                            own["row"], own["id"], pa.array([len(x) for x in shard], pa.int64()),
                            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found),
                        ],
                        ["row", "id", "n_words", "matches"],
                    )

        passes.append(keyed.mapInArrow(search, out))
    result = passes[0]
    if len(passes) > 1:
        for more in passes[1:]:
            result = result.union(more)
        result = result.groupBy("row").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
        )
    return result.select(F.col("id").alias(id_col), "n_words", "matches")


def covered_words(matches: str) -> F.Column:
    """How many words lie in at least one of an array of matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], (m["start"] + m["length"]).alias("end"))))
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("reach"))
    return F.aggregate(
        spans,
        zero,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["reach"]))).alias("n"),
            F.greatest(acc["reach"], s["end"]).alias("reach"),
        ),
        lambda acc: acc["n"],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """``docs`` without the rows that repeat a benchmark passage, as :func:`benchmark_matches` finds them."""
    for shared in _blocks(benchmark, item_col, item_text_col, window):
        def clean(batches, shared=shared):
            release()
            for batch in batches:
                for first, shard in _shards(batch[text_col]):
                    keep = np.ones(len(shard), bool)
                    keep[shared.value.matches(shard)[0]] = False
                    yield batch.slice(first, len(shard)).filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents: words hit, items found and a digest of their ids."""
    found = benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    items = F.array_distinct(F.transform("matches", lambda m: m["item"]))
    return (
        found.withColumn("items", items)
        .withColumn("n_hit", covered_words("matches"))
        .select(
            "doc_id", "n_words", "n_hit",
            F.size("items").cast("bigint").alias("n_items"),
            F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            F.coalesce(F.array_max(F.transform("matches", lambda m: m["length"])), F.lit(0)).alias("longest_match"),
        )
    )
