"""Passages that documents share word for word, found by anchors in fixed blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.sources.tables import read_table

#: Words in the shortest passage that counts as a repeat.
WINDOW = 20
#: Characters of text that one task holds at once, more only for a single longer text.
CHUNK = 16_000_000

_MIX = np.uint64(0x9E3779B97F4A7C13)
#: The low bits of a sent anchor tell whether it fills a block of the index and whether it occurs twice or more in its chunk.
_BLOCK, _AGAIN = 1, 2
_ANCHOR = np.uint64((1 << 30) - 1)


def _cut(docs: DataFrame, chunk: int) -> tuple[DataFrame, int]:
    """Number consecutive documents, in the order of ``id`` and ``tie``, as ``chunk`` of bounded size, and count the chunks.

    The driver and the tasks hold 16 bytes for every chunk.
    """

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        room = 0
        for batch in batches:
            first = []
            for i, size in enumerate(batch["size"].to_pylist()):
                if size > room:
                    first.append(i)
                    room = chunk
                room -= size
            yield batch.take(pa.array(first, pa.int64()))

    sizes = docs.select("id", "tie", (F.length("text") + 1).alias("size"))
    ordered = sizes.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    bounds = _keys(ordered.mapInArrow(starts, sizes.schema).select("id", "tie").toPandas())
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(bounds))

    @pandas_udf("int")
    def number(ids: pd.Series, ties: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, _keys(pd.DataFrame({"id": ids, "tie": ties})), "right") - 1)

    return docs.withColumn("chunk", number("id", "tie")), max(1, len(bounds))


def _keys(rows: pd.DataFrame) -> np.ndarray:
    """Pairs of integers as complex byte strings that sort like the pairs."""
    pairs = rows[["id", "tie"]].to_numpy(np.int64) ^ np.int64(-(1 << 63))
    return np.ascontiguousarray(pairs.astype(">i8")).view("S16").ravel()


class Chunk:
    """The hashed words of consecutive documents."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("id", "ascending"), ("tie", "ascending")])
        parts = []
        for text in self.docs["text"]:
            words = text.as_py().encode().split()
            parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.words = np.concatenate([*parts, np.zeros(0, np.uint64)])
        ends = np.cumsum(self.sizes)
        self.place = np.arange(len(self.words)) - np.repeat(ends - self.sizes, self.sizes)
        self.left = np.repeat(ends, self.sizes) - np.arange(len(self.words))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Where ``n`` words of one document follow one another, and their common hashes."""
        total = np.zeros(max(0, len(self.words) - n + 1), np.uint64)
        for k in range(n):
            total = total * _MIX + self.words[k : k + len(total)]
        total ^= total >> np.uint64(29)
        at = np.flatnonzero(self.left >= n)
        return at, total[at]


def _anchors(chunk: Chunk, window: int, buckets: int) -> tuple[np.ndarray, ...]:
    """The distinct anchors of a chunk by bucket, with their marks, and where they are.

    An anchor is half a window. Those at multiples of its length are the
    blocks of the index, and all others probe it.
    """
    half = window // 2
    at, grams = chunk.grams(half)
    keys = grams % np.uint64(buckets) << np.uint64(30) | grams >> np.uint64(32) & _ANCHOR
    distinct, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    marks = np.where(count > 1, _AGAIN, 0)
    marks[which[chunk.place[at] % half == 0]] |= _BLOCK
    return distinct, marks, at, which


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """The buckets in sorted anchor keys, with the range of each."""
    cuts = np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(30))
    for bucket in np.flatnonzero(np.diff(cuts)).tolist():
        yield bucket, int(cuts[bucket]), int(cuts[bucket + 1])


def _packets(rows: list[tuple], kind: str) -> pa.Table:
    """Sent rows of two numbers and one array."""
    names = {"anchors": ("bucket", "chunk", "packed"), "replies": ("chunk", "bucket", "packed")}[kind]
    columns = list(zip(*rows)) or [(), (), ()]
    types = (pa.int32(), pa.int32(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=list(names))


def _received(table: pa.Table, dtype: str) -> tuple[np.ndarray, list[int], np.ndarray]:
    """The arrays of all packets in a row, the chunk of each packet, and its number on every item."""
    table = table.sort_by("chunk")
    arrays = [np.frombuffer(p.as_py(), dtype) for p in table["packed"]]
    return np.concatenate(arrays), table["chunk"].to_pylist(), np.repeat(np.arange(len(arrays)), [len(a) for a in arrays])


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For every chunk, a bit per anchor it sent: whether a block of the index and another place hold the same words."""
    sent, chunks, packet = _received(table, "<u4")
    order = np.argsort(sent >> 2, kind="stable")
    begins = np.flatnonzero(np.diff(sent[order] >> 2, prepend=np.uint32(0xFFFFFFFF)))
    marks = np.bitwise_or.reduceat(sent[order], begins)
    size = np.diff(begins, append=len(sent))
    hit = np.empty(len(sent), bool)
    hit[order] = np.repeat((marks & _BLOCK > 0) & ((size > 1) | (marks & _AGAIN > 0)), size)
    bucket = table["bucket"][0].as_py()
    return _packets([(c, bucket, np.packbits(hit[packet == i]).tobytes()) for i, c in enumerate(chunks)], "replies")


def _earlier_windows(table: pa.Table) -> pa.Table:
    """For every chunk, the windows it sent that an earlier chunk has too."""
    sent, chunks, packet = _received(table, "<u8")
    order = np.argsort(sent, kind="stable")
    later = np.zeros(len(sent), bool)
    later[order[1:]] = sent[order[1:]] == sent[order[:-1]]
    bucket = table["bucket"][0].as_py()
    ends = np.searchsorted(packet, np.arange(len(chunks) + 1))
    found = [(c, bucket, sent[a:b][later[a:b]].tobytes()) for c, (a, b) in zip(chunks, pairwise(ends.tolist()))]
    return _packets([row for row in found if row[2]], "replies")


def drop_repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, chunk: int = CHUNK
) -> DataFrame:
    """Remove every passage of ``window`` words or more that already stands earlier in the corpus.

    Earlier is a smaller id, or the same document further up. Returns one row
    per input row: the id, ``n_words``, ``n_removed`` and ``kept``, the words
    that are left, joined by single spaces. Words are whatever ASCII white
    space separates. ``window`` is even and the id an integer. NULL and empty
    texts have no words; NULL ids come first; rows that share an id are
    ordered by a hash of their text. Other columns are ignored.

    Whatever two places have in common over a window holds one block of the
    earlier place whole, if blocks are half as long. So every chunk of
    consecutive documents sends its blocks and, as probes, all its other word
    sequences of that length, each only once. Where one hits, the repeat is extended
    window by window: chunks exchange the windows around their hits, and each
    learns which of them an earlier chunk has. A passage shared by any number
    of documents is so sent once by every chunk, and no pairs are formed.
    Anchors are compared by 30 bits within their bucket, since a false one only
    costs some windows more; windows by 64 bits within theirs.
    """
    half = window // 2
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("own"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63))).alias("id"),
        F.xxhash64(text).alias("tie"), text.alias("text"),
    )
    rows, buckets = _cut(rows, chunk)
    number = "chunk int, bucket int, packed binary"

    def send_anchors(table: pa.Table) -> pa.Table:
        keys, marks, *_ = _anchors(Chunk(table), window, buckets)
        sent = ((keys & _ANCHOR) << np.uint64(2) | marks.astype(np.uint64)).astype("<u4")
        own = table["chunk"][0].as_py()
        return _packets([(bucket, own, sent[a:b].tobytes()) for bucket, a, b in _by_bucket(keys, buckets)], "anchors")

    def send_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return _packets([], "anchors")
        part = Chunk(table)
        keys, _, at, which = _anchors(part, window, buckets)
        bits = dict(zip(replies["bucket"].to_pylist(), replies["packed"].to_pylist()))
        hit = np.zeros(len(keys), bool)
        for bucket, a, b in _by_bucket(keys, buckets):
            hit[a:b] = np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=b - a)
        hits = np.zeros(len(part.words) + 1, np.int64)
        hits[at + 1] = hit[which]
        hits = np.cumsum(hits)
        starts, grams = part.grams(window)
        near = hits[np.minimum(starts + half + 1, len(hits) - 1)] > hits[starts]
        grams = np.unique(grams[near])
        bucket = _spread(grams, buckets)
        order = np.argsort(bucket, kind="stable")
        grams, cuts = grams[order].astype("<u8"), np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
        own = table["chunk"][0].as_py()
        return _packets([(k, own, grams[a:b].tobytes()) for k, (a, b) in enumerate(pairwise(cuts)) if b > a], "anchors")

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        part = Chunk(table)
        starts, grams = part.grams(window)
        seen = np.frombuffer(b"".join(replies["packed"].to_pylist()), "<u8")
        repeated = np.ones(len(grams), bool)
        repeated[np.unique(grams, return_index=True)[1]] = False
        repeated |= np.isin(grams, seen)
        cover = np.zeros(len(part.words) + 1, np.int64)
        cover[starts[repeated]] += 1
        cover[starts[repeated] + window] -= 1
        keep = np.cumsum(cover[:-1]) == 0
        ends = np.cumsum(part.sizes).tolist()
        kept, removed = [], []
        for text, size, end in zip(part.docs["text"], part.sizes.tolist(), ends):
            own = keep[end - size : end]
            kept.append(b" ".join(compress(text.as_py().encode().split(), own.tolist())))
            removed.append(size - int(own.sum()))
        return pa.table(
            [part.docs["own"], pa.array(part.sizes), pa.array(removed, pa.int64()), pa.array(kept).cast(pa.string())],
            names=["own", "n_words", "n_removed", "kept"],
        )

    anchors = rows.groupBy("chunk").applyInArrow(send_anchors, "bucket int, chunk int, packed binary")
    hits = anchors.groupBy("bucket").applyInArrow(_shared_anchors, number)
    windows = rows.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(send_windows, "bucket int, chunk int, packed binary")
    earlier = windows.groupBy("bucket").applyInArrow(_earlier_windows, number)
    own = f"own {docs.schema[id_col].dataType.simpleString()}, n_words bigint, n_removed bigint, kept string"
    found = rows.groupBy("chunk").cogroup(earlier.groupBy("chunk")).applyInArrow(remove, own)
    return found.withColumnRenamed("own", id_col)


def _spread(grams: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for every window, by other bits than those that sort it."""
    return ((grams * _MIX) >> np.uint64(33)) % np.uint64(buckets)


def repeated_passage_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of all documents that repeat earlier passages of 20 words, and a digest of what is left."""
    found = drop_repeated_passages(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
