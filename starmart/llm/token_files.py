"""Token ids as Arrow files of equal-length sequences."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType
from tokenizers import Tokenizer

from starmart.llm.worker_memory import kept
from starmart.session import materialize, new_run_dir
from starmart.sources.tables import read_table

#: Ids in a sequence, and sequences in a record batch.
SEQUENCE = 2048
BATCH = 256
#: Bytes of words and their ids that a worker remembers.
REMEMBERED = 100_000_000

_BEFORE_WORD = re.compile(r" (?=\S)(?<=\S )")


class Encoder:
    """Encodes texts with a tokenizer, each distinct word only once.

    A byte-level BPE tokenizer never merges across a single space between two
    words, so the ids of a text are those of its words in a row. For any other
    kind of tokenizer whole texts are encoded.
    """

    def __init__(self, definition: str, dtype: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = dtype
        known = json.loads(definition)
        split = known.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not known.get("normalizer")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in known.get("added_tokens", []))
        )
        self.words: dict[str, bytes] = {}
        self.held = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._encode(texts)
        split = [_BEFORE_WORD.split(t) for t in texts]
        first = self._encode([words[0] for words in split])
        if self.held > REMEMBERED:
            self.words.clear()
            self.held = 0
        new = list(set().union(*(words[1:] for words in split)).difference(self.words))
        encoded = self._encode([" " + w for w in new])
        self.words.update(zip(new, encoded))
        self.held += sum(map(getsizeof, new)) + sum(map(getsizeof, encoded))
        return [start + b"".join(map(self.words.__getitem__, words[1:])) for start, words in zip(first, split)]


def _encoder(definition: str, dtype: str) -> Encoder:
    """The worker's encoder, which later tasks of the same worker use again."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return kept(("tokenizer", zlib.crc32(definition.encode()), dtype), lambda: Encoder(definition, dtype))


class SequenceWriter:
    """Packs ids into sequences of ``length`` and writes them as one Arrow file.

    Every record batch but the last holds ``batch`` sequences, so sequence i
    is row i % batch of record batch i // batch and is read without copying.
    ``mask`` is false on the padding that ends the last sequence.
    """

    def __init__(self, sink, dtype: str, length: int, batch: int):
        self.type, self.dtype, self.length, self.batch = pa.from_numpy_dtype(dtype), np.dtype(dtype), length, batch
        self.schema = pa.schema([("input_ids", pa.list_(self.type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting = bytearray()

    def _write(self, raw: bytes, padding: int = 0) -> None:
        ids = np.frombuffer(raw + bytes(padding * self.dtype.itemsize), self.dtype)
        mask = np.arange(len(ids)) < len(ids) - padding
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def add(self, raw: bytes) -> None:
        self.waiting += raw
        full = self.length * self.batch * self.dtype.itemsize
        done = 0
        while len(self.waiting) - done >= full:
            self._write(bytes(self.waiting[done : done + full]))
            done += full
        del self.waiting[:done]

    def close(self) -> None:
        if self.waiting:
            self._write(bytes(self.waiting), -(len(self.waiting) // self.dtype.itemsize) % self.length)
        self.file.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, *, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    length: int = SEQUENCE, batch: int = BATCH,
) -> DataFrame:
    """Write the token ids of all documents, in ascending order of their id, to Arrow files.

    Returns the index of the files: ``doc_id``, ``file``, ``shard`` (files in
    this order continue one another), ``at`` (the document's first id in the
    file) and ``n_tokens``. Each document ends with ``end_id``; a NULL or
    empty text is that id alone. Rows that repeat an id lie together, and a
    NULL id comes first.

    Each task writes one file under a name of its own attempt and only files
    of successful tasks are in the index, so a repeated or lost task does no
    harm. ``folder`` is any URI that pyarrow can write; ``tokenizer`` is the
    path of a tokenizer definition, which the driver reads.
    """
    with open(tokenizer, encoding="utf-8") as source:
        definition = source.read()
    size = Tokenizer.from_str(definition).get_vocab_size()
    dtype = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    out = (
        StructType([rows.schema["doc_id"]])
        .add("file", StringType()).add("shard", IntegerType()).add("at", LongType()).add("n_tokens", LongType())
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, writer, at = TaskContext.get(), None, 0
        encode = _encoder(shared.value, dtype)
        end = np.array([end_id], dtype).tobytes()
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        for batch_ in batches:
            if writer is None:
                target, path = fs.FileSystem.from_uri(folder)
                sink = target.open_output_stream(f"{path}/{name}")
                writer = SequenceWriter(sink, dtype, length, batch)
            sizes = []
            for first in range(0, len(batch_), 500):
                for raw in encode([t or "" for t in batch_["text"].slice(first, 500).to_pylist()]):
                    writer.add(raw + end)
                    sizes.append(len(raw + end) // len(end))
            n = np.array(sizes, np.int64)
            starts = at + np.cumsum(n) - n
            at += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [batch_["doc_id"], pa.array([f"{folder}/{name}"] * len(n), pa.string()), pa.array([task.partitionId()] * len(n), pa.int32()), pa.array(starts), pa.array(n)],
                ["doc_id", "file", "shard", "at", "n_tokens"],
            )
        if writer is not None:
            writer.close()
            sink.close()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(write, out), "token-index")


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.file = pa.ipc.open_file(source)
        self.full = len(self.file.get_batch(0)) * self.file.schema.field("input_ids").type.list_size if self.file.num_record_batches else 0
        self.number, self.ids = -1, np.zeros(0)

    def read(self, at: int, n: int) -> Iterator[np.ndarray]:
        """The ids from ``at`` on, in pieces that are not copied."""
        while n:
            number, start = divmod(at, self.full)
            if number != self.number:
                self.number, self.ids = number, self.file.get_batch(number)["input_ids"].flatten().to_numpy()
            piece = self.ids[start : start + n]
            yield piece
            at, n = at + len(piece), n - len(piece)


def read_checksums(index: DataFrame) -> DataFrame:
    """Read every document of an index of :func:`write_token_files` back from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian
    32-bit integers, with the file and the place in it.
    """
    out = StructType([*index.schema.fields]).add("ids_crc32", LongType())

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for uri, at, n in zip(*(batch[c].to_pylist() for c in ("file", "at", "n_tokens"))):
                if uri != name:
                    name, file = uri, TokenFile(uri)
                crc = 0
                for piece in file.read(at, n):
                    crc = zlib.crc32(piece.astype("<u4").tobytes(), crc)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], [*batch.schema.names, "ids_crc32"])

    # One row per file, which is one per task that wrote: small enough for a single window and for every executor.
    files = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    bases = files.select("shard", before.alias("base"))
    return (
        index.mapInArrow(check, out)
        .join(F.broadcast(bases), "shard")
        .select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "file", "at")
    )


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and read them back, see :func:`read_checksums`.

    ``tokenizer`` defaults to the byte-level BPE definition in ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_checksums(write_token_files(docs, new_run_dir(docs.sparkSession, "tokens"), path, end_id=2))


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of all documents, read back with a checksum per document."""
    return tokenized(read_table(spark, sf_dir, "documents"))
