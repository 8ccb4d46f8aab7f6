"""Toxicity scores from the nearest labelled examples."""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.llm.worker_memory import kept
from starmart.session import new_run_dir
from starmart.sources.tables import read_table

#: Labelled documents that the scorer learns from at most.
MAX_EXAMPLES = 20_000
#: Examples that vote on a document.
NEIGHBOURS = 15
#: Examples whose weights share one upper bound in the index.
BLOCK = 64
#: Most frequent terms, whose weights are kept by block, and texts that are looked up together.
COMMON, BATCH = 1024, 256
#: What a term counts that tells nothing about the label, where a telling one counts about 1.
PLAIN = 0.03
#: Letters of a word's beginning that count as a term of their own, for inflected and compound forms.
STEM = 4
#: Words whose terms a worker remembers, each of this length at most.
REMEMBERED, LONG = 500_000, 64

_WORD = re.compile(r"\w+")


def term_counts(text: str | None) -> Counter:
    """How often each lower-cased word, and each beginning of a longer word, occurs."""
    counts = Counter(_WORD.findall((text or "").lower()))
    stems = Counter()
    for word, n in counts.items():
        if len(word) > STEM:
            stems[word[:STEM] + "-"] += n
    counts.update(stems)
    return counts


def _packed(counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms, and how often each occurs."""
    return np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts)), np.fromiter(counts.values(), np.int32, len(counts))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges of ``size`` from ``start``, one range after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class _Terms(dict):
    """The numbers of a word and of its beginning among sorted term hashes, from 1, in the halves of one integer; 0 is unknown."""

    def __init__(self, keys: np.ndarray):
        super().__init__()
        self.keys = keys

    def _number(self, term: str) -> int:
        term_hash = xxhash.xxh64_intdigest(term)
        at = int(np.searchsorted(self.keys, np.uint64(term_hash)))
        return at + 1 if at < len(self.keys) and int(self.keys[at]) == term_hash else 0

    def __missing__(self, word: str) -> int:
        both = self._number(word) << 32 | (self._number(word[:STEM] + "-") if len(word) > STEM else 0)
        if len(word) <= LONG:
            self[word] = both
        return both


class ExampleIndex:
    """Exact nearest examples by weighted TF-IDF cosine from a block-max index.

    ``terms`` maps a term to its weight, ``examples`` are (id, label,
    {term: count}). Examples without any of the terms are kept out; their
    share of positive labels is the score of texts like them. Before it scores
    texts, it needs the ``scale`` that :func:`calibration` finds.
    """

    scale: tuple[np.ndarray, np.ndarray]

    def __init__(self, terms: dict[str, float], examples: list[tuple[int, int, dict[str, int]]], k: int = NEIGHBOURS):
        keys, order = np.unique(_packed(dict.fromkeys(terms, 1))[0], return_index=True)
        self._fill(keys, np.array(list(terms.values()), float)[order], [(i, y, *_packed(c)) for i, y, c in examples], k)

    @classmethod
    def of_hashes(cls, keys: np.ndarray, idf: np.ndarray, examples: list[tuple[int, int, np.ndarray, np.ndarray]], k: int = NEIGHBOURS) -> ExampleIndex:
        """The index of examples whose terms are hashed already; ``keys`` are sorted hashes and ``idf`` their weights."""
        index = cls.__new__(cls)
        index._fill(keys, idf, examples, k)
        return index

    def _fill(self, keys: np.ndarray, idf: np.ndarray, examples: list, k: int) -> None:
        self.k, self.keys, self.idf = k, keys, idf
        vectors = [(i, y, ids.astype(np.int32), w.astype(np.float32)) for i, y, h, n in examples for ids, w in [self._weighted(h, n)]]
        plain = [y for _, y, ids, _ in vectors if not len(ids)]
        self.base = (sum(y for _, y, *_ in examples) + 0.5) / (len(examples) + 1) if examples else 0.0
        self.plain = min(self.base, (sum(plain) + self.base) / (len(plain) + 1))
        vectors = [v for v in vectors if len(v[2])]
        held = np.bincount(np.concatenate([v[2] for v in vectors]), minlength=len(keys)) if vectors else np.zeros(len(keys), int)
        self.common = np.sort(np.argsort(-held, kind="stable")[:COMMON])
        # Examples of one language and topic share their strongest common term. They lie together, which keeps the bounds of blocks tight.
        among = np.zeros(len(keys), np.float32)
        among[self.common] = 1
        vectors.sort(key=lambda v: (v[2][np.argmax(v[3] * among[v[2]])], v[2][np.argmax(v[3])], v[0]))
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.labels = np.array([v[1] for v in vectors], float)
        terms = np.concatenate([*(v[2] for v in vectors), np.zeros(0, np.int32)])
        order = np.argsort(terms, kind="stable")
        self.start = np.append(0, np.cumsum(np.bincount(terms, minlength=len(keys))))
        self.at = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(v[2]) for v in vectors])[order]
        self.weights = np.concatenate([*(v[3] for v in vectors), np.zeros(0, np.float32)])[order]

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name not in ("_dense", "_known")}

    @cached_property
    def _known(self) -> _Terms:
        return _Terms(self.keys)

    def _text_vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The vector of :func:`term_counts` of a text."""
        counts = Counter(_WORD.findall((text or "").lower()))
        if len(self._known) > REMEMBERED:
            self._known.clear()
        both = np.fromiter(map(self._known.__getitem__, counts), np.int64, len(counts))
        ids, n = np.concatenate([both >> 32, both & 0xFFFFFFFF]), np.tile(np.fromiter(counts.values(), np.int64, len(counts)), 2)
        ids, n = ids[ids > 0] - 1, n[ids > 0]
        order = np.argsort(ids)
        begins = np.flatnonzero(np.diff(ids[order], prepend=-1))
        if not len(begins):
            return np.zeros(0, np.int64), np.zeros(0)
        ids, n = ids[order][begins], np.add.reduceat(n[order], begins)
        weights = (1 + np.log(n)) * self.idf[ids]
        return ids, weights / np.sqrt((weights**2).sum())

    def _vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        return self._weighted(*_packed(counts))

    def _weighted(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known terms in rising order, and their weights in a vector of length 1."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0)
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        ids = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        known = self.keys[ids] == hashes
        ids = ids[known]
        weights = (1 + np.log(counts[known])) * self.idf[ids]
        return ids, weights / np.sqrt((weights**2).sum()) if len(ids) else weights

    @cached_property
    def _dense(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The column of each common term, the weights of these terms by block, and their maxima."""
        blocks = -(-len(self.ids) // BLOCK)
        place = np.full(len(self.keys), -1, np.int32)
        place[self.common] = np.arange(len(self.common))
        dense = np.zeros((blocks * BLOCK, len(self.common)), np.float32)
        for column, term in enumerate(self.common):
            own = slice(self.start[term], self.start[term + 1])
            dense[self.at[own], column] = self.weights[own]
        dense = dense.reshape(blocks, BLOCK, -1)
        return place, dense, dense.max(1)

    @property
    def postings(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per term, the places of the examples that hold it and its weights there."""
        return [(self.at[a:b], self.weights[a:b]) for a, b in zip(self.start, self.start[1:])]

    def _examples(self, first: int, last: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The vectors of the examples ``first`` to ``last - 1``."""
        spots = np.flatnonzero((self.at >= first) & (self.at < last))
        spots = spots[np.argsort(self.at[spots], kind="stable")]
        terms = np.searchsorted(self.start, spots, "right") - 1
        cuts = np.searchsorted(self.at[spots], np.arange(first, last + 1)).tolist()
        return [(terms[a:b], self.weights[spots[a:b]]) for a, b in pairwise(cuts)]

    def nearest(self, ids: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine and their cosines; equal ones in index order."""
        return self._nearest([(ids, weights)], k)[0]

    def _nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """:meth:`nearest` of several vectors.

        Rare terms are summed from their lists. With the largest weights of the
        common terms in a block, that bounds the cosines in it. The blocks of
        the largest bounds are read first, and then those whose bound reaches
        the k-th best cosine found there.
        """
        if not len(self.ids):
            return [(np.zeros(0, np.int64), np.zeros(0))] * len(vectors)
        place, dense, most = self._dense
        at, listed, start = self.at, self.weights, self.start
        blocks = len(dense)
        common = np.zeros((len(vectors), dense.shape[2]), np.float32)
        cosines = np.zeros((len(vectors), blocks * BLOCK), np.float32)
        for row, (ids, weights) in enumerate(vectors):
            column = place[ids]
            common[row, column[column >= 0]] = weights[column >= 0]
            rare, own = ids[column < 0], weights[column < 0]
            size = start[rare + 1] - start[rare]
            spots = _ranges(start[rare], size)
            cosines[row] = np.bincount(at[spots], np.repeat(own, size) * listed[spots], blocks * BLOCK)
        cosines = cosines.reshape(len(vectors), blocks, BLOCK)
        bound = cosines.max(2) + common @ most.T + 1e-5

        def read(chosen: np.ndarray) -> None:
            for block in np.flatnonzero(chosen.any(0)):
                rows = np.flatnonzero(chosen[:, block])
                cosines[rows, block] += common[rows] @ dense[block].T

        ahead = min(blocks, -(-k // BLOCK) + 3)
        first = np.argpartition(-bound, ahead - 1, axis=1)[:, :ahead]
        done = np.zeros(bound.shape, bool)
        np.put_along_axis(done, first, True, 1)
        read(done)
        seen = np.take_along_axis(cosines, first[:, :, None], 1).reshape(len(vectors), -1)
        least = np.partition(seen, -k, axis=1)[:, -k] if k <= seen.shape[1] else np.zeros(len(vectors), np.float32)
        more = ~done & (bound >= least[:, None])
        read(more)
        done |= more
        found = []
        for row in range(len(vectors)):
            block, column = np.nonzero((cosines[row] >= max(least[row] - 1e-5, 1e-9)) & done[row][:, None])
            best, cosine = block * BLOCK + column, cosines[row, block, column].astype(float)
            top = np.lexsort((best, -np.round(cosine, 6)))[:k]
            found.append((best[top], cosine[top]))
        return found

    def _vote(self, best: np.ndarray, cosines: np.ndarray) -> float:
        """Share of positive labels, near examples counting more, with the base rate as one distant vote."""
        weights = cosines**2
        return float((weights @ self.labels[best] + 0.1 * self.base) / (weights.sum() + 0.1))

    def votes(self, first: int, last: int) -> Iterator[tuple[float, float]]:
        """The vote of all other examples on each of ``first`` to ``last - 1``, and its label."""
        for begin in range(first, last, BATCH):
            vectors = self._examples(begin, min(begin + BATCH, last))
            for n, (best, cosines) in enumerate(self._nearest(vectors, self.k + 1), begin):
                others = best != n
                yield self._vote(best[others][: self.k], cosines[others][: self.k]), float(self.labels[n])

    def scores(self, texts: Iterable[str | None]) -> Iterator[tuple[float, list[int]]]:
        """Per text, the probability of a positive label and the ids of the nearest examples."""
        for batch in batched(texts, BATCH):
            for best, cosines in self._nearest([self._text_vector(text) for text in batch], self.k):
                if len(best):
                    yield float(np.interp(self._vote(best, cosines), *self.scale)), self.ids[best].tolist()
                else:
                    yield self.plain, []


def term_weights(terms: np.ndarray, labels: np.ndarray, n: int) -> np.ndarray:
    """Weights of the terms 0, 1, ... from one row per example and term, with the example's label.

    Every term counts by its inverse document frequency among the ``n``
    examples. The more the labels of texts that hold it differ from those of
    all texts, the more it counts on top, as far as chance would hardly give
    such a difference for one of so many terms.
    """
    held = np.bincount(terms)
    p = np.bincount(terms, labels) / held
    q = np.clip(p @ held / max(held.sum(), 1), 1e-6, 1 - 1e-6)
    told = p * np.log(np.maximum(p, 1e-12) / q) + (1 - p) * np.log(np.maximum(1 - p, 1e-12) / (1 - q))
    told = np.maximum(told - math.log(10 * max(len(held), 1)) / held, 0)
    return np.log(1 + n / held) * (PLAIN + told)


def calibration(votes: Iterable[tuple[float, float]], base: float) -> tuple[np.ndarray, np.ndarray]:
    """Votes, and the share of positives among examples with such votes, which never falls.

    Neighbouring votes are pooled until their shares rise with the vote.
    """
    pools: list[list[float]] = []
    for vote, label in sorted(votes):
        pools.append([vote, label, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [(pools[-1][0] * pools[-1][2] + last[0] * last[2]) / (pools[-1][2] + last[2]), pools[-1][1] + last[1], pools[-1][2] + last[2]]
    return np.array([p[0] for p in pools]), np.array([(p[1] + base) / (p[2] + 1) for p in pools])


@dataclass
class Learned:
    """An index of examples in a file of the shared folder, and its scale; no file means that there are no examples."""

    file: str | None
    scale: tuple[np.ndarray, np.ndarray] | None = None

    def index(self) -> ExampleIndex:
        """The index, read once by every worker."""
        index = kept(("toxicity", self.file), self._read)
        index.scale = self.scale
        return index

    def _read(self) -> ExampleIndex:
        if self.file is None:
            return ExampleIndex({}, [])
        store, path = fs.FileSystem.from_uri(self.file)
        with store.open_input_stream(path, buffer_size=1 << 16) as source:
            return pickle.load(source)


def learn_examples(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", max_examples: int = MAX_EXAMPLES,
) -> Learned:
    """Index labelled documents, at most ``max_examples`` of them chosen by a hash of the id.

    All their terms are indexed, with the weights of :func:`term_weights`. One
    task builds the index and writes it to the shared folder, which is any URI
    that pyarrow can write; the driver only sees a vote per example. NULL
    labels and labels of unknown documents are ignored; without any label
    every score is 0.
    """
    spark = docs.sparkSession
    chosen = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label_col).alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(max_examples)
    )

    @pandas_udf("hashes binary, counts binary")
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[a.tobytes() for a in _packed(term_counts(t))] for t in texts], columns=["hashes", "counts"])

    examples = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("_id")
    )
    packed = examples.select("id", F.col("label").cast("int"), counted("text").alias("terms")).select("id", "label", "terms.*")
    folder = new_run_dir(spark, "toxicity-index")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [
            (i, y, np.frombuffer(h, np.uint64), np.frombuffer(n, np.int32))
            for batch in batches for i, y, h, n in zip(*(batch[c].to_pylist() for c in ("id", "label", "hashes", "counts")))
        ]
        if found:
            found.sort(key=lambda e: e[:2])
            index = ExampleIndex.of_hashes(*_weights(found), found)
            file = f"{folder}/{TaskContext.get().taskAttemptId()}.pickle"
            target, path = fs.FileSystem.from_uri(file)
            with target.open_output_stream(path) as sink:
                pickle.dump(index, sink, protocol=5)
            yield pa.RecordBatch.from_pydict({"file": [file], "size": [len(index.ids)], "base": [index.base]})

    built = packed.repartition(1).mapInArrow(build, "file string, size bigint, base double").first()
    if built is None:
        return Learned(None)
    learned = Learned(built["file"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            votes = np.array(list(learned.index().votes(ids[0], ids[-1] + 1))) if len(ids) else np.zeros((0, 2))
            yield pa.RecordBatch.from_arrays([pa.array(votes[:, 0]), pa.array(votes[:, 1])], ["vote", "label"])

    votes = spark.range(built["size"]).mapInArrow(judge, "vote double, label double").toPandas()
    learned.scale = calibration(zip(votes["vote"], votes["label"]), built["base"])
    return learned


def _weights(examples: list[tuple[int, int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of all terms, and their weights."""
    keys, terms = np.unique(np.concatenate([h for _, _, h, _ in examples]), return_inverse=True)
    labels = np.repeat([float(y) for _, y, *_ in examples], [len(h) for _, _, h, _ in examples])
    return keys, term_weights(terms, labels, len(examples))


def toxicity(learned: Learned, text_col: str = "text") -> Column:
    """A struct of ``score`` (0 to 1) and ``evidence``, the ids of the examples that voted.

    NULL and empty texts, like all texts without a known term, get the rate of
    positive labels among such examples.
    """

    @pandas_udf("score double, evidence array<bigint>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(learned.index().scores(texts), columns=["score", "evidence"])

    return scored(text_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    learned = learn_examples(docs, labels.where(~held_out()))
    return docs.where(toxicity(learned)["score"] < threshold)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    learned = learn_examples(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity(learned).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence"
    )
