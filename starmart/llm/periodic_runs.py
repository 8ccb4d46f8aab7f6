"""Stretches of a text that repeat with a period, found with suffix trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.sources.tables import read_table

#: Words in the shortest run that counts.
LEAST = 12
#: Words that recur one period later in every such run.
GRAM = LEAST // 2

_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeating_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """The parts (start, end) of a text in which its runs lie, each run within one part.

    A run of ``LEAST`` words and two periods repeats ``GRAM`` words or more one
    period later, and those repeats cover all of it. So everything that no
    repeat within half the length of its part covers can be left out.
    """
    n = len(words) - GRAM + 1
    if n < 2:
        return []
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    grams = np.zeros(n, np.uint64)
    for k in range(GRAM):
        grams = grams * _MIX + hashed[k : k + n]
    ranked = np.sort(grams)
    if (ranked[1:] != ranked[:-1]).all():
        return []
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    distance = np.full(n, n)
    distance[order[same + 1]] = gap = order[same + 1] - order[same]
    distance[order[same]] = np.minimum(distance[order[same]], gap)
    at = np.flatnonzero(distance < n)
    while len(at):
        begins = np.flatnonzero(np.diff(at, prepend=at[0] - GRAM - 1) > GRAM)
        ends = np.append(begins[1:], len(at))
        first, last = at[begins], at[ends - 1] + GRAM
        size = np.repeat(last - first, ends - begins)
        kept = at[(size >= LEAST) & (2 * distance[at] <= size)]
        if len(kept) == len(at):
            return list(zip(first.tolist(), last.tolist()))
        at = kept
    return []


class SuffixTree:
    """Ukkonen's suffix tree of a list of small integers whose last one occurs nowhere else."""

    def __init__(self, text: list[int]):
        self.size, width = len(text), max(text) + 1
        start, end, link, depth, leaves = [0], [0], [0], [0], []
        child: dict[int, int] = {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            open_link = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    leaves.append(len(start))
                    start.append(i)
                    end.append(self.size)
                    link.append(0)
                    depth.append(0)
                    if open_link:
                        link[open_link] = node
                        open_link = 0
                else:
                    at = start[below]
                    span = end[below] - at
                    if length >= span:
                        node = below
                        edge += span
                        length -= span
                        continue
                    if text[at + length] == symbol:
                        length += 1
                        if open_link:
                            link[open_link] = node
                        break
                    split = len(start)
                    child[key] = split
                    start += (at, i)
                    end += (at + length, self.size)
                    link += (0, 0)
                    depth += (waiting - 1, 0)
                    leaves.append(split + 1)
                    child[split * width + symbol] = split + 1
                    start[below] = at + length
                    child[split * width + text[at + length]] = below
                    if open_link:
                        link[open_link] = split
                    open_link = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self.depth = np.array(depth)
        self.leaves = np.array(leaves)
        keys = np.fromiter(child, np.int64, len(child))
        self.nodes = np.fromiter(child.values(), np.int64, len(child))
        self.parents, self.symbols = np.divmod(keys, width)

    def tour(self, order: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Walk around the tree, children by the ``order`` of their first symbol.

        Returns the place of every suffix among the leaves passed, and for
        every leaf the depth at which the walk turned since the leaf before it.
        """
        rank = self.symbols if order is None else order[self.symbols]
        by = np.lexsort((-rank, self.parents))
        nodes, parents = self.nodes[by].tolist(), self.parents[by]
        first = np.searchsorted(parents, np.arange(len(self.depth) + 1)).tolist()
        walk, stack = [], [0]
        while stack:
            node = stack.pop()
            walk.append(node)
            stack += nodes[first[node] : first[node + 1]]
        walk = np.array(walk)
        above = np.zeros(len(self.depth), np.int64)
        above[self.nodes] = self.parents
        suffix = np.full(len(self.depth), -1)
        suffix[self.leaves] = np.arange(self.size)
        stops = np.flatnonzero(suffix[walk] >= 0)
        place = np.empty(self.size, np.int64)
        place[suffix[walk[stops]]] = np.arange(self.size)
        turns = np.zeros(self.size, np.int64)
        turns[1:] = self.depth[above[walk[stops[:-1] + 1]]]
        return place, turns


class CommonExtension:
    """How many symbols two suffixes have in common, in constant time.

    That is the depth of the lowest common ancestor of their leaves: the least
    depth on the tour between them, read from a table of minima over powers of two.
    """

    def __init__(self, place: np.ndarray, turns: np.ndarray):
        self.place, self.table = place, [turns]
        step = 1
        while 2 * step <= len(turns):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.place[a], self.place[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.table[k][low[own]], self.table[k][high[own] - (1 << int(k))])
        return out


def _lyndon_ends(place: np.ndarray) -> np.ndarray:
    """For every suffix, where the longest Lyndon word at its start ends: at the next smaller suffix."""
    place = place.tolist()
    n = len(place)
    ends = [n] * n
    for i in range(n - 2, -1, -1):
        j, own = i + 1, place[i]
        while j < n and place[j] > own:
            j = ends[j]
        ends[i] = j
    return np.array(ends)


def find_runs(words: list[bytes]) -> np.ndarray:
    """All runs of a list of words as rows (start, length, period), sorted.

    A run has ``LEAST`` words or more and at least two periods, its period is
    the smallest it has, and no neighbouring word continues it. Every run holds
    a Lyndon word of its period's length, for the order of words or the
    reverse one, that is the longest one at its start. Each such word is a
    candidate, extended to both sides by the suffix trees of the repeating
    stretches and of their reversal.
    """
    parts = repeating_stretches(words)
    if not parts:
        return np.zeros((0, 3), np.int64)
    # Stretches are put between symbols that occur once, numbered below all words.
    numbers: dict[bytes, int] = {}
    text, origin = [0], [0]
    for k, (start, end) in enumerate(parts, 1):
        text += [len(parts) + 1 + numbers.setdefault(w, len(numbers)) for w in words[start:end]]
        text.append(k)
        origin.append(start - len(origin))
        origin += [origin.pop()] * (end - start + 1)
    n, marks = len(text), len(parts) + 1
    shift = np.array(origin)
    tree = SuffixTree(text)
    place, turns = tree.tour()
    reverse = np.concatenate([np.arange(marks), np.arange(marks + len(numbers) - 1, marks - 1, -1)])
    ends = [_lyndon_ends(place), _lyndon_ends(tree.tour(reverse)[0])]
    at = np.flatnonzero(np.array(text) >= marks)
    a, b = np.unique(np.concatenate([np.stack([at, e[at]], 1) for e in ends]), axis=0).T
    after = CommonExtension(place, turns)(a, b)
    before = CommonExtension(*SuffixTree(text[::-1]).tour())(n - a, n - b)
    length, period = before + b - a + after, b - a
    found = (length >= LEAST) & (length >= 2 * period)
    a, before, length, period = a[found], before[found], length[found], period[found]
    return np.unique(np.stack([a - before + shift[a], length, period], 1), axis=0)


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` with one period left of every run."""
    if not len(runs):
        return words
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    return list(map(words.__getitem__, np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()))


def periodic_runs(text: Column | str) -> Column:
    """The runs of a text column and the text without their repeats.

    Returns a struct of ``n_words``, ``runs`` (array of ``start``, ``length``
    and ``period`` in words, by start and period) and ``collapsed``, the words
    that are left, joined by single spaces. Words are whatever ASCII white
    space separates. NULL and empty texts have no words and no runs. A text is
    worked on as a whole, whatever its length.
    """

    @arrow_udf("n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        sizes, runs, left = [], [], []
        for value in texts:
            words = (value.as_py() or "").encode().split()
            own = find_runs(words)
            sizes.append(len(words))
            runs.append(own[np.lexsort((own[:, 2], own[:, 0]))])
            left.append(b" ".join(collapse(words, own)).decode())
        rows = np.concatenate([*runs, np.zeros((0, 3), np.int64)])
        spans = pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], ["start", "length", "period"])
        ends = np.cumsum([0, *map(len, runs)])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans), pa.array(left, pa.string())],
            ["n_words", "runs", "collapsed"],
        )

    return found(text)


def run_digests(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The longest run of every document, and digests of all its runs and of the text without repeats.

    Of equally long runs the one that starts first counts, then the one of the
    smaller period. Documents without runs have NULL there. One row per input
    row; other columns are ignored.
    """
    found = docs.select(F.col(id_col).alias("id"), periodic_runs(text_col).alias("found")).select("id", "found.*")
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    rows = found.withColumn("best", best)
    length, start, period = F.col("best.length"), -F.col("best.col2"), -F.col("best.col3")
    return rows.select(
        F.col("id").alias(id_col),
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
