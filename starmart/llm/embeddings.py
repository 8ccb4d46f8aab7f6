"""Near-duplicate embeddings from a robust-pruned neighbour graph."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.llm.graph import connected_components
from starmart.session import materialize
from starmart.sources.tables import read_table

#: Vectors that a shard is planned for, and vectors compared with centres at once.
SHARD, PART = 2_000, 10_000
#: Links of a vector in the graph, nearest candidates they are chosen from, and the pruning factor.
DEGREE, CANDIDATES, ALPHA = 24, 48, 1.2
#: Best vectors that a greedy search keeps in view.
BEAM = 32
#: Vectors whose true links are counted against all others, and the share that must be found.
AUDITED, RECALL = 200, 0.95
#: Made-up pairs at the least cosine that must share a shard as often.
PROBES = 1_000


def _unit(vectors) -> np.ndarray:
    x = np.array(list(vectors), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True) if len(x) else x.reshape(0, 0)


def robust_prune(x: np.ndarray, degree: int = DEGREE, candidates: int = CANDIDATES, alpha: float = ALPHA) -> np.ndarray:
    """Neighbour lists (-1 where there are fewer) of the unit vectors ``x``.

    The nearest candidate is linked and every candidate that is closer to it
    than to the vector itself, by the factor ``alpha``, is passed over; and so
    on with the nearest one left. What is passed over is reached through the link.
    """
    n = len(x)
    candidates = min(candidates, n - 1)
    links = np.full((n, degree), -1)
    for start in range(0, n if candidates > 0 else 0, 512):
        own = np.arange(start, min(start + 512, n))
        cos = x[own] @ x.T
        cos[np.arange(len(own)), own] = -np.inf
        near = np.argpartition(-cos, candidates - 1, axis=1)[:, :candidates]
        away = 1 - np.take_along_axis(cos, near, 1)
        order = np.argsort(away, axis=1, kind="stable")
        near, away = np.take_along_axis(near, order, 1), np.take_along_axis(away, order, 1)
        between = 1 - np.einsum("ncd,nkd->nck", x[near], x[near])
        left = np.ones(near.shape, bool)
        rows = np.arange(len(own))
        for k in range(degree):
            best = left.argmax(1)
            some = left[rows, best]
            links[own[some], k] = near[rows, best][some]
            left &= alpha**2 * between[rows, best] > away
            left[rows, best] = False
            if not left.any():
                break
    return links


def range_search(x: np.ndarray, links: np.ndarray, queries: np.ndarray, least: float, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, found) of members of the graph whose cosine is ``least`` or more.

    The search for each query walks greedily from the medoid towards it. Then
    it spreads from everything found in range, and from the query's own place,
    until nothing new is in range.
    """
    n, rows = len(x), np.arange(len(queries))
    target = x[queries]
    medoid = int((x @ x.mean(0)).argmax())
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True
    seen[:, medoid] = True
    view = np.full((len(queries), beam), n)
    cos = np.full((len(queries), beam), -np.inf)
    done = np.ones((len(queries), beam), bool)
    view[:, 0], cos[:, 0], done[:, 0] = medoid, target @ x[medoid], False
    found = np.zeros((len(queries), n), bool)
    found[rows, queries] = True
    found[:, medoid] |= cos[:, 0] >= least
    while not done.all():
        pick = np.where(done, -np.inf, cos).argmax(1)
        active = ~done[rows, pick]
        done[rows, pick] = True
        near = np.where(active[:, None], links[view[rows, pick] % n], n)
        near[near < 0] = n
        near[seen[rows[:, None], near]] = n
        seen[rows[:, None], near] = True
        new = np.where(near < n, np.einsum("qd,qkd->qk", target, x[near % n]), -np.inf)
        q, k = np.nonzero(new >= least)
        found[q, near[q, k]] = True
        view, cos, done = np.hstack([view, near]), np.hstack([cos, new]), np.hstack([done, near == n])
        top = np.argpartition(-cos, beam - 1, axis=1)[:, :beam]
        view, cos, done = (np.take_along_axis(a, top, 1) for a in (view, cos, done))
    q, at = np.nonzero(found)
    while len(q):
        near = links[at]
        q, at = np.repeat(q, near.shape[1])[near.ravel() >= 0], near[near >= 0]
        fresh = ~found[q, at]
        q, at = np.unique(np.stack([q[fresh], at[fresh]]), axis=1)
        close = np.concatenate([np.einsum("nd,nd->n", target[q[i : i + 50_000]], x[at[i : i + 50_000]]) for i in range(0, len(q), 50_000)] or [np.zeros(0)]) >= least
        q, at = q[close], at[close]
        found[q, at] = True
    found[rows, queries] = False
    return np.nonzero(found)


def _nearest_cells(cells: np.ndarray, spark: SparkSession, n: int) -> Callable[[str], Column]:
    """A function that gives the numbers of the ``n`` cells nearest to a vector column, best first."""
    shared = spark.sparkContext.broadcast(cells)
    n = min(n, len(cells))

    @pandas_udf("array<int>")
    def nearest(batch: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(batch), 1000):
            cos = _unit(batch.iloc[start : start + 1000]) @ shared.value.T
            found.extend(np.argsort(-cos, axis=1, kind="stable")[:, :n].tolist())
        return pd.Series(found)

    return nearest


def _centres(vectors: DataFrame, n: int, shard: int) -> tuple[DataFrame, np.ndarray]:
    """Random vectors as centres, about one for ``shard`` vectors, and some of them as cells.

    The centres stay a table of ``centre``, ``at`` and ``cell``, the cell each
    lies in. Only the cells go to every task. There are about as many cells as
    centres in a cell: 700 for a billion vectors.
    """
    planned = -(-n // shard)
    order = F.shiftrightunsigned(F.xxhash64("id"), 1)
    drawn = vectors.select("id", "vector", order.alias("order"))
    first = drawn.orderBy("order", "id").limit(math.isqrt(planned - 1) + 1).collect()
    last = max(first[-1]["order"], min(planned * (1 << 63) // n, (1 << 63) - 1))
    cells = _unit(r["vector"] for r in first)
    spark = vectors.sparkSession
    placed = drawn.where(F.col("order") <= last).withColumn("cell", _nearest_cells(cells, spark, 1)("vector")[0])
    # A cell may lie nearest to another one of the same direction, and still needs a centre.
    own = spark.createDataFrame([(r["id"], r["vector"], i) for i, r in enumerate(first)], "id bigint, vector array<double>, cell int")
    centres = placed.drop("order").union(own).dropDuplicates(["id", "cell"])
    return materialize(centres.select(F.col("id").alias("centre"), F.col("vector").alias("at"), "cell"), "vectors"), cells


def _assign(vectors: DataFrame, centres: DataFrame, cells: np.ndarray, overlap: int) -> DataFrame:
    """Add ``shards``: the ``overlap`` nearest centres among those of the nearest cells.

    Vectors meet the centres of a cell in parts of bounded size.
    """

    def nearest(part: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        names, at, found = near["centre"].to_numpy(), _unit(near["at"]), []
        for start in range(0, len(part) if len(near) else 0, 1000):
            cos = _unit(part["vector"].iloc[start : start + 1000]) @ at.T
            top = np.argsort(-cos, axis=1, kind="stable")[:, :overlap]
            found.append(pd.DataFrame({"id": np.repeat(part["id"].iloc[start : start + 1000].to_numpy(), top.shape[1]), "shard": names[top].ravel(), "cos": np.take_along_axis(cos, top, 1).ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "shard": [], "cos": []})

    probed = vectors.select("id", "vector", F.explode(_nearest_cells(cells, vectors.sparkSession, 2 * overlap)("vector")).alias("cell"))
    probed = materialize(probed, "vectors")
    parts = probed.groupBy("cell").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    dealt = probed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    copied = centres.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = (
        dealt.select("id", "vector", "cell", "part").groupBy("cell", "part")
        .cogroup(copied.select("centre", "at", "cell", "part").groupBy("cell", "part"))
        .applyInPandas(nearest, "id bigint, shard bigint, cos double")
    )
    best = F.array_distinct(F.transform(F.sort_array(F.collect_list(F.struct("cos", "shard")), asc=False), lambda x: x["shard"]))
    return vectors.join(found.groupBy("id").agg(F.slice(best, 1, overlap).alias("shards")), "id")


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    ids = shard["id"].to_numpy()
    links = robust_prune(_unit(shard["vector"]))
    return pd.DataFrame({"id": ids, "links": [ids[row[row >= 0]].tolist() for row in links]})


def _search(least: float):
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        """Links of a shard's members. A pair that shares several shards is counted in the first of them."""
        shard = shard.sort_values("id", ignore_index=True)
        ids, copies, here = shard["id"].to_numpy(), shard["copies"].to_numpy(), shard["shard"].iloc[0]
        x, shards = _unit(shard["vector"]), np.empty((len(ids), shard["shards"].map(len).max()), np.int64)
        for i, own in enumerate(shard["shards"]):
            shards[i] = np.resize(own, shards.shape[1])
        links = np.full((len(x), max(1, shard["links"].map(len).max())), -1)
        for i, near in enumerate(shard["links"]):
            at = np.searchsorted(ids, near)
            at = at[(at < len(ids)) & (ids[np.minimum(at, len(ids) - 1)] == near)]
            links[i, : len(at)] = at
        count, root = np.zeros(len(x), np.int64), np.arange(len(x))
        pairs = []
        for start in range(0, len(x), 512):
            q, at = range_search(x, links, np.arange(start, min(start + 512, len(x))), least)
            q += start
            pairs.append((q, at))
            for i in range(0, len(q), 100_000):
                a, b = q[i : i + 100_000], at[i : i + 100_000]
                common = (shards[a][:, :, None] == shards[b][:, None, :]).any(2)
                first = np.where(common, shards[a], np.iinfo(np.int64).max).min(1)
                np.add.at(count, a, np.where(first == here, copies[b], 0))
        while True:
            before = root.copy()
            for q, at in pairs:
                np.minimum.at(root, q, root[at])
                np.minimum.at(root, at, root[q])
            if (root == before).all():
                return pd.DataFrame({"id": ids, "found": count, "root": ids[root]})

    return search


def _true_links(vectors: DataFrame, least: float) -> dict[int, int]:
    """Vectors within reach of a sample of ``AUDITED`` vectors, counted against every vector in blocks."""
    sample = vectors.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(AUDITED).select("id", "vector").collect()
    shared = vectors.sparkSession.sparkContext.broadcast((np.array([r["id"] for r in sample]), _unit(r["vector"] for r in sample)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                own, copies = part["id"].to_numpy(), part["copies"].to_numpy()
                near = (queries @ _unit(part["vector"].to_pylist()).T >= least) & (ids[:, None] != own)
                total += near @ copies
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], ["id", "n"])

    counted = vectors.select("id", "copies", "vector").mapInArrow(compare, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    return {r["id"]: r["n"] for r in counted.collect()}


def near_duplicate_vectors(
    table: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9, shard: int = SHARD
) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more and group what is linked.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable) and ``kept`` (the
    row's id is that one). Vectors that are NULL, empty, zero or hold a NULL
    or non-finite component link with nothing; vectors of different lengths
    never link. Rows that repeat a vector are searched once and then counted
    each. Other columns are ignored.

    Random vectors are the centres of overlapping shards, about as many as
    keep ``shard`` vectors in each, and more of them lie where vectors are
    dense. A vector finds its nearest centres by way of the nearest cells. Neighbour lists built in all shards of a vector are joined, and
    every vector is searched from the medoid of each of its shards. Cosines
    are computed in double precision. Vectors go to so many shards that made-up
    pairs at the cosine ``least`` nearly always share one. The links of a sample
    are then counted against all vectors; while too small a share of the links
    of a vector was found on average, vectors go to twice as many shards.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    valid = F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False)) & F.col("id").isNotNull()
    rows = materialize(rows.withColumn("vector", F.when(valid, F.col("vector"))), "vectors")
    known = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    known = materialize(known.select(F.col("rep").alias("id"), "vector", "copies", F.size("vector").alias("dim")), "vectors")
    results = []
    for dim, n in sorted(map(tuple, known.groupBy("dim").count().collect())):
        results.append(_link(known.where(F.col("dim") == dim).drop("dim"), n, least, shard))
    if not results:
        alone = rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
        return alone.withColumn("kept", F.lit(True))
    links = results[0]
    for more in results[1:]:
        links = links.union(more)
    links = materialize(links, "vectors")
    found = links.groupBy("id").agg(F.sum("found").alias("found"))
    groups = connected_components(links.select("id", "root"))
    labels = (
        known.join(found, "id")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(F.col("vector").alias("known"), (F.col("found") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    component = F.coalesce("component_id", "id")
    return rows.join(labels, F.col("vector") == F.col("known"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
    )


def _enough_overlap(vectors: DataFrame, centres: DataFrame, cells: np.ndarray, least: float, most: int) -> int:
    """Shards per vector with which pairs at the cosine ``least`` share one often enough.

    Real pairs may be too rare to meet any in a sample. So sampled vectors get
    a partner in a random direction, and both are assigned like all others.
    """
    sample = vectors.orderBy(F.xxhash64("id", F.lit(2)), "id").limit(PROBES).select("vector").collect()
    own = _unit(r["vector"] for r in sample)
    aside = np.random.default_rng(0).standard_normal(own.shape)
    aside -= (aside * own).sum(1, keepdims=True) * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = min(max(least, -1.0), 1.0)
    partners = near * own + math.sqrt(1 - near**2) * aside if own.shape[1] > 1 else own
    both = np.stack([own, partners], 1).reshape(-1, own.shape[1])
    probes = vectors.sparkSession.createDataFrame(list(enumerate(both.tolist())), "id bigint, vector array<double>")
    probes, overlap = materialize(probes, "vectors"), 3
    while overlap < most:
        shards = {r["id"]: set(r["shards"]) for r in _assign(probes, centres, cells, overlap).select("id", "shards").collect()}
        met = sum(not shards[i].isdisjoint(shards[i + 1]) for i in range(0, len(both), 2))
        if 2 * met >= RECALL * len(both):
            break
        overlap *= 2
    return overlap


def _link(vectors: DataFrame, n: int, least: float, shard: int) -> DataFrame:
    """Links found per vector and shard, as ``id``, ``found`` and ``root``, the smallest id linked within the shard."""
    centres, cells = _centres(vectors, n, shard)
    most = centres.select("centre").distinct().count()
    truth = _true_links(vectors, least)
    overlap = _enough_overlap(vectors, centres, cells, least, most)
    while True:
        members = materialize(_assign(vectors, centres, cells, overlap).withColumn("shard", F.explode("shards")), "vectors")
        built = members.select("id", "vector", "shard").groupBy("shard").applyInPandas(_build, "id bigint, links array<bigint>")
        graph = built.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))
        found = members.join(graph, "id").groupBy("shard").applyInPandas(_search(least), "id bigint, found bigint, root bigint")
        found = materialize(found, "vectors")
        audited = found.where(F.col("id").isin(list(truth))).groupBy("id").agg(F.sum("found").alias("n")).collect()
        hits = {r["id"]: r["n"] for r in audited}
        shares = [min(hits.get(i, 0), links) / links for i, links in truth.items() if links]
        if sum(shares) >= RECALL * len(shares) or overlap >= most:
            return found
        overlap *= 2


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of all embeddings linked by a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
