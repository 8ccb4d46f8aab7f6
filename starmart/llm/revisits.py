"""Resolving "not modified" records of a web crawl to the responses they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import join_per_key
from starmart.session import materialize

#: Headers that a "not modified" answer may renew on the stored response (RFC 9110, 15.4.5).
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: str) -> Column:
    """One spelling for addresses of the same page.

    Scheme, a leading ``www.``, default port, fragment, ``utm_`` parameters
    and a closing slash are dropped, and the host is lower-cased.
    """
    rest = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    tail = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*(.*)$", 1), r"(?<=[?&])utm_[^&]*(?:&|$)", "")
    return F.concat(host, F.regexp_replace(tail, r"[/?&]+$", ""))


def _agree(mine: str, stored: str) -> Column:
    return F.col(mine).isNull() | F.col(stored).isNull() | (F.col(mine) == F.col(stored))


def _attach_headers(rows: DataFrame, headers: DataFrame, record: str, digest: str, name: str) -> DataFrame:
    """Add as ``name`` the headers of the record that two columns of ``rows`` tell.

    ``headers`` has ``record``, ``digest`` and ``entries``. A record that many rows refer to is spread over tasks.
    """
    used = rows.groupBy(record, digest).agg(F.count("*").alias("_rows"))
    table = used.join(headers.withColumnRenamed("digest", "_digest"), F.col(record).eqNullSafe(F.col("record")) & (F.col(digest) == F.col("_digest")))
    table = materialize(table.select(record, digest, "_rows", F.col("entries").alias(name)), "revisits")
    return join_per_key(rows, table, [record, digest], [record, digest], "_rows")


def resolve_revisits(records: DataFrame, *, chunk: str = "day") -> DataFrame:
    """Join every revisit to the latest earlier full response of its canonical address.

    ``records`` has ``record_id``, ``url``, ``fetched_at``, ``status``,
    ``etag``, ``last_modified`` and ``headers`` (a map with lower-case names).
    Status 304 marks a revisit and 200 a full response; others are passed
    over. Returns one row per revisit: ``record_id``, ``canonical``,
    ``fetched_at``, ``response_id``, ``outcome`` and ``headers``.

    ``outcome`` is ``resolved``, ``missing`` if there is no earlier response,
    or ``changed`` if an entity tag or modification date contradicts it; a
    validator that either side lacks contradicts nothing, and an entity tag
    on both sides outweighs the date. A resolved revisit has the response's
    headers, renewed by those of its own that RFC 9110 permits; others have
    no headers and no response. Records fetched at the same time are ordered
    by id, and a response with both in common is no earlier one. Of responses
    that share an id and a time, the one with the greatest validators counts,
    with its own headers. Repeated revisits are resolved each. A NULL address
    or time resolves to nothing. Other columns are ignored.

    Responses are looked up within a ``chunk`` of time first, and the last
    one of each earlier chunk is carried forward, so an address with a large
    share of all records is spread over its chunks. The headers of a response
    with many revisits are sent to several tasks.
    """
    full = F.when(F.col("status") == 200, F.struct("fetched_at", "record_id", "etag", "last_modified", "digest"))
    rows = records.where("status in (200, 304)").select(
        "record_id", canonical_url("url").alias("canonical"), "fetched_at", "status", "etag", "last_modified",
        F.date_trunc(chunk, "fetched_at").alias("chunk"), F.array_sort(F.map_entries("headers")).alias("entries"),
    )
    rows = materialize(rows.withColumn("digest", F.xxhash64("entries")).withColumn("full", full), "revisits")
    headers = rows.groupBy(F.col("record_id").alias("record"), "digest").agg(F.min("entries").alias("entries"))
    rows = rows.drop("entries")
    known = rows.where("canonical is not null and fetched_at is not null")
    latest = known.groupBy("canonical", "chunk").agg(F.max("full").alias("latest"))
    before = Window.partitionBy("canonical").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("canonical", "chunk", F.max("latest").over(before).alias("carried"))
    inside = Window.partitionBy("canonical", "chunk").orderBy("fetched_at", "record_id", F.desc("status")).rowsBetween(Window.unboundedPreceding, -1)
    found = (
        known.withColumn("near", F.max("full").over(inside))
        .where("status = 304")
        .join(carried, ["canonical", "chunk"])
        .withColumn("response", F.coalesce("near", "carried"))
    )
    lost = rows.where("status = 304 and (canonical is null or fetched_at is null)")
    found = found.unionByName(lost, allowMissingColumns=True)
    tags = F.col("etag").isNotNull() & F.col("response.etag").isNotNull()
    valid = F.when(tags, F.col("etag") == F.col("response.etag")).otherwise(_agree("last_modified", "response.last_modified"))
    outcome = F.when(F.col("response").isNull(), "missing").when(valid, "resolved").otherwise("changed")
    found = found.withColumn("outcome", outcome).select("record_id", "digest", "canonical", "fetched_at", "outcome", "response")
    found = materialize(found, "revisits")
    resolved = found.where("outcome = 'resolved'").select(
        "record_id", "digest", "canonical", "fetched_at", "outcome",
        F.col("response.record_id").alias("response_id"), F.col("response.digest").alias("stored_digest"),
    )
    resolved = _attach_headers(resolved, headers, "response_id", "stored_digest", "stored")
    resolved = materialize(_attach_headers(resolved, headers, "record_id", "digest", "own"), "revisits")
    none = F.array().cast(resolved.schema["own"].dataType)
    renewed = F.filter(F.coalesce("own", none), lambda header: header["key"].isin(*RENEWED_HEADERS))
    kept = F.filter(F.coalesce("stored", none), lambda header: ~F.exists(renewed, lambda new: new["key"] == header["key"]))
    columns = ["record_id", "canonical", "fetched_at", "response_id", "outcome", "headers"]
    others = found.where("outcome != 'resolved'")
    return resolved.withColumn("headers", F.map_from_entries(F.concat(kept, renewed))).select(columns).unionByName(
        others.select(*columns[:3], "outcome"), allowMissingColumns=True
    )
