"""Deterministic surrogate keys for dimension rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between natural-key parts in the default key.
KEY_SEPARATOR = "||"


def surrogate_key(*columns: str | Column) -> Column:
    """Lowercase hex SHA-256 of the non-NULL parts joined by ``'||'``.

    NULL parts are skipped and empty text is not, so the key is never NULL
    and all-NULL parts hash the empty string. Because skipped NULLs shift
    the remaining parts, ``(a, NULL, b)`` and ``(a, b, NULL)`` share a key;
    that is the published key format. Use :func:`unambiguous_key` when
    distinct tuples must never merge.
    """
    parts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)


def unambiguous_key(*columns: str | Column) -> Column:
    """A key that never merges different natural-key tuples.

    Each part is encoded as a NULL marker or its length followed by its
    text, so position, NULL against empty text and separator characters
    inside values all change the encoding before it is hashed.
    """
    encoded = []
    for c in columns:
        col = (F.col(c) if isinstance(c, str) else c).cast("string")
        encoded.append(
            F.when(col.isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("S"), F.length(col).cast("string"), F.lit(":"), col)
            )
        )
    return F.sha2(F.concat_ws(";", *encoded), 256)
