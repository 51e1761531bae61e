"""Column expressions that hide who a row is about."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_BYTES = 64


def keyed_hash(value: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a string's UTF-8 bytes under ``key``, as lower-case hex; null for null.

    Without the key the hashes cannot be matched to guessed values.  The key becomes part of the query plan, so
    plans, event logs and the web page of the session must be kept as safe as the key itself.
    """
    if not key:
        raise ValueError("the key must not be empty")
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(x ^ pad for x in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)
