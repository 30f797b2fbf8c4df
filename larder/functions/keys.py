"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex MD5 of the value's UTF-8 bytes.

    All versions of a product share the key, so it identifies the product,
    not the version.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.md5(c.cast("string"))
