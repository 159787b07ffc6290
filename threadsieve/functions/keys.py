"""Packed 64-bit keys: ``id * 64 + type`` for documents, groups and containers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadsieve.constants import TYPE_BITS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack_key(id_col, content_type) -> Column:
    """``id * 64 + type`` as exact long arithmetic; the type must be below 64."""
    if isinstance(content_type, int):
        if not 0 <= content_type < TYPE_BITS:
            raise ValueError(f"content type {content_type} does not fit in six bits")
        type_col = F.lit(content_type).cast("bigint")
    else:
        type_col = _col(content_type).cast("bigint")
    return _col(id_col).cast("bigint") * F.lit(TYPE_BITS).cast("bigint") + type_col


def unpack_type(key_col) -> Column:
    """The low six bits of a packed key, never negative."""
    return F.pmod(_col(key_col).cast("bigint"), F.lit(TYPE_BITS).cast("bigint"))


def unpack_id(key_col) -> Column:
    """The source id of a packed key: floor division by 64, exact for every long."""
    return F.shiftright(_col(key_col).cast("bigint"), 6)
