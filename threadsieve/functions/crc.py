"""Unsigned CRC-32 of thread prefixes, the hashed form used by prefix filters."""

from __future__ import annotations

import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def prefix_crc(col) -> Column:
    """CRC-32 (the zip polynomial) of the UTF-8 bytes, as a long from 0 to 2**32-1; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.crc32(c.cast("binary")).cast("bigint")


def prefix_crc_value(prefix: str) -> int:
    """The same hash computed for a literal prefix, for building filters on the driver."""
    return zlib.crc32(prefix.encode("utf-8")) & 0xFFFFFFFF
