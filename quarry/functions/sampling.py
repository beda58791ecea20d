"""Reproducible pseudo-random numbers derived from a row's key.

``F.rand(seed)`` depends on how rows are partitioned, so draws instead hash the text
``seed:round:id``: the first 12 hexadecimal digits of its MD5 digest, read as an
integer N, give u = (N + 0.5) / 2^48 in (0, 1). Drawing the row with the smallest
-ln(u) / mass picks each row with probability mass / total mass (Efraimidis and
Spirakis, weighted random sampling with a reservoir, 2006); with mass 1 it is a
uniform draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_48 = 281474976710656.0  # 2^48: range of a 12-hex-digit integer


def _text(value: int | Column) -> Column:
    return value.cast("string") if isinstance(value, Column) else F.lit(str(int(value)))


def hash_uniform(seed: int | Column, round_no: int | Column, point_id: Column) -> Column:
    """u in (0, 1) from the MD5 digest of ``seed:round:point_id``; seed and round may
    be numbers or integer columns."""
    digest = F.md5(F.concat_ws(":", _text(seed), _text(round_no), point_id.cast("string")))
    n = F.conv(F.substring(digest, 1, 12), 16, 10).cast("double")
    return (n + F.lit(0.5)) / F.lit(TWO_POW_48)


def draw_key(seed: int | Column, round_no: int | Column, point_id: Column, mass: Column | None = None) -> Column:
    """-ln(u) / mass; the row with the smallest key is the draw."""
    key = -F.log(hash_uniform(seed, round_no, point_id))
    return key if mass is None else key / mass
