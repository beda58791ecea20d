"""Row comparison helpers for the tests."""

from __future__ import annotations

import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def normalized(rows, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, so that results compare as sets."""
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=_key)


def same_rows(df, expected, digits: int = 6) -> bool:
    return normalized(df.collect(), digits) == normalized(expected, digits)
