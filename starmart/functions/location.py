"""Coordinates inside the free-text store location.

Two shapes occur: an address block whose last line is '(LAT, LON)', and a
point 'POINT (LON LAT)' with longitude first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
# Last line of an address block: '(lat, lon)'.
BLOCK_PATTERN = r"(?:^|\n)\s*\(\s*(" + _NUM + r")\s*,\s*(" + _NUM + r")\s*\)\s*$"
# Whole text 'POINT (lon lat)'.
POINT_PATTERN = r"^\s*POINT\s*\(\s*(" + _NUM + r")\s+(" + _NUM + r")\s*\)\s*$"


def location_format(c: Column | str) -> Column:
    """'block', 'point' or 'other' (NULL for NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c.rlike(POINT_PATTERN), F.lit("point"))
        .when(c.rlike(BLOCK_PATTERN), F.lit("block"))
        .otherwise(F.lit("other"))
    )


def location_latitude(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.rlike(POINT_PATTERN), F.regexp_extract(c, POINT_PATTERN, 2).try_cast("double"))
        .when(c.rlike(BLOCK_PATTERN), F.regexp_extract(c, BLOCK_PATTERN, 1).try_cast("double"))
    )


def location_longitude(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.rlike(POINT_PATTERN), F.regexp_extract(c, POINT_PATTERN, 1).try_cast("double"))
        .when(c.rlike(BLOCK_PATTERN), F.regexp_extract(c, BLOCK_PATTERN, 2).try_cast("double"))
    )
