"""Weapon id helpers: class by id range and integer parsing of feed ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankstats.functions.time import col_of

# Weapon classes by id range, lowest id first; ids outside every range are shooters.
CLASS_RANGES = [
    ("blaster", 200, 299),
    ("roller", 1000, 1099),
    ("brush", 1100, 1999),
    ("charger", 2000, 2999),
    ("slosher", 3000, 3999),
    ("splatling", 4000, 4999),
    ("maneuver", 5000, 5999),
    ("brella", 6000, 6999),
]
DEFAULT_CLASS = "shooter"

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def classify_weapon(c: Column | str) -> Column:
    """Class label of a weapon id by its id range."""
    w = col_of(c)
    expr = None
    for name, lo, hi in CLASS_RANGES:
        cond = (w >= lo) & (w <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_CLASS))


def parse_weapon_id(c: Column | str) -> Column:
    """Decimal text to a smallint weapon id; null when the text is not an integer that fits."""
    v = col_of(c).try_cast("bigint")
    return F.when((v >= SMALLINT_MIN) & (v <= SMALLINT_MAX), v.cast("smallint"))


def to_rating(c: Column | str) -> Column:
    """A rating as decimal(5,1); null when it does not fit."""
    return col_of(c).try_cast("decimal(5,1)")
