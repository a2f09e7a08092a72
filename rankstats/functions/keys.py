"""Seeded key dimensions (rules, stages, weapon classes, subs, specials) as small lookup frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("rule", "stage", "weapon_class", "sub_weapon", "special_weapon")


def key_dim(game_keys: DataFrame, kind: str, key_col: str = "key", id_col: str = "id") -> DataFrame:
    """``(key, id)`` pairs of one kind; repeated seed rows collapse to one."""
    if kind not in KINDS:
        raise ValueError(f"unknown key kind {kind!r}")
    return (
        game_keys.filter(F.col("kind") == kind)
        .select(F.col("key").alias(key_col), F.col("id").cast("smallint").alias(id_col))
        .dropDuplicates([key_col])
    )


def encode_keys(df: DataFrame, col: str, game_keys: DataFrame, kind: str, out: str) -> DataFrame:
    """Add ``out`` = the id of the key in ``col``; null when the key is unknown. The dimension is broadcast."""
    dim = key_dim(game_keys, kind, key_col="__key", id_col=out)
    return df.join(F.broadcast(dim), df[col] == dim["__key"], "left").drop("__key")


def short_id(c: str) -> tuple[Column, Column]:
    """An id in half its length, as bytes, if it is written in lower-case hexadecimal digits; any other id as its text."""
    number = F.unhex(c)
    same = F.lower(F.hex(number)) == F.col(c)
    return F.when(same, number), F.when(same, F.lit(None)).otherwise(F.col(c))


def long_id(number: str, text: str) -> Column:
    """The id that ``short_id`` made both columns from."""
    return F.coalesce(F.lower(F.hex(number)), text)
