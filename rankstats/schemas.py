"""Fixed schemas of the landed feeds and of the tables the loads write.

Feeds are read under these schemas rather than inferred, so a file with a missing or extra field reads the same way
as every other file and a schema change shows up as an error instead of a silently different table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RATING = DecimalType(5, 1)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_KEYED = _struct(("key", StringType()))
_WEAPON_REF = _struct(("id", StringType()))

_SCHEDULE_ELEMENT = _struct(
    ("id", LongType()),
    ("start_time", LongType()),
    ("end_time", LongType()),
    ("game_mode", _struct(("key", StringType()), ("name", StringType()))),
    ("rule", _struct(("key", StringType()), ("name", StringType()), ("multiline_name", StringType()))),
    ("stage_a", _struct(("id", StringType()), ("name", StringType()), ("image", StringType()))),
    ("stage_b", _struct(("id", StringType()), ("name", StringType()), ("image", StringType()))),
)

_FEST_ENTRY = _struct(
    ("principal_id", StringType()),
    ("cheater", BooleanType()),
    ("order", IntegerType()),
    ("score", DoubleType()),
    ("updated_time", LongType()),
    ("info", _struct(("nickname", StringType()), ("weapon", _WEAPON_REF))),
)

_CSS = _struct(("css_rgb", StringType()))
_FESTIVAL = _struct(
    ("festival_id", IntegerType()),
    ("times", _struct(("start", LongType()), ("end", LongType()))),
    ("colors", _struct(("alpha", _CSS), ("bravo", _CSS), ("middle", _CSS))),
    ("names", _struct(("alpha_short", StringType()), ("bravo_short", StringType()))),
)

_NAMED = _struct(("name", StringType()))

FEEDS: dict[str, StructType] = {
    "league_entries": _struct(
        ("file_name", StringType()),
        ("landed_at", TimestampNTZType()),
        ("league_id", StringType()),
        ("start_time", LongType()),
        ("league_type", StringType()),
        ("page", IntegerType()),
        ("tag_id", StringType()),
        ("rank", IntegerType()),
        ("point", DoubleType()),
        ("cheater", BooleanType()),
        ("principal_id", StringType()),
        ("weapon_id", StringType()),
    ),
    "x_pages": _struct(
        ("file_name", StringType()),
        ("landed_at", TimestampNTZType()),
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("rule_key", StringType()),
        ("page", IntegerType()),
        (
            "top_rankings",
            ArrayType(
                _struct(
                    ("principal_id", StringType()),
                    ("name", StringType()),
                    ("rank", IntegerType()),
                    ("x_power", DoubleType()),
                    ("weapon", _WEAPON_REF),
                )
            ),
        ),
    ),
    "fest_feed": _struct(
        ("file_name", StringType()),
        ("landed_at", TimestampNTZType()),
        ("region", StringType()),
        ("splatfest_id", IntegerType()),
        ("page", IntegerType()),
        ("rankings", _struct(("alpha", ArrayType(_FEST_ENTRY)), ("bravo", ArrayType(_FEST_ENTRY)))),
    ),
    "fetch_log": _struct(
        ("attempt_id", LongType()),
        ("league_id", StringType()),
        ("page", IntegerType()),
        ("status", IntegerType()),
        ("attempted_at", TimestampNTZType()),
    ),
    "schedule_feed": _struct(
        ("file_name", StringType()),
        ("landed_at", TimestampNTZType()),
        ("league", ArrayType(_SCHEDULE_ELEMENT)),
        ("gachi", ArrayType(_SCHEDULE_ELEMENT)),
        ("regular", ArrayType(_SCHEDULE_ELEMENT)),
    ),
    "legacy_schedule_feed": _struct(
        ("file_name", StringType()),
        (
            "result",
            ArrayType(
                _struct(
                    ("start_t", LongType()),
                    ("rule_ex", _KEYED),
                    ("maps_ex", ArrayType(_struct(("id", StringType())))),
                )
            ),
        ),
    ),
    "fest_schedule_feed": _struct(
        ("file_name", StringType()),
        ("landed_at", TimestampNTZType()),
        ("regions", MapType(StringType(), _struct(("festivals", ArrayType(_FESTIVAL))))),
    ),
    "weapon_catalog": _struct(
        ("key", StringType()),
        ("splatnet", IntegerType()),
        ("type", _KEYED),
        ("sub", _KEYED),
        ("special", _KEYED),
        ("main_ref", StringType()),
        ("reskin_of", StringType()),
        ("name", MapType(StringType(), StringType())),
    ),
    "locale_feed": _struct(
        ("lang", StringType()),
        ("weapons", MapType(StringType(), _NAMED)),
        ("stages", MapType(StringType(), _NAMED)),
        ("rules", MapType(StringType(), _NAMED)),
    ),
    "game_keys": _struct(("kind", StringType()), ("id", ShortType()), ("key", StringType())),
    "battle_requests": _struct(
        ("batch_id", LongType()),
        ("start_time", TimestampNTZType()),
        ("requested_at", TimestampNTZType()),
    ),
}

MEMBER = _struct(("player_id", StringType()), ("weapon_id", ShortType()), ("player_name", StringType()))

TABLES: dict[str, StructType] = {
    "league_rankings": _struct(
        ("start_time", TimestampNTZType()),
        ("group_type", StringType()),
        ("group_id", StringType()),
        ("player_id", StringType()),
        ("weapon_id", ShortType()),
        ("rank", IntegerType()),
        ("rating", RATING),
    ),
    "x_rankings": _struct(
        ("start_time", TimestampNTZType()),
        ("rule_id", ShortType()),
        ("player_id", StringType()),
        ("weapon_id", ShortType()),
        ("rank", IntegerType()),
        ("rating", RATING),
    ),
    "splatfest_rankings": _struct(
        ("region", StringType()),
        ("splatfest_id", IntegerType()),
        ("team_id", ShortType()),
        ("player_id", StringType()),
        ("weapon_id", ShortType()),
        ("rank", IntegerType()),
        ("rating", RATING),
    ),
    "league_schedules": _struct(
        ("start_time", TimestampNTZType()),
        ("rule_id", ShortType()),
        ("stage_ids", ArrayType(ShortType())),
    ),
    "splatfest_schedules": _struct(
        ("region", StringType()),
        ("splatfest_id", IntegerType()),
        ("start_time", TimestampNTZType()),
        ("end_time", TimestampNTZType()),
        ("colors", ArrayType(StringType())),
        ("team_names", ArrayType(StringType())),
    ),
    "player_known_names": _struct(
        ("player_id", StringType()),
        ("player_name", StringType()),
        ("last_used", TimestampNTZType()),
    ),
    "latest_player_names": _struct(("player_id", StringType()), ("player_name", StringType())),
    "player_rows": _struct(
        ("player_id", StringType()),
        ("section", StringType()),
        ("start_time", TimestampNTZType()),
        ("rule_id", ShortType()),
        ("group_type", StringType()),
        ("group_id", StringType()),
        ("region", StringType()),
        ("splatfest_id", IntegerType()),
        ("team_id", ShortType()),
        ("weapon_id", ShortType()),
        ("rank", IntegerType()),
        ("rating", RATING),
        ("members", ArrayType(_struct(("player_id", StringType()), ("weapon_id", ShortType())))),
        ("landed_at", TimestampNTZType()),
    ),
    "name_pieces": _struct(
        ("piece", StringType()),
        ("player_id", StringType()),
        ("player_name", StringType()),
        ("last_used", TimestampNTZType()),
    ),
    "x_landed_pages": FEEDS["x_pages"],
    "x_month_bests": _struct(
        ("start_time", TimestampNTZType()), ("rule_id", ShortType()), ("player_id", StringType()), ("rating", RATING)
    ),
    "league_month_bests": _struct(
        ("start_time", TimestampNTZType()),
        ("group_type", StringType()),
        ("rule_id", ShortType()),
        ("player_id", StringType()),
        ("rating", RATING),
    ),
    "x_month_champions": _struct(
        ("start_time", TimestampNTZType()),
        ("rule_id", ShortType()),
        ("weapon_id", ShortType()),
        ("player_id", StringType()),
        ("rating", RATING),
        ("rank", IntegerType()),
    ),
    "weapons": _struct(
        ("weapon_id", ShortType()),
        ("weapon_key", StringType()),
        ("special_weapon_id", ShortType()),
        ("sub_weapon_id", ShortType()),
        ("main_reference", ShortType()),
        ("weapon_class_id", ShortType()),
        ("reskin_of", ShortType()),
    ),
    "league_group_rankings": _struct(
        ("start_time", TimestampNTZType()),
        ("group_id", StringType()),
        ("group_type", StringType()),
        ("rank", IntegerType()),
        ("rating", RATING),
        ("weapon_ids", ArrayType(ShortType())),
        ("normalized_weapon_ids", ArrayType(ShortType())),
    ),
    "league_slot_digests": _struct(
        ("start_time", TimestampNTZType()),
        ("group_type", StringType()),
        ("position", IntegerType()),
        ("rank", IntegerType()),
        ("rating", RATING),
        ("group_id", StringType()),
        ("members", ArrayType(MEMBER)),
        ("end_time", TimestampNTZType()),
        ("rule_name", StringType()),
        ("stage_names", ArrayType(StringType())),
    ),
    "x_monthly_digests": _struct(
        ("start_time", TimestampNTZType()),
        ("rule_id", ShortType()),
        ("position", IntegerType()),
        ("weapon_id", ShortType()),
        ("count", LongType()),
        ("rank", LongType()),
        ("percentage", DoubleType()),
        ("share_label", StringType()),
        ("rank_diff", LongType()),
        ("count_diff", LongType()),
        ("rank_diff_label", StringType()),
        ("count_diff_label", StringType()),
        ("player_name", StringType()),
        ("player_rating", RATING),
        ("player_rank", IntegerType()),
    ),
    "missing_league_rankings": _struct(("start_time", TimestampNTZType())),
    "monthly_league_battle_schedules": _struct(("start_time", TimestampNTZType())),
    "rejects": _struct(
        ("feed", StringType()),
        ("reason", StringType()),
        ("source", StringType()),
        ("detail", StringType()),
    ),
}

# Primary keys of the stored tables; an append adds only rows whose key is new.
TABLE_KEYS: dict[str, list[str]] = {
    "x_landed_pages": ["file_name"],
    "league_rankings": ["start_time", "group_id", "player_id"],
    "x_rankings": ["start_time", "rule_id", "player_id"],
    "splatfest_rankings": ["region", "splatfest_id", "team_id", "player_id"],
    "league_schedules": ["start_time"],
    "splatfest_schedules": ["region", "splatfest_id"],
    "player_known_names": ["player_id", "player_name"],
    "weapons": ["weapon_id"],
    "league_group_rankings": ["start_time", "group_id"],
    "missing_league_rankings": ["start_time"],
    "monthly_league_battle_schedules": ["start_time"],
    "league_slot_digests": ["start_time", "group_type", "position"],
}
