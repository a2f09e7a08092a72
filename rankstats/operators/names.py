"""Player names: every name a player has used, the current name, name lists and name search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankstats.operators.loads import NAMES_SQL, with_ctes

#: Characters of the longest pieces in the search index.
PIECE = 3


def known_name_upsert(existing: DataFrame | None, sightings: DataFrame) -> DataFrame:
    """Merge sightings into the known names: one row per (player, exact name) with its latest use.

    ``max`` makes the merge commutative and idempotent, so arrival order and repeated batches do not matter and
    ``last_used`` never moves back. Names are compared exactly; null names give no row.
    """
    s = sightings.select("player_id", "player_name", "last_used").filter(
        F.col("player_id").isNotNull() & F.col("player_name").isNotNull() & F.col("last_used").isNotNull()
    )
    if existing is not None:
        s = existing.select("player_id", "player_name", "last_used").unionByName(s)
    return s.groupBy("player_id", "player_name").agg(F.max("last_used").alias("last_used"))


def latest_names(known: DataFrame) -> DataFrame:
    """One name per player: the greatest ``last_used``, ties to the smallest name in code-point order.

    A ``min_by`` over a sort key keeps this a single hash aggregate with a map-side partial step.
    """
    order_key = F.struct((-F.unix_micros(F.col("last_used").cast("timestamp"))).alias("t"), F.col("player_name").alias("n"))
    return known.groupBy("player_id").agg(F.min_by("player_name", order_key).alias("player_name"))


def attach_latest_name(df: DataFrame, latest: DataFrame, how: str = "left") -> DataFrame:
    """Add the player's current name; ``how='inner'`` drops nameless players."""
    return df.join(latest.select("player_id", "player_name"), "player_id", how)


def player_known_names_list(known: DataFrame) -> DataFrame:
    """Each player's names, most recently used first, with a 1-based position."""
    w = Window.partitionBy("player_id").orderBy(F.col("last_used").desc(), F.col("player_name").asc())
    return known.select(
        "player_id", F.row_number().over(w).alias("position"), "player_name", "last_used"
    )


def player_search(known: DataFrame, x_rows: DataFrame, text: str, limit: int = 50) -> DataFrame:
    """Players whose names contain ``text``, case-insensitively and literally.

    The first ``limit`` matching names by recency are taken before the X filter, as the service did, so fewer rows
    can come back; a player appears once per matching name, with the best X rating.
    """
    best = x_rows.groupBy("player_id").agg(F.max("rating").alias("max_x_rating"))
    hits = first_matches(known, text, limit)
    return hits.join(best, "player_id", "inner").select("player_id", "player_name", "last_used", "max_x_rating")


def first_matches(known: DataFrame, text: str, limit: int = 50) -> DataFrame:
    """The ``limit`` most recently used names that contain ``text``."""
    if text is None:
        raise ValueError("search text is required")
    return (
        known.filter(F.instr(F.lower(F.col("player_name")), F.lower(F.lit(text))) > 0)
        .orderBy(F.col("last_used").desc(), F.col("player_id").asc(), F.col("player_name").asc())
        .limit(limit)
    )


def parts_of(text: Column, longest: Column) -> Column:
    """All distinct parts of a text with 1 to ``longest`` characters."""
    starts = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    sizes = lambda start: F.sequence(F.lit(1), F.least(longest, F.length(text) - start + 1))
    return F.array_distinct(F.flatten(F.transform(starts, lambda i: F.transform(sizes(i), lambda n: F.substring(text, i, n)))))


def name_pieces(known: DataFrame) -> DataFrame:
    """The search index: one row per name and piece of one to three characters of its lower-case form."""
    pieces = parts_of(F.lower("player_name"), F.lit(PIECE))
    return known.select(F.explode(pieces).alias("piece"), *known.columns)


def player_search_reach(known: DataFrame, x_rows: DataFrame, latest: DataFrame, limit: int = 50) -> DataFrame:
    """Whether a search for a ranked player's own current name finds the player, and how many names it matches.

    A name contains a text if the text is one of its parts, so names and searched texts meet in an equi-join and no name
    is compared with every text. Names are short; the parts of one grow with the square of its length. Matches are
    counted before the shuffle, and only each text's first ``limit`` names are kept.
    """
    searched = latest.join(x_rows.select("player_id").distinct(), "player_id", "left_semi").withColumn("_text", F.lower("player_name"))
    parts = F.concat(parts_of(F.lower("player_name"), F.length("player_name")), F.array(F.lit("")))
    matched = known.select("player_id", "player_name", "last_used", F.explode(parts).alias("_text")).join(
        searched.select("_text").distinct(), "_text", "left_semi"
    )
    counts = matched.groupBy("_text").agg(F.count("*").alias("matches"))
    first = Window.partitionBy("_text").orderBy(F.col("last_used").desc_nulls_last(), "player_id", "player_name")
    found = matched.withColumn("_at", F.row_number().over(first)).filter(F.col("_at") <= limit)
    found = found.select("_text", "player_id", F.lit(True).alias("_found")).distinct()
    return searched.join(counts, "_text").join(found, ["_text", "player_id"], "left").select(
        "player_id", "player_name", "matches", F.coalesce("_found", F.lit(False)).alias("found")
    )


# Reference SQL (DuckDB) for the name queries, built on the load CTEs.
DEFAULT_SEARCH_TEXT = "ra"

KNOWN_NAME_UPSERT_SQL = with_ctes(NAMES_SQL, "SELECT player_id, player_name, last_used FROM known_names")
LATEST_NAMES_SQL = with_ctes(NAMES_SQL, "SELECT player_id, player_name FROM latest_names")
PLAYER_KNOWN_NAMES_LIST_SQL = with_ctes(
    NAMES_SQL,
    """SELECT player_id,
       CAST(row_number() OVER (PARTITION BY player_id ORDER BY last_used DESC, player_name) AS INTEGER) AS position,
       player_name, last_used
FROM known_names""",
)
PLAYER_SEARCH_REACH_SQL = with_ctes(
    NAMES_SQL,
    """searched AS (
  SELECT * FROM latest_names WHERE player_id IN (SELECT player_id FROM x_rows)),
matched AS (
  SELECT s.player_id AS searcher, s.player_name, k.player_id,
         row_number() OVER (PARTITION BY s.player_id ORDER BY k.last_used DESC NULLS LAST, k.player_id, k.player_name) AS place
  FROM searched s JOIN known_names k ON contains(lower(k.player_name), lower(s.player_name)))""",
    """SELECT searcher AS player_id, player_name, count(*) AS matches, bool_or(place <= 50 AND player_id = searcher) AS found
FROM matched GROUP BY searcher, player_name""",
)
PLAYER_SEARCH_SQL = with_ctes(
    NAMES_SQL,
    f"""hits AS (
  SELECT * FROM known_names WHERE contains(lower(player_name), lower('{DEFAULT_SEARCH_TEXT}'))
  ORDER BY last_used DESC, player_id, player_name LIMIT 50),
best AS (SELECT player_id, max(rating) AS max_x_rating FROM x_rows GROUP BY player_id)""",
    "SELECT h.player_id, h.player_name, h.last_used, b.max_x_rating FROM hits h JOIN best b USING (player_id)",
)


def player_profiles(known: DataFrame) -> DataFrame:
    """One profile per named player: id, current name and every name used, most recent first.

    A player's names are few, so the per-player list stays small; ranking rows are not folded into the profile
    (a very active player's rows are unbounded) and are served by the player history queries instead.
    """
    ordered = F.array_sort(
        F.collect_list(F.struct((-F.unix_micros(F.col("last_used").cast("timestamp"))).alias("t"), F.col("player_name").alias("n")))
    )
    return known.groupBy("player_id").agg(ordered.alias("_names")).select(
        F.col("player_id").alias("id"),
        F.col("_names")[0]["n"].alias("name"),
        F.transform("_names", lambda e: e["n"]).alias("names"),
    )


PLAYER_PROFILES_SQL = with_ctes(
    NAMES_SQL,
    """SELECT player_id AS id, list(player_name ORDER BY last_used DESC, player_name)[1] AS name,
       list(player_name ORDER BY last_used DESC, player_name) AS names
FROM known_names GROUP BY player_id""",
)
