"""Teammate graph: connected communities of players and per-team activity profiles.

Communities use the alternating large-star / small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) on DataFrames. Each group contributes a star from its smallest member to the
others rather than all member pairs, every round is a few aggregations and joins, and lineage is cut with a reliable
checkpoint each round so an executor loss recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankstats.operators.loads import LEAGUE_ROWS_SQL, with_ctes
from rankstats.session import checkpoint_root, saved


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _canonical(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as (larger, smaller), without self loops."""
    return (
        edges.filter(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the node's smallest neighbour-or-self."""
    d = _undirected(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return _canonical(d.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    d = edges.repartition("u")  # once for both uses
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return _canonical(linked.unionByName(own))


def _digest(edges: DataFrame) -> tuple[int, int]:
    """A count and a hash sum that tell one round's edges from the next one's without comparing the tables."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38, 0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) where the component id is the smallest node of the component; edges are columns u, v."""
    checkpoint_root(edges.sparkSession)
    e = _canonical(edges).checkpoint()
    before, now = None, _digest(e)
    while now != before:
        e = _small_star(_large_star(e)).checkpoint()
        before, now = now, _digest(e)
    d = _undirected(e)
    return d.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.first("u")).alias("component"))


def teammate_communities(league: DataFrame) -> DataFrame:
    """Per player: the smallest player id of its community through shared league groups, and the community size.

    League rows are read once, for each player's links to the smallest members of its groups. The search for communities
    moves links many times, so it runs on numbers in the order of the ids.
    """
    lead = F.min("player_id").over(Window.partitionBy("start_time", "group_id"))
    lead = F.when(F.col("group_id").isNotNull(), lead).otherwise(F.col("player_id"))
    links = league.select("player_id", lead.alias("lead")).filter("player_id IS NOT NULL").distinct()
    links = saved(links, "teammates")
    # Smallest members are linked to themselves, so every player stands in the first column.
    players = links.select("player_id").distinct().orderBy("player_id")
    players = saved(players.select("player_id", F.monotonically_increasing_id().alias("number")), "players")
    first, second = (players.select(F.col("player_id").alias(c), F.col("number").alias(n)) for c, n in (("player_id", "u"), ("lead", "v")))
    comp = connected_components(links.filter("player_id <> lead").join(first, "player_id").join(second, "lead").select("u", "v"))
    labelled = players.join(comp, players["number"] == comp["node"], "left").select(
        "player_id", F.coalesce("component", "number").alias("_component")
    )
    sizes = labelled.groupBy("_component").agg(F.min("player_id").alias("component_id"), F.count("*").alias("component_size"))
    return labelled.join(sizes, "_component").select("player_id", "component_id", "component_size")


def team_activity(league: DataFrame) -> DataFrame:
    """Per group type and group id across slots: slots, distinct players, best rating, first and last slot."""
    key = ["group_type", "group_id"]

    def first(c: str) -> Column:
        """Marks one row of each value; unlike counts of distinct values, this leaves the rows where they are."""
        return F.col(c).isNotNull() & (F.row_number().over(Window.partitionBy(*key, c).orderBy(c)) == 1)

    rows = league.select("*", first("start_time").alias("_slot"), first("player_id").alias("_player"))
    return rows.groupBy(*key).agg(
        F.count_if("_slot").alias("slots"),
        F.count_if("_player").alias("distinct_players"),
        F.max("rating").alias("best_rating"),
        F.min("start_time").alias("first_slot"),
        F.max("start_time").alias("last_slot"),
    )


# Reference SQL (DuckDB) for team activity, built on the league load CTEs.
TEAM_ACTIVITY_SQL = with_ctes(
    LEAGUE_ROWS_SQL,
    """SELECT group_type, group_id, count(DISTINCT start_time) AS slots, count(DISTINCT player_id) AS distinct_players,
       max(rating) AS best_rating, min(start_time) AS first_slot, max(start_time) AS last_slot
FROM league_rows GROUP BY group_type, group_id""",
)
