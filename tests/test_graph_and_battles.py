"""Iterative operators against brute-force Python versions on small inputs (made up for the tests)."""

import datetime as dt
import os
from decimal import Decimal

from rankstats.operators import graph
from rankstats.plans.warehouse import Warehouse
from rankstats.schemas import TABLES


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in comps.values() for n in members}


def brute_communities(league_rows):
    groups = {}
    for r in league_rows:
        groups.setdefault((r.start_time, r.group_id), []).append(r.player_id)
    pairs = [(m[0], other) for m in groups.values() for other in m[1:]]
    return union_find(pairs, {r.player_id for r in league_rows})


def test_long_chain_needs_several_rounds(spark):
    t = dt.datetime(2019, 1, 1)
    # a chain p09 - p08 - ... - p00 across groups, plus an isolated player
    rows = []
    for i in range(9):
        g = f"g{i}"
        rows += [(t, "P", g, f"p{i:02d}", 40, 1, Decimal("2500.0")), (t, "P", g, f"p{i + 1:02d}", 40, 1, Decimal("2500.0"))]
    rows.append((t, "P", "solo", "zz", 40, 1, Decimal("2500.0")))
    league = spark.createDataFrame(rows, TABLES["league_rankings"])
    got = {r.player_id: (r.component_id, r.component_size) for r in graph.teammate_communities(league).collect()}
    assert got == brute_communities(league.collect())
    assert got["p09"] == ("p00", 10) and got["zz"] == ("zz", 1)


def test_communities_match_union_find_on_feed(spark, sf_small):
    league = Warehouse(spark, sf_small).league
    got = {r.player_id: (r.component_id, r.component_size) for r in graph.teammate_communities(league).collect()}
    assert got == brute_communities(league.collect())


def brute_registration(requests, scheduled):
    batches = {}
    for b, s, req in requests:
        batches.setdefault(b, []).append((s, req))
    order = sorted(batches, key=lambda b: (min(r for _, r in batches[b]), b))
    registered, report = set(), {}
    for b in order:
        slots = [s for s, _ in batches[b]]
        bad = [s is None or slots.count(s) > 1 or s in registered or s not in scheduled for s in slots]
        ok = not any(bad)
        if ok:
            registered |= set(slots)
        report[b] = (ok, sum(bad), len(set(slots)) if ok else 0)
    return report, registered


def test_registration_on_feed_matches_sequential(spark, sf_small):
    from rankstats.plans import reports

    w = Warehouse(spark, os.path.join(os.path.dirname(sf_small), "sf0.01"))
    reqs = [(r.batch_id, r.start_time, r.requested_at) for r in w.feed("battle_requests").collect()]
    scheduled = {r.start_time for r in w.schedules.collect()}
    want, _ = brute_registration(reqs, scheduled)
    got = {r.batch_id: (r.accepted, r.violations, r.registered)
           for r in reports.monthly_battle_registration(spark, w.root).collect()}
    assert got == want
