"""Backfilling months and rebuilding the whole store, with runs that are repeated or fail."""

import datetime as dt

import pytest

from conftest import rows_of
from rankstats.plans import jobs, rebuild, reports, stored
from rankstats.plans.warehouse import Warehouse
from rankstats.sources.tables import TableStore

AS_OF = dt.datetime(2019, 7, 10)


def test_x_backfill_loads_past_months_once(spark, sf_small, scratch):
    store = TableStore(spark, scratch)
    report = rows_of(jobs.x_backfill_job(spark, sf_small, store, AS_OF))
    assert len(report) == 14 * 4 and {r[2] for r in report} <= {"loaded", "not_final", "absent"}
    past = Warehouse(spark, sf_small, AS_OF).x.filter("start_time < '2019-07-01'")
    rows = rows_of(store.read("x_rankings"))
    assert rows == rows_of(past.select(*store.read("x_rankings").columns)) and sum(r[3] for r in report) == len(rows)
    loaded = {r[0] for r in report if r[2] == "loaded"}
    names = rows_of(store.read("player_known_names"))
    again = rows_of(jobs.x_backfill_job(spark, sf_small, store, AS_OF))
    assert {r[0] for r in again} == {r[0] for r in report} - loaded and not any(r[3] for r in again)
    assert rows_of(store.read("x_rankings")) == rows and rows_of(store.read("player_known_names")) == names


def test_failed_rebuild_keeps_the_tables_before_it(spark, sf_small, scratch, monkeypatch):
    assert rebuild.current_store(spark, scratch) is None
    report = rows_of(rebuild.full_rebuild_job(spark, sf_small, scratch))
    sizes = {r[0]: r[1] for r in report}
    assert set(sizes) == set(rebuild.REBUILT)
    assert sizes["x_rankings"] == Warehouse(spark, sf_small).x.count() and sizes["weapon_names"] == reports.locale_completion(spark, sf_small).count()
    kept = rebuild.current_store(spark, scratch)

    def fail(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(stored, "x_month_load", fail)
    with pytest.raises(OSError):
        rebuild.full_rebuild_job(spark, sf_small, scratch)
    assert rebuild.current_store(spark, scratch).root == kept.root
    assert kept.read("x_rankings").count() == sizes["x_rankings"]


def test_league_backfill_fills_gaps_once(spark, sf_small, scratch):
    """Boards landed after the run time count as downloads."""
    as_of = dt.datetime(2020, 6, 1)
    before, store = Warehouse(spark, sf_small, as_of), TableStore(spark, scratch)
    store.append_new("league_rankings", before.league)
    first = rows_of(before.league)
    report = rows_of(jobs.league_backfill_job(spark, sf_small, store, as_of))
    after = rows_of(store.read("league_rankings"))
    assert len({r[:2] for r in report}) == len(report) and {r[1] for r in report} == {"T", "P"}
    assert all((r[4] > 0) == (r[3] == "loaded") for r in report)
    assert len(after) - len(first) == sum(r[4] for r in report)
    # Whatever was loaded is what a load of all files gives for those slots.
    loaded = {r[0] for r in report if r[3] == "loaded"}
    names = store.read("league_rankings").columns
    whole = [r for r in rows_of(Warehouse(spark, sf_small).league.select(*names)) if r[names.index("start_time")] in loaded]
    assert whole == [r for r in after if r[names.index("start_time")] in loaded]
    gone = {r[0] for r in report if r[3] == "not_found"}
    assert {r.start_time for r in store.read("missing_league_rankings").collect()} == gone
    assert rows_of(jobs.league_backfill_job(spark, sf_small, store, as_of)) == report
    assert rows_of(store.read("league_rankings")) == after
