"""Scheduled jobs on slots and months without rows, and jobs that stop between two writes and run again."""

import datetime as dt

import pytest

from conftest import rows_of
from rankstats.plans import jobs
from rankstats.sources.tables import TableStore


@pytest.mark.parametrize("job, rows, as_of", [
    (jobs.monthly_x_job, "x_rankings", dt.datetime(2019, 8, 15)),
    (jobs.daily_fest_job, "splatfest_rankings", dt.datetime(2019, 6, 1)),
])
def test_names_survive_a_run_that_stops_between_its_writes(spark, sf_small, scratch, monkeypatch, job, rows, as_of):
    """The run is stopped in front of each of its writes in turn, then started again."""
    whole = TableStore(spark, f"{scratch}/whole")
    out, names = rows_of(job(spark, sf_small, whole, as_of)), rows_of(whole.read("player_known_names"))
    assert out and names
    for stop, at in (("append_new", rows), ("merge", "latest_player_names"), ("overwrite", "player_known_names_copies")):
        store, write = TableStore(spark, f"{scratch}/{stop}"), getattr(TableStore, stop)

        def stopping(self, name, *args):
            if name == at:
                raise OSError("stopped for the test")
            return write(self, name, *args)

        with monkeypatch.context() as patch:
            patch.setattr(TableStore, stop, stopping)
            with pytest.raises(OSError):
                job(spark, sf_small, store, as_of)
        assert rows_of(job(spark, sf_small, store, as_of)) == out
        assert rows_of(store.read("player_known_names")) == names
        assert rows_of(store.read("latest_player_names")) == rows_of(whole.read("latest_player_names"))
