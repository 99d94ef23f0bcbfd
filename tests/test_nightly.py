"""Daily runs that stop and resume; small made-up deliveries with late and corrected connections."""

from __future__ import annotations

import datetime as dt

from clusterscope.operators.assign import Centres
from clusterscope.operators.version_log import add_delivery
from clusterscope.plans.nightly import score_deliveries
from clusterscope.schemas import FEATURES

CENTRES = Centres((0,), ((0.0,) * len(FEATURES),))
SCHEMA = "conn_id long, ingest_ts timestamp, ts timestamp, " + ", ".join(f"{c} double" for c in FEATURES)


def at(day, hour=12):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def row(conn, arrived, happened, src_bytes, hour=12):
    return (conn, at(arrived, hour), at(happened), src_bytes, *[0.0] * (len(FEATURES) - 1))


ROWS = [
    row(1, 1, 1, 5.0), row(1, 1, 1, 5.0),  # delivered twice
    row(2, 1, 1, 20_000.0),
    row(3, 2, 2, 1.0), row(4, 2, 1, 30_000.0),  # the second is late
    row(2, 3, 1, 7.0, 1), row(2, 3, 1, 50_000.0, 2), row(2, 3, 1, 8.0, 3),  # corrected three times in a day
    row(3, 4, 3, None),  # moves to another day, and no longer counts
]
WANTED = {(1, 1, 2, 1), (2, 2, 1, 0), (2, 1, 3, 2), (3, 1, 3, 1), (4, 2, 0, 0), (4, 3, 0, 0)}


def totals(df):
    rows = [(r.run_date.day, r.event_date.day, r.n, r.anomalies) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_runs_restate_the_days_they_change_and_resume(spark, scratch):
    recs = spark.createDataFrame(ROWS, SCHEMA)
    assert totals(score_deliveries(recs, CENTRES, f"{scratch}/whole")) == WANTED

    folder = f"{scratch}/stopped"
    first = score_deliveries(recs, CENTRES, folder, closed_before=dt.date(2026, 3, 3))
    assert totals(first) == {r for r in WANTED if r[0] < 3}
    assert totals(score_deliveries(recs, CENTRES, folder)) == WANTED
    assert totals(score_deliveries(recs, CENTRES, folder)) == WANTED  # every day is over: nothing changes


def test_a_run_stopped_before_its_versions_were_kept_is_finished(spark, scratch, monkeypatch):
    recs = spark.createDataFrame(ROWS, SCHEMA)
    third = (dt.date(2026, 3, 3) - dt.date(1970, 1, 1)).days

    def stop_on_the_third(spark, folder, rows, number):
        if number == third:
            raise KeyboardInterrupt
        add_delivery(spark, folder, rows, number)

    with monkeypatch.context() as patch:
        patch.setattr("clusterscope.plans.nightly.add_delivery", stop_on_the_third)
        try:
            score_deliveries(recs, CENTRES, scratch)
        except KeyboardInterrupt:
            pass
    assert totals(score_deliveries(recs, CENTRES, scratch)) == WANTED


def test_no_records(spark, scratch):
    assert score_deliveries(spark.createDataFrame([], SCHEMA), CENTRES, scratch).count() == 0
