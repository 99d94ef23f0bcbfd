"""Day-by-day updates of a saved model, against NumPy, with a stop between the days."""

from __future__ import annotations

import datetime as dt

import numpy as np

from clusterscope.catalog import table
from clusterscope.plans.scoring import model
from clusterscope.schemas import FEATURES
from clusterscope.streaming.model_updates import stream_update_centres, update_centres_stream


def updated_by_day(days, x, centres):
    """(n, centre) per cluster after all days."""
    n, sums, at = np.zeros(len(centres)), np.zeros(centres.shape), centres.copy()
    for day in sorted(set(days)):
        rows = x[days == day]
        low, high = rows[:, 0].mean() - 2 * rows[:, 0].std(), rows[:, 0].mean() + 2 * rows[:, 0].std()
        rows = rows[(rows[:, 0] > low) & (rows[:, 0] < high)]
        nearest = ((rows[:, None] - at[None]) ** 2).sum(axis=2).argmin(axis=1)
        np.add.at(n, nearest, 1)
        np.add.at(sums, nearest, rows)
        at[n > 0] = sums[n > 0] / n[n > 0, None]
    return n, at


def check(result, n, at):
    rows = result.orderBy("cluster_id").collect()
    assert [r.n for r in rows] == n.tolist()
    assert np.allclose([r.center for r in rows], at, rtol=1e-9)


def test_updates_match_numpy_and_resume_after_a_stop(spark, small_tables, scratch):
    records = table(spark, small_tables, "conn_records")
    rows = records.selectExpr("cast(unix_micros(ingest_ts) div 86400000000 as int) as day", *FEATURES).dropna().toPandas()
    centres = model(spark, small_tables, 502)
    x, days = rows[FEATURES].to_numpy(float), rows["day"].to_numpy()
    wanted = updated_by_day(days, x, np.array(centres.vectors))
    check(stream_update_centres(spark, small_tables), *wanted)

    middle = dt.date(2026, 3, 6)
    source, folder = f"{scratch}/source", f"{scratch}/run"
    early = f"ingest_ts < timestamp '{middle} 12:00:00'"  # the day of the stop is only half there
    records.where(early).coalesce(2).write.parquet(f"{source}/part=1")
    first = update_centres_stream(spark, source, centres, folder, closed_before=middle)
    before = days < (middle - dt.date(1970, 1, 1)).days
    check(first, *updated_by_day(days[before], x[before], np.array(centres.vectors)))
    records.where(f"not ({early})").coalesce(2).write.parquet(f"{source}/part=2")
    check(update_centres_stream(spark, source, centres, folder), *wanted)
    check(update_centres_stream(spark, source, centres, folder), *wanted)  # nothing new: nothing counts twice
