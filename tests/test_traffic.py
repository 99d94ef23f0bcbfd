"""Traffic spikes at the edge of the rule, and delays across many ranges of arrival."""

from __future__ import annotations

import random

from clusterscope.plans.traffic import spikes, with_delay


def test_equality_is_no_spike(spark):
    # Twelve hours of 2 and twelve of 4: mean 3, sigma 1, so 5 is the limit.
    day = [(1, hour, 2 + 2 * (hour % 2)) for hour in range(24)]
    rows = [*day, (1, 24, 5), (2, 0, 1), (2, 23, 9), (2, 24, 1), (2, 40, 9), (3, 30, 1)]
    found = {(r.sensor_id, r.hour): (r.mean_before, r.stddev_before) for r in spikes(spark.createDataFrame(rows, "sensor_id long, hour long, n long")).collect()}
    assert set(found) == {(2, 40), (3, 30)} and found[3, 30] == (0.0, 0.0)
    rows[24] = (1, 24, 6)
    found = {(r.sensor_id, r.hour): (r.mean_before, r.stddev_before) for r in spikes(spark.createDataFrame(rows, "sensor_id long, hour long, n long")).collect()}
    assert found[1, 24] == (3.0, 1.0)


def test_delays_match_a_running_maximum(spark):
    draw = random.Random(3)
    rows = [(i, draw.randint(0, 1_000), draw.randint(0, 200)) for i in range(800)]
    got = {r.id: r.delay for r in with_delay(spark.createDataFrame(rows, "id long, ts long, arrived long")).collect()}
    for i, ts, arrived in rows:
        assert got[i] == max([other - ts for _, other, at in rows if at < arrived] + [0])
