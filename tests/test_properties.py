"""Properties of the trim that hold for any input."""

from __future__ import annotations

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clusterscope.operators.stats import sigma_filter

values = st.lists(st.integers(min_value=-1000, max_value=1000).map(float), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_trim_keeps_a_subset_strictly_inside_the_bounds(spark, xs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(xs)], "id long, v double")
    kept = {r.id: r.v for r in sigma_filter(df, "v").collect()}
    mean, sd = statistics.fmean(xs), statistics.pstdev(xs)
    assert all(xs[i] == v for i, v in kept.items())
    for i, v in enumerate(xs):
        inside = mean - 2 * sd < v < mean + 2 * sd
        # Only values within rounding distance of a bound may be judged differently.
        if abs(v - (mean - 2 * sd)) > 1e-6 and abs(v - (mean + 2 * sd)) > 1e-6:
            assert (i in kept) == inside
    if sd == 0:
        assert not kept
