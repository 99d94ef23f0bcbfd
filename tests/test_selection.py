"""Cluster counts and retrained models are judged by exact costs."""

from __future__ import annotations

import pytest

from clusterscope.plans import selection
from clusterscope.schemas import FEATURES
from clusterscope.sources.models import load_model


def test_cost_falls_with_the_cluster_count(spark, small_tables, scratch):
    rows = selection.choose_cluster_count(spark, small_tables, out_dir=f"{scratch}/counts", counts=(1, 5, 10)).collect()
    costs = [r.cost for r in rows]
    assert [r.k for r in rows] == [1, 5, 10] and costs == sorted(costs, reverse=True) and costs[2] <= costs[0] / 5
    train = selection.sigma_filter(selection.latest_complete(spark, small_tables), "src_bytes").toPandas()[FEATURES]
    assert costs[0] == pytest.approx(((train - train.mean()) ** 2).to_numpy().sum())
    assert load_model(spark, f"{scratch}/counts/k=10").count() == rows[2].centres


def test_the_better_model_is_chosen(spark, small_tables, scratch):
    rows = {r.model: r for r in selection.retrain_and_compare_model(spark, small_tables, out_dir=f"{scratch}/new").collect()}
    better = min(rows.values(), key=lambda r: r.mean_sq_distance).model
    assert rows[better].chosen and sum(r.chosen for r in rows.values()) == 1 and rows["new"].n == rows["saved"].n > 0
    assert spark.read.text(f"{scratch}/new/chosen.txt").first()[0] == better
