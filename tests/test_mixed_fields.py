"""The anomaly job on all fields, recomputed with NumPy from the input rows and the saved centres."""

from __future__ import annotations

import numpy as np
import pytest

from clusterscope.catalog import table
from clusterscope.plans.mixed_fields import detect_anomalies_all_fields, fit_model, score_rows, usable_rows
from clusterscope.schemas import FEATURES, TEXT_FIELDS


def vectors_of(rows):
    """(conn_ids, vectors, which rows train) for a pandas table of records."""
    rows = rows.sort_values("ingest_ts").drop_duplicates("conn_id", keep="last")
    rows = rows[np.isfinite(rows[FEATURES].to_numpy(float)).all(axis=1)]
    x = rows[FEATURES].to_numpy(float)
    train = np.abs(x[:, 0] - x[:, 0].mean()) < 2 * x[:, 0].std()
    sigma = x[train].std(axis=0)
    constant = np.ptp(x[train], axis=0) == 0
    parts = [np.where(constant, 0, (x - x[train].mean(axis=0)) / np.where(constant, 1, sigma))]
    for field in sorted(TEXT_FIELDS):
        text = rows[field].str.strip().str.lower().to_numpy()
        parts += [(text == known)[:, None] for known in sorted(set(text[train]))]
    return rows["conn_id"].to_numpy(), np.hstack(parts).astype(float), train


def test_distances_match_numpy_and_the_fit_is_settled(spark, small_tables, scratch):
    scores = detect_anomalies_all_fields(spark, small_tables, f"{scratch}/run").toPandas().set_index("conn_id")
    ids, x, train = vectors_of(table(spark, small_tables, "conn_records").toPandas())
    centres = np.array([r.center for r in spark.read.parquet(f"{scratch}/run/model/centres").orderBy("cluster_id").collect()])
    assert sorted(scores.index) == sorted(ids) and len(centres) == 10 and centres.shape[1] == x.shape[1]
    distances = np.sqrt(((x[:, None] - centres[None]) ** 2).sum(axis=2))
    assert np.allclose(scores.loc[ids, "distance"], distances.min(axis=1), atol=1e-6)
    chosen = scores.loc[ids, "cluster_id"].to_numpy()
    assert np.allclose(distances[np.arange(len(ids)), chosen], distances.min(axis=1), atol=1e-6)
    spread = ((x[train] - x[train].mean(axis=0)) ** 2).sum()
    assert (distances[train].min(axis=1) ** 2).sum() < 0.7 * spread
    sizes = {r.cluster_id: r.n for r in spark.read.parquet(f"{scratch}/run/cluster_sizes").collect()}
    assert sizes == scores["cluster_id"].value_counts().to_dict()


def test_later_rows_with_unknown_texts_are_scored(spark, small_tables, scratch):
    rows = usable_rows(table(spark, small_tables, "conn_records"))
    fit_model(rows, f"{scratch}/model", k=3, max_iter=3)
    odd = rows.limit(5).replace({"tcp": "new", "udp": "new", "icmp": "new"}, subset=["protocol_type"])
    assert score_rows(odd, f"{scratch}/model").where("distance >= 0").count() == 5
    with pytest.raises(ValueError, match="no training rows"):
        fit_model(rows.limit(1), f"{scratch}/single")
