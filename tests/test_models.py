"""Saving and loading models, in our layout and in the pyspark.mllib layout."""

from __future__ import annotations

import pytest

from clusterscope.operators.assign import Centres
from clusterscope.plans.modeling import save_load_model_roundtrip
from clusterscope.sources.models import (
    centres_frame, collect_centres, load_mllib_model, load_model, save_mllib_model, save_model, vector_json, vector_text,
)


def test_round_trips_keep_ids_values_and_repeats(spark, scratch):
    centres = Centres((0, 1, 2), ((0.1, 1.0e7), (5.0, -0.0), (0.1, 1.0e7)))
    save_model(centres_frame(spark, centres), f"{scratch}/model")
    assert collect_centres(load_model(spark, f"{scratch}/model")) == centres
    save_mllib_model(spark, centres, f"{scratch}/mllib")
    assert load_mllib_model(spark, f"{scratch}/mllib") == centres


def test_round_trip_job_exports_every_model(spark, scratch):
    rows = [(7, 0, [0.1, 1.0e7]), (7, 1, [5.0, -2.0]), (7, 2, [0.1, 1.0e7]), (12, 3, [1.5]), (12, 9, [0.3])]
    spark.createDataFrame(rows, "model_id long, cluster_id int, center array<double>").write.parquet(f"{scratch}/model_centers.parquet")
    back = save_load_model_roundtrip(spark, scratch, f"{scratch}/run")
    assert sorted(tuple(r) for r in back.collect()) == rows
    assert load_mllib_model(spark, f"{scratch}/run/mllib/model_id=7").vectors == ((0.1, 1.0e7), (5.0, -2.0), (0.1, 1.0e7))
    assert load_mllib_model(spark, f"{scratch}/run/mllib/model_id=12").vectors == ((1.5,), (0.3,))
    with pytest.raises(Exception, match="exist"):
        save_load_model_roundtrip(spark, scratch, f"{scratch}/run")


def test_refuses_to_overwrite(spark, scratch):
    centres = Centres((0,), ((1.0,),))
    save_model(centres_frame(spark, centres), f"{scratch}/m")
    with pytest.raises(Exception):
        save_model(centres_frame(spark, centres), f"{scratch}/m")
    save_mllib_model(spark, centres, f"{scratch}/ml")
    with pytest.raises(FileExistsError):
        save_mllib_model(spark, centres, f"{scratch}/ml")


def test_vector_text_forms(spark):
    df = spark.createDataFrame([([1.0, 2.5, 1.0e7],)], "center array<double>")
    row = df.select(vector_json().alias("j"), vector_text().alias("t")).first()
    assert row.j == '{"type":1,"values":[1.0,2.5,1.0E7]}'
    assert row.t == "[1.0,2.5,1.0E7]"
