"""The value-banding stages run in order through files, resumable after a stop.

Stages, each writing its own folder before the next one starts:

1. ``preprocess``: field 4 of every connection line as text, its numbers
   quarantined when unparsable, and the trimmed rounded training values.
2. ``model``: a one-dimensional k-means fit on the training values, saved
   with centre ids.
3. ``members``: every untrimmed number from stage 1 assigned to its nearest
   centre, as member lines of limited length.
4. ``report``: the lines merged by id: each band's count, minimum and
   maximum, ranked by minimum.

Every attempt at a stage writes into its own new attempt folder, and the
stage is complete only once a ``_COMPLETE`` marker naming that attempt has
been written.  A rerun skips complete stages and starts at the first stage
without one; an interrupted attempt is left untouched and never read.  A
completed stage is never written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import materialize, new_run_dir, path_exists, read_text, write_text
from clusterscope.functions.numbers import parse_number
from clusterscope.operators.kmeans import DEFAULT_K, DEFAULT_MAX_ITER, fit_seeded
from clusterscope.plans.banding import histogram, member_lines, merged_ranges, preprocess_src_bytes
from clusterscope.sources.members import valid_member_lines
from clusterscope.sources.models import centres_frame, collect_centres, load_model, save_model
from clusterscope.sources.text import read_lines, write_lines

STAGES = ("preprocess", "model", "members", "report")


def _marker(pipeline_dir: str, stage: str) -> str:
    return f"{pipeline_dir}/{stage}/_COMPLETE"


def completed_attempt(spark: SparkSession, pipeline_dir: str, stage: str) -> str | None:
    """The folder of the completed attempt of ``stage``, or None."""
    marker = _marker(pipeline_dir, stage)
    if not path_exists(spark, marker):
        return None
    return read_text(spark, marker).strip()


def _complete(spark: SparkSession, pipeline_dir: str, stage: str, attempt: str) -> None:
    write_text(spark, _marker(pipeline_dir, stage), attempt + "\n")


def _stage_preprocess(spark, tables_dir, attempt, **_):
    preprocess_src_bytes(spark, tables_dir, out_dir=attempt)


def _stage_model(spark, tables_dir, attempt, inputs, k, max_iter, seed):
    trimmed = read_lines(spark, f"{inputs['preprocess']}/trimmed").select(F.col("line").cast("double").alias("value"))
    train = materialize(spark, histogram(trimmed), "pipeline-training", f"{attempt}/training")
    try:
        centres = fit_seeded(train, ["value"], k=k, max_iter=max_iter, seed=seed, weight="w")
    finally:
        train.unpersist()
    save_model(centres_frame(spark, centres), f"{attempt}/model")


def _stage_members(spark, tables_dir, attempt, inputs, **_):
    centres = collect_centres(load_model(spark, f"{inputs['model']}/model"))
    numbers = read_lines(spark, f"{inputs['preprocess']}/extracted").select(parse_number("line").alias("value"))
    members = member_lines(numbers.where(F.col("value").isNotNull()), centres)
    write_lines(members, "line", f"{attempt}/lines")


def _stage_report(spark, tables_dir, attempt, inputs, **_):
    lines = read_lines(spark, f"{inputs['members']}/lines", with_id=True)
    merged_ranges(valid_member_lines(lines, keep=["line_id"])).write.mode("errorifexists").parquet(f"{attempt}/ranges")


_RUNNERS = {
    "preprocess": _stage_preprocess,
    "model": _stage_model,
    "members": _stage_members,
    "report": _stage_report,
}


def run_band_stages(spark: SparkSession, tables_dir: str, pipeline_dir: str, k: int = DEFAULT_K,
                    max_iter: int = DEFAULT_MAX_ITER, seed: int = 42, stop_after: str | None = None) -> DataFrame | None:
    """Run (or resume) the four stages in ``pipeline_dir``; return the report.

    ``stop_after`` ends the run after the named stage, as a planned stop;
    the report is then None.
    """
    inputs: dict[str, str] = {}
    for stage in STAGES:
        done = completed_attempt(spark, pipeline_dir, stage)
        if done is None:
            attempt = f"{pipeline_dir}/{stage}/attempt-{uuid.uuid4().hex}"
            _RUNNERS[stage](spark, tables_dir, attempt, inputs=inputs, k=k, max_iter=max_iter, seed=seed)
            _complete(spark, pipeline_dir, stage, attempt)
            done = attempt
        inputs[stage] = done
        if stop_after == stage:
            return None
    report = spark.read.parquet(f"{inputs['report']}/ranges")
    return report.select("cluster_id", "n", "min_value", "max_value", "position").orderBy("position")


def value_banding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four banding stages through files, in a new pipeline folder."""
    return run_band_stages(spark, tables_dir, new_run_dir(spark, "band_stages"))

