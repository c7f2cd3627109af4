"""Prediction jobs: failure risk and wall time of jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.durations import duration_columns
from gridledger.functions.times import parse_text_time
from gridledger.operators import learn
from gridledger.operators.current import current_jobs, latest_snapshots
from gridledger.plans.params import midpoint_day
from gridledger.sinks.archive import stage
from gridledger.sources.tables import load


def _current(spark, data_dir, cols) -> DataFrame:
    jobs = load(spark, data_dir, "archived_jobs")
    need = ["job_id", "statechangetime", "modificationtime", *[c for c in cols if c not in
                                                                ("job_id", "statechangetime", "modificationtime")]]
    cur = current_jobs(jobs.select(*need))
    return cur.withColumn("changed", parse_text_time("statechangetime"))


def job_failure_prediction(spark: SparkSession, data_dir: str, cut=None) -> DataFrame:
    """Failure risk of every current job from what is known before it runs.

    Trains on finished and failed jobs archived before ``cut`` (default: the middle day of
    the range) and scores all current jobs. Columns: job_id, jobstatus, failure_risk,
    predicted_failed, split (train or holdout).
    """
    cols = ["jobstatus", *learn.FAILURE_CATEGORICAL, *learn.FAILURE_NUMERIC]
    cur = learn.failure_features(_current(spark, data_dir, cols))
    cut = cut or midpoint_day(cur, "changed")
    data = learn.time_split(cur, "changed", cut).withColumn(
        "label", (F.col("jobstatus") == "failed").cast("double"))
    data = stage(spark, data, "failures", None)
    train = data.where((F.col("split") == "train") & F.col("jobstatus").isin("finished", "failed"))
    model = learn.failure_model(train)
    scored = learn.score_failures(model, data)
    return scored.select("job_id", "jobstatus", "failure_risk",
                         (F.col("failure_risk") >= 0.5).alias("predicted_failed"), "split")


def job_walltime_prediction(spark: SparkSession, data_dir: str, cut=None) -> DataFrame:
    """Predicted wall time of finished jobs from task, site, transformation, cores and input size.

    Each job gets its task's type and memory from the latest task snapshot and the mean log
    wall time of the task's other training jobs, shrunk toward the overall mean for small
    tasks. Trains on jobs before ``cut`` (default: middle day). Columns: job_id, task_id, wall_time, predicted_wall_time, split.
    """
    cols = ["task_id", "jobstatus", "computingsite", "transformation", "corecount", "inputfilebytes",
            "ninputdatafiles", "creationtime", "starttime", "endtime", "cpuconsumptiontime"]
    cur = _current(spark, data_dir, cols).select("*", *duration_columns())
    done = cur.where((F.col("jobstatus") == "finished") & (F.col("wall_time") > 0))
    tasks = latest_snapshots(load(spark, data_dir, "task_snapshots").select(
        "task_id", "modificationtime", "tasktype", "processingtype", "ramcount"))
    done = done.join(tasks.select("task_id", "tasktype", "processingtype", F.col("ramcount").alias("task_ramcount")),
                     "task_id", "left")
    cut = cut or midpoint_day(done, "changed")
    data = (learn.time_split(done, "changed", cut).withColumn("label", F.log1p("wall_time"))
                 .withColumn("log_inputfilebytes", F.log1p(F.greatest(F.col("inputfilebytes"), F.lit(0)))))
    data = learn.with_group_mean(data, "task_id", "label")
    # Written once: choosing the penalty fits the model several times over these rows.
    data = stage(spark, learn._filled(data, learn.WALLTIME_CATEGORICAL, learn.WALLTIME_NUMERIC), "walltime", None)
    model = learn.walltime_model(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select("job_id", "task_id", "wall_time",
                         F.expm1("prediction").alias("predicted_wall_time"), "split")
