"""Models learned from the job archive with Spark ML pipelines.

Both models train on current jobs from the earlier part of the time range and are scored
on every job; the later part is held out to measure them. Categorical inputs are indexed
(unseen values get their own index) and one-hot encoded, so the models stay inside the
JVM and train distributed over the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.session import run_dir


def _encoders(categorical: list[str]):
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
                        handleInvalid="keep")
    return idx, ohe


def _filled(df: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    cats = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in categorical]
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric]
    rest = [c for c in df.columns if c not in categorical and c not in numeric]
    return df.select(*rest, *cats, *nums)


def time_split(df: DataFrame, ts: str, cut) -> DataFrame:
    """Adds ``split``: ``train`` before ``cut``, ``holdout`` from it on."""
    return df.withColumn("split", F.when(F.col(ts) < F.lit(cut).cast("timestamp"), "train").otherwise("holdout"))


FAILURE_CATEGORICAL = ["computingsite", "transformation", "prodsourcelabel", "processingtype", "cmtconfig", "gshare",
                       "swrelease"]
FAILURE_NUMERIC = ["corecount", "minramcount", "maxdiskcount", "ninputdatafiles", "inputfilebytes", "attemptnr",
                   "currentpriority", "maxattempt"]


def failure_model(train: DataFrame) -> PipelineModel:
    """Logistic regression on what is known before a job runs; label ``failed``.

    The fitted model is stored in a new folder and read back. That leaves out its training summary, which holds
    the Spark session: once the session has observed a count, such a model can't be sent to tasks.
    """
    idx, ohe = _encoders(FAILURE_CATEGORICAL)
    features = VectorAssembler(inputCols=[f"{c}_vec" for c in FAILURE_CATEGORICAL] + [f"log_{c}" for c in FAILURE_NUMERIC],
                               outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    path = run_dir(train.sparkSession, "failure-model")
    Pipeline(stages=[idx, ohe, features, lr]).fit(train).save(path)
    return PipelineModel.load(path)


def failure_features(jobs: DataFrame) -> DataFrame:
    df = _filled(jobs, FAILURE_CATEGORICAL, FAILURE_NUMERIC)
    return df.select("*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in FAILURE_NUMERIC])


def score_failures(model, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn("failure_risk", vector_to_array("probability")[1])


WALLTIME_CATEGORICAL = ["computingsite", "transformation", "tasktype", "processingtype"]
WALLTIME_NUMERIC = ["corecount", "log_inputfilebytes", "ninputdatafiles", "task_id_mean", "task_ramcount"]


def walltime_model(train: DataFrame):
    """Ridge regression on log wall time. The penalty is chosen on a validation split of the
    training rows, so with little signal in the inputs it stays near the mean instead of
    fitting noise."""
    idx, ohe = _encoders(WALLTIME_CATEGORICAL)
    features = VectorAssembler(inputCols=[f"{c}_vec" for c in WALLTIME_CATEGORICAL] + WALLTIME_NUMERIC,
                               outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0, standardization=True)
    pipeline = Pipeline(stages=[idx, ohe, features, lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 1.0, 10.0]).build()
    search = TrainValidationSplit(estimator=pipeline, estimatorParamMaps=grid, trainRatio=0.75, seed=11,
                                  evaluator=RegressionEvaluator(labelCol="label", metricName="rmse"))
    return search.fit(train).bestModel


def with_group_mean(data: DataFrame, group: str, label: str, prior_weight: float = 20.0) -> DataFrame:
    """Adds ``<group>_mean``: the mean training label of a row's group, without the row itself.

    A training row must not see its own label, or the model trusts the column more than new
    rows justify. The mean is pulled toward the overall one by ``prior_weight`` pseudo-rows,
    which is also what groups without other training rows get. ``split`` marks training rows.
    """
    train = data.where(F.col("split") == "train")
    overall = train.agg(F.avg(label)).first()[0] or 0.0
    sums = train.groupBy(group).agg(F.sum(label).alias("_s"), F.count(label).alias("_n"))
    own = (F.col("split") == "train") & F.col(label).isNotNull()
    total = F.coalesce("_s", F.lit(0.0)) - F.when(own, F.col(label)).otherwise(0.0)
    count = F.coalesce("_n", F.lit(0)) - F.when(own, 1).otherwise(0)
    mean = (total + F.lit(prior_weight * overall)) / (count + F.lit(prior_weight))
    return data.join(sums, group, "left").withColumn(f"{group}_mean", mean).drop("_s", "_n")
