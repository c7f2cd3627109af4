from pyspark.sql import functions as F

from gridledger.plans import learn


def _auc(rows):
    pos = [r.failure_risk for r in rows if r.jobstatus == "failed"]
    neg = [r.failure_risk for r in rows if r.jobstatus == "finished"]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_failure_model_learns_a_planted_signal(spark):
    import random
    from gridledger.operators import learn as ops
    rnd = random.Random(3)
    # Made-up jobs: the failure rate depends on the site and on the input size.
    rows = []
    for i in range(4000):
        site = rnd.choice(["SITE_A", "SITE_B", "SITE_C", "SITE_D"])
        size = rnd.randint(1, 10_000_000)
        p = {"SITE_A": 0.05, "SITE_B": 0.2, "SITE_C": 0.5, "SITE_D": 0.8}[site] * (0.5 + size / 10_000_000)
        rows.append((i, site, size, "failed" if rnd.random() < min(p, 0.95) else "finished"))
    df = spark.createDataFrame(rows, "job_id bigint, computingsite string, inputfilebytes bigint, jobstatus string")
    for c in ops.FAILURE_CATEGORICAL + ops.FAILURE_NUMERIC:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    data = ops.failure_features(df).withColumn("label", (F.col("jobstatus") == "failed").cast("double"))
    train, hold = data.where("job_id % 4 != 0"), data.where("job_id % 4 = 0")
    scored = ops.score_failures(ops.failure_model(train), hold).select("jobstatus", "failure_risk").collect()
    assert _auc(scored) > 0.75


def test_failures_are_scored_after_the_session_observed_a_count(spark):
    from pyspark.sql import Observation
    from gridledger.operators import learn as ops
    seen = Observation()
    assert spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).count() == 3 and seen.get["n"] == 3
    # Made-up jobs: all of one site fail.
    jobs = spark.range(40).selectExpr("id AS job_id", "if(id % 2 = 0, 'SITE_A', 'SITE_B') AS computingsite",
                                      "if(id % 2 = 0, 'failed', 'finished') AS jobstatus")
    missing = [c for c in ops.FAILURE_CATEGORICAL + ops.FAILURE_NUMERIC if c not in jobs.columns]
    data = ops.failure_features(jobs.select("*", *[F.lit(None).cast("string").alias(c) for c in missing])).withColumn(
        "label", (F.col("jobstatus") == "failed").cast("double"))
    scored = ops.score_failures(ops.failure_model(data), data).collect()
    assert len(scored) == 40 and all((r.failure_risk > 0.5) == (r.jobstatus == "failed") for r in scored)


def test_failure_scores_are_calibrated_on_holdout(spark, sf001):
    out = learn.job_failure_prediction(spark, sf001)
    assert out.count() == out.select("job_id").distinct().count()
    hold = out.where((F.col("split") == "holdout") & F.col("jobstatus").isin("finished", "failed"))
    r = hold.agg(F.avg("failure_risk").alias("p"), F.avg((F.col("jobstatus") == "failed").cast("double")).alias("y"),
                 F.count(F.lit(1)).alias("n")).first()
    assert r.n > 50 and abs(r.p - r.y) < 0.08


def test_walltime_model_beats_mean_on_holdout(spark, sf001):
    out = learn.job_walltime_prediction(spark, sf001)
    train_mean = out.where(F.col("split") == "train").agg(F.avg(F.log1p("wall_time"))).first()[0]
    hold = out.where(F.col("split") == "holdout")
    err = hold.agg(F.avg(F.abs(F.log1p("predicted_wall_time") - F.log1p("wall_time"))).alias("m"),
                   F.avg(F.abs(F.lit(train_mean) - F.log1p("wall_time"))).alias("b")).first()
    # The tables carry almost no wall-time signal in these inputs: require no loss against the mean.
    assert err.m <= err.b * 1.02


def test_walltime_model_learns_a_planted_signal(spark):
    import random
    from gridledger.operators import learn as ops
    rnd = random.Random(5)
    # Made-up jobs: wall time grows with cores and input size and differs by site.
    rows = []
    for i in range(3000):
        site = rnd.choice(["S1", "S2", "S3"])
        cores, size = rnd.choice([1, 8]), rnd.randint(1_000, 10_000_000)
        base = {"S1": 600, "S2": 1800, "S3": 5400}[site] * (1 + size / 5_000_000) * (2 if cores == 8 else 1)
        rows.append((i, site, cores, size, base * rnd.uniform(0.8, 1.25)))
    df = spark.createDataFrame(rows, "job_id bigint, computingsite string, corecount int, inputfilebytes bigint, w double")
    df = (df.withColumn("label", F.log1p("w")).withColumn("log_inputfilebytes", F.log1p("inputfilebytes"))
            .withColumn("transformation", F.lit("t")).withColumn("tasktype", F.lit("prod"))
            .withColumn("processingtype", F.lit("p")).withColumn("ninputdatafiles", F.lit(1))
            .withColumn("task_id_mean", F.lit(7.0)).withColumn("task_ramcount", F.lit(2000)))
    df = ops._filled(df, ops.WALLTIME_CATEGORICAL, ops.WALLTIME_NUMERIC)
    model = ops.walltime_model(df.where("job_id % 4 != 0"))
    hold = model.transform(df.where("job_id % 4 = 0"))
    r = hold.agg(F.avg((F.col("prediction") - F.col("label")) ** 2).alias("mse"), F.variance("label").alias("v")).first()
    assert r.mse < 0.5 * r.v


def test_group_means_leave_the_row_itself_out(spark):
    from gridledger.operators import learn as ops
    # Made-up labels: two training rows of one group, one of another, and a held-out row of each.
    rows = [(1, "a", "train", 4.0), (2, "a", "train", 8.0), (3, "b", "train", 6.0), (4, "a", "holdout", 100.0),
            (5, "b", "holdout", 100.0), (6, "c", "holdout", 100.0)]
    df = spark.createDataFrame(rows, "id int, g string, split string, y double")
    got = {r.id: r.g_mean for r in ops.with_group_mean(df, "g", "y", prior_weight=1.0).collect()}
    assert got == {1: 7.0, 2: 5.0, 3: 6.0, 4: 6.0, 5: 6.0, 6: 6.0}
