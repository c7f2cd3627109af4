"""Quality scores: held-out accuracy, the parts of the fit against plain versions, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from gridledger.llm import quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    got = quality.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    good = got[got.quality == 1].predicted.mean()
    bad = 1 - got[got.quality == 0].predicted.mean()
    assert good > 0.97 and bad > 0.95, (good, bad)
    assert got.score.between(0, 1).all()


def test_summed_normal_equations_equal_those_of_all_rows(spark):
    rng = np.random.default_rng(3)
    stats, label, fold = rng.random((90, 5)), rng.integers(0, 2, 90).astype(float), rng.integers(0, quality.FOLDS, 90)
    rows = spark.createDataFrame([(list(map(float, s)), float(y), int(f)) for s, y, f in zip(stats, label, fold)],
                                 "stats array<double>, label double, fold int").repartition(5)
    centre, spread = stats.mean(0), stats.std(0)
    got = quality.normal_equations(rows, centre, spread)
    z = quality.basis(stats, centre, spread)
    for f in range(quality.FOLDS):
        assert np.allclose(got[f], z[fold == f].T @ np.hstack([z, label[:, None]])[fold == f])


def test_features_approximate_a_gaussian_kernel():
    x = np.random.default_rng(5).random((30, len(quality.STATISTICS)))
    z = quality.basis(x, np.zeros(x.shape[1]), np.ones(x.shape[1]))[:, :-1]
    distance = ((x[:, None] - x[None]) ** 2).sum(2)
    assert np.abs(z @ z.T - np.exp(-distance / (2 * x.shape[1]))).max() < 0.25


def test_rising_rates_are_the_nearest_ones():
    counts, good = np.array([1.0, 2, 1, 4, 1]), np.array([0.0, 2, 0, 3, 1])
    assert np.allclose(quality.rising(counts, good), [0, 2 / 3, 2 / 3, 0.75, 1])
    assert np.allclose(quality.rising(np.ones(4), np.array([1.0, 1, 0, 0])), 0.5)


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "", "b"), (3, "퟿ \U0001f600" + "word " * 300_000, "c"),
                                  (None, "A text.", "d")], "doc_id long, text string, score string")
    stats = quality.measured(docs)
    assert all(len(r.stats) == len(quality.STATISTICS) and np.isfinite(r.stats).all() for r in stats.collect())
    none = spark.createDataFrame([(1, None), (None, 1), (2, 7)], "doc_id long, label int")
    assert [r.score for r in quality.scored(stats, quality.fit(stats, none)).collect()] == [0.5] * 5
    one = none.limit(0).union(spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, label int"))
    assert all(r.score > 0.99 for r in quality.scored(stats, quality.fit(stats, one)).where("doc_id < 3").collect())
    empty = docs.where(F.lit(False))
    assert quality.scored(quality.measured(empty), quality.fit(quality.measured(empty), one)).count() == 0
