"""Quality scores of whole texts: kernel ridge regression on document statistics, then calibration.

Random Fourier features stand in for a Gaussian kernel over a few dozen statistics of a text.
Each partition sums its part of the normal equations, and only the sums, whose size depends on the
number of features alone, are gathered and solved. Isotonic regression on scores from rows
outside each fit turns the ridge scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.tables import read
from gridledger.session import run_dir

FEATURES = 256
RIDGE = 0.1
# Rows are dealt to this many folds; each is scored by the fit of the others for the calibration.
FOLDS = 4
# Scores are calibrated on a grid of this many steps.
STEPS = 1_000

STATISTICS = ["letters", "capitals", "digits", "spaces", "sentence marks", "symbols", "longest run of symbols", "length",
              "words", "word length", "distinct words", "repeated neighbours", "commonest word", "commonest pair",
              "words with symbols", "words in capitals", "long words", "lines", "line length", "distinct lines",
              "unfinished lines", "characters in use"]

# What each character counts as, by code point up to 255; others count as letters, which most of them are.
_LETTER, _CAPITAL, _DIGIT, _SPACE, _MARK, _SYMBOL = range(6)


def _kind(char: str) -> int:
    if char.isspace():
        return _SPACE
    if char.isdigit():
        return _DIGIT
    if char.isalpha():
        return _CAPITAL if char.isupper() else _LETTER
    return _MARK if char in ".,;:!?'\"()-" else _SYMBOL


KINDS = np.array([_kind(chr(i)) for i in range(256)], np.uint8)


def statistics(text: str | None) -> list[float]:
    """The statistics named in STATISTICS, each about 0 to 1, of a whole text; null counts as empty."""
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = KINDS[np.where(codes < 256, codes, ord("a"))]
    n = max(1, len(codes))
    share = np.bincount(kinds, minlength=6) / n
    symbol = np.flatnonzero(np.diff(np.concatenate([[0], (kinds == _SYMBOL).astype(np.int8), [0]])))
    words = text.split()
    m = max(1, len(words))
    counts, pairs = Counter(words), Counter(zip(words, words[1:]))
    lines = [line for line in text.split("\n") if line.strip()]
    k = max(1, len(lines))
    return [
        share[_LETTER], share[_CAPITAL], share[_DIGIT], share[_SPACE], share[_MARK], share[_SYMBOL],
        min(1.0, (symbol[1::2] - symbol[::2]).max(initial=0) / 10), np.log1p(len(codes)) / 12, np.log1p(len(words)) / 10,
        min(1.0, len(codes) / m / 20), len(counts) / m, sum(a == b for a, b in zip(words, words[1:])) / m,
        max(counts.values(), default=0) / m, max(pairs.values(), default=0) / m,
        sum(not w[-1].isalnum() and w[-1] not in ".,;:!?'\")" for w in words) / m,
        sum(w.isupper() and len(w) > 1 for w in words) / m, sum(len(w) > 25 for w in words) / m,
        np.log1p(len(lines)) / 8, min(1.0, len(codes) / k / 400), len(set(lines)) / k,
        sum(line.rstrip()[-1] not in ".!?\"')" for line in lines) / k, len(np.unique(codes)) / 120]


@dataclass
class QualityModel:
    """Scores statistics: a random cosine basis over scaled values, ridge weights and a rising curve."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(basis(stats, self.centre, self.spread) @ self.weights, self.raw, self.calibrated)


def basis(stats: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel whose width fits the number of statistics, and a constant."""
    rng = np.random.default_rng(11)
    directions = rng.standard_normal((len(centre), FEATURES)) / np.sqrt(len(centre))
    waves = np.cos((stats - centre) / spread @ directions + rng.uniform(0, 2 * np.pi, FEATURES))
    return np.hstack([np.sqrt(2 / FEATURES) * waves, np.ones((len(stats), 1))])


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``stats`` of every document, stored, so that texts are read only once."""
    def measure(batches):
        for batch in batches:
            stats = [statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    path = run_dir(docs.sparkSession, "text-statistics")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        measure, "doc_id long, stats array<double>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _array(batch, name: str) -> np.ndarray:
    return np.stack(batch.column(name).to_numpy(zero_copy_only=False))


def normal_equations(rows: DataFrame, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """For each fold, the sums of products among the features and with the label, as one matrix.

    Partitions are summed first; what reaches the driver has the same size for any number of rows.
    """
    size = FEATURES + 1

    def sums(batches):
        total = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            if batch.num_rows:
                z, fold = basis(_array(batch, "stats"), centre, spread), batch.column("fold").to_numpy()
                both = np.hstack([z, batch.column("label").to_numpy()[:, None]])
                for f in range(FOLDS):
                    total[f] += z[fold == f].T @ both[fold == f]
        line = np.arange(FOLDS * size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(line), pa.array(list(total.reshape(len(line), -1)))], ["line", "sums"])

    def add(lines: pa.Table) -> pa.Table:
        return pa.table({"line": lines.column("line")[:1],
                         "sums": pa.array([np.sum(np.stack(lines.column("sums").to_numpy()), axis=0)])})

    parts = rows.mapInArrow(sums, "line int, sums array<double>")
    added = parts.groupBy("line").applyInArrow(add, "line int, sums array<double>").orderBy("line").toArrow()
    return np.stack(added.column("sums").to_numpy()).reshape(FOLDS, size, size + 1)


def solve(sums: np.ndarray) -> np.ndarray:
    """Ridge weights from summed normal equations."""
    return np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(len(sums)), sums[:, -1])


def rising(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Isotonic regression: the non-decreasing rates nearest to ``positives / counts``, weighted by counts."""
    blocks = []
    for n, good in zip(counts, positives):
        blocks.append([n, good, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            n, good, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + n, blocks[-1][1] + good, blocks[-1][2] + width]
    return np.concatenate([np.full(width, good / n) for n, good, width in blocks])


def fit(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all documents that ``labels`` (``doc_id`` and ``label``, 0 or 1) annotates.

    Other labels and null ids are skipped, and the higher of two labels of an id counts. Without any
    annotated document, every text scores one half.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(
        F.max("label").cast("double").alias("label"))
    rows = stats.join(known, "doc_id").select("stats", "label", F.pmod(F.xxhash64("doc_id", F.lit(5)), FOLDS).cast("int").alias("fold"))
    width = range(len(STATISTICS))
    scale = rows.agg(*[F.avg(F.col("stats")[i]) for i in width], *[F.stddev_pop(F.col("stats")[i]) for i in width]).first()
    if scale[0] is None:
        return QualityModel(np.zeros(len(width)), np.ones(len(width)), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    centre, spread = np.array(scale[:len(width)]), np.array(scale[len(width):]) + 1e-3
    sums = normal_equations(rows, centre, spread)
    others = np.stack([solve(sums.sum(0) - part) for part in sums])

    def outside(batches):
        for batch in batches:
            if batch.num_rows:
                z = basis(_array(batch, "stats"), centre, spread)
                raw = (z * others[batch.column("fold").to_numpy()]).sum(1)
                step = np.round(np.clip(raw, -0.5, 1.5) * STEPS).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("label")], ["step", "label"])

    curve = rows.mapInArrow(outside, "step int, label double").groupBy("step").agg(
        F.count("*").alias("n"), F.sum("label").alias("good")).orderBy("step").toPandas()
    return QualityModel(centre, spread, solve(sums.sum(0)), curve["step"].to_numpy() / STEPS,
                        rising(curve["n"].to_numpy(float), curve["good"].to_numpy()))


def scored(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of measured documents."""
    def score(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(_array(batch, "stats")))],
                                                 ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id long, score double")


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Every document's quality score; a quarter of the annotated ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    stats = measured(read(spark, data_dir, "documents"))
    model = fit(stats, read(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return scored(stats, model).select("doc_id", held_out.alias("held_out"), "score",
                                       (F.col("score") >= 0.7).cast("int").alias("predicted"))
