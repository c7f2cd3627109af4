"""Hard negatives against brute force on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridledger.llm import hard_negatives as hn
from gridledger.llm import knn_join


def expected(rows, step):
    """All (anchor, positive, rank, negative, positive score, negative score) by comparing everything."""
    out = []
    width = max(len(v) for _, v, _ in rows)
    x = [[int(np.floor(256 * c)) for c in v] + [0] * (width - len(v)) for _, v, _ in rows]
    for i, (anchor, _, label) in enumerate(rows):
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x[i], x[j])), rows[j][0], rows[j][2]) for j in range(len(rows)) if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(anchor, positive, r, n, -p, -s) for r, (s, n, _) in enumerate(fitting, 1)]
    return sorted(out)


def mined(spark, rows, step):
    table = spark.createDataFrame([(i, v, label, "x") for i, v, label in rows], "vec_id long, embedding array<double>, label int, part string")
    return sorted(tuple(r) for r in hn.mine_hard_negatives(table, F.col("vec_id") % step == 0).collect())


@pytest.fixture()
def rows():
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((6, 7))
    labels = rng.integers(0, 4, 900)
    x = centres[rng.integers(0, 6, 900)] + 0.3 * rng.standard_normal((900, 7))
    x[::9] = x[0]  # many equal vectors, so scores tie
    return [(i, [float(c) for c in v], int(label)) for i, (v, label) in enumerate(zip(x, labels))]


def test_equals_brute_force(spark, rows):
    want = expected(rows, 20)
    assert len(want) > 400 and mined(spark, rows, 20) == want


def test_equals_brute_force_in_many_small_pieces(spark, rows, monkeypatch):
    for name, value in (("CANDIDATES", 150), ("ANCHORS", 8), ("FANOUT", 3), ("LEAF", 4)):
        monkeypatch.setattr(hn, name, value)
    assert mined(spark, rows, 20) == expected(rows, 20)


def test_large_components_stay_exact(spark):
    rows = [(i, [1e6 + i, -3.0 * i], i % 2) for i in range(12)] + [(20, [0.0, 0.0], 0), (21, [5.0], 1)]
    assert mined(spark, rows, 10) == expected(rows, 10)
    vectors = spark.createDataFrame([(i, [float(np.floor(256 * c)) for c in v]) for i, v, _ in rows[:3]], "vec_id long, vec array<double>")
    got = knn_join.nearest_by_inner_product(vectors, F.col("vec_id") == 0, 1).first()
    assert got.score == 256_000_000 * (256_000_000 + 512) and got.vec_id == 2


def test_rows_that_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2)]
    odd = [(3, None, 2), (4, [None, 1.0], 2), (5, [float("nan"), 1.0], 2), (6, [1.0, 0.0], None), (None, [1.0, 0.0], 2), (2, [0.9, 0.0], 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    anchor = F.col("vec_id") == 0
    assert [tuple(r) for r in hn.mine_hard_negatives(table, anchor).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert hn.mine_hard_negatives(table.limit(0), anchor).count() == 0
    assert hn.mine_hard_negatives(table.where("vec_id = 1"), anchor).count() == 0


def test_leaves_cover_every_vector_once(rows):
    x = np.floor(256 * np.array([v for _, v, _ in rows]))
    longest = np.sqrt((x ** 2).sum(1)).max() * (1 + 1e-9)
    tree = hn.CoverTree(hn.lifted(x, longest), longest)
    for ranges, upper in tree.leaves(x[:30], np.full(30, -np.inf), np.full(30, np.inf)):
        assert sorted(i for lo, hi in ranges for i in tree.order[lo:hi]) == list(range(len(x)))
        assert (np.diff(upper) <= 0).all()
    for a, (ranges, upper) in enumerate(tree.leaves(x[:30], np.full(30, 1e4), np.full(30, 2e4))):
        inside = np.flatnonzero(((x @ x[a]) >= 1e4) & ((x @ x[a]) <= 2e4))
        assert set(inside) <= {i for lo, hi in ranges for i in tree.order[lo:hi]}
