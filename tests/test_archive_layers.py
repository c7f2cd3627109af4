"""Archives whose enrichment lies in layers of its own: what each write touches and what a read returns."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from gridledger.sinks.archive import fold, layer_field, patch, read_archive, upsert

SCHEMA = StructType([StructField("id", LongType()), StructField("version", IntegerType()), StructField("wide", StringType()),
                     layer_field("path", StringType(), "status"), layer_field("seconds", LongType(), "status"),
                     layer_field("children", ArrayType(LongType()), "retries"), StructField("ind", StringType())])


def records(spark, *rows):
    return spark.createDataFrame(rows, "ind string, id bigint, version int, wide string")


def patches(spark, *rows):
    return spark.createDataFrame(rows, "ind string, id bigint, path string, seconds bigint")


def contents(spark, path):
    return {r.id: (r.version, r.wide, r.path, r.seconds, r.children) for r in read_archive(spark, path, SCHEMA).collect()}


def files(path):
    found = {}
    for folder, _, names in os.walk(path):
        found.update({os.path.join(folder, n): os.path.getmtime(os.path.join(folder, n)) for n in names if n.endswith(".parquet")})
    return found


@pytest.fixture()
def archive(spark, scratch):
    path = os.path.join(scratch, "archive")
    upsert(spark, path, records(spark, ("a", 1, 1, "x"), ("a", 2, 5, "y"), ("b", 3, 1, "z")), "id", ["version"], SCHEMA)
    return path


def test_a_patch_writes_only_its_layer(spark, archive):
    before = files(archive)
    done = patch(spark, archive, patches(spark, ("a", 1, "rf", 7), ("a", 9, "r", 1), ("c", 1, "r", 1)), "id", ["path", "seconds"],
                 SCHEMA, write_nulls=True)
    assert done == {"rows": 1, "partitions": ["a"]}
    after = files(archive)
    assert before.items() <= after.items()
    new = after.keys() - before.keys()
    assert new and all("_enrichment/status/ind=a" in f for f in new)
    assert set(spark.read.parquet(*new).columns) == {"id", "path", "seconds"}
    assert contents(spark, archive) == {1: (1, "x", "rf", 7, None), 2: (5, "y", None, None, None), 3: (1, "z", None, None, None)}


def test_replays_sparse_patches_and_nulls(spark, archive):
    full = patches(spark, ("a", 1, "rf", 7), ("a", 2, "d", 2))
    for _ in range(2):
        patch(spark, archive, full, "id", ["path", "seconds"], SCHEMA, write_nulls=True)
    patch(spark, archive, patches(spark, ("a", 1, None, 8)), "id", ["path", "seconds"], SCHEMA)
    assert contents(spark, archive)[1] == (1, "x", "rf", 8, None)
    patch(spark, archive, patches(spark, ("a", 1, None, 9)), "id", ["seconds"], SCHEMA, write_nulls=True)
    assert contents(spark, archive)[1] == (1, "x", "rf", 9, None)
    patch(spark, archive, patches(spark, ("a", 1, None, None)), "id", ["path", "seconds"], SCHEMA, write_nulls=True)
    assert contents(spark, archive)[1] == (1, "x", None, None, None)
    assert contents(spark, archive)[2] == (5, "y", "d", 2, None)


def test_replaced_records_lose_enrichment_unless_kept(spark, archive):
    patch(spark, archive, patches(spark, ("a", 1, "rf", 7), ("a", 2, "d", 2), ("b", 3, "w", 3)), "id", ["path", "seconds"], SCHEMA)
    newer = records(spark, ("a", 1, 2, "x2"), ("a", 2, 4, "older"), ("a", 4, 1, "new"))
    kept = ["path", "seconds", "children"]
    upsert(spark, archive, newer, "id", ["version"], SCHEMA, keep_fields=kept)
    assert contents(spark, archive)[1] == (2, "x2", "rf", 7, None)
    untouched = {f: t for f, t in files(archive).items() if "ind=b" in f}
    upsert(spark, archive, newer, "id", ["version"], SCHEMA)
    assert contents(spark, archive) == {1: (2, "x2", None, None, None), 2: (5, "y", "d", 2, None), 3: (1, "z", "w", 3, None),
                                        4: (1, "new", None, None, None)}
    assert untouched.items() <= files(archive).items()


def test_folding_changes_nothing_that_is_read(spark, archive):
    patch(spark, archive, patches(spark, ("a", 1, "rf", 7), ("b", 3, "w", 3)), "id", ["path", "seconds"], SCHEMA)
    before = contents(spark, archive)
    fold(spark, archive, SCHEMA, ["a"])
    assert contents(spark, archive) == before
    assert spark.read.parquet(archive).where("path = 'rf'").count() == 1
    layer = spark.read.parquet(os.path.join(archive, "_enrichment", "status"))
    assert [r.id for r in layer.where("id is not null").collect()] == [3]
    # A later null overrules the folded value.
    patch(spark, archive, patches(spark, ("a", 1, None, 1)), "id", ["path", "seconds"], SCHEMA, write_nulls=True)
    assert contents(spark, archive)[1] == (1, "x", None, 1, None)
    upsert(spark, archive, records(spark, ("a", 1, 1, "again")), "id", ["version"], SCHEMA, keep_fields=["path", "seconds", "children"])
    assert contents(spark, archive)[1] == (1, "again", None, 1, None)


def test_reads_join_only_the_layers_they_need(spark, archive):
    patch(spark, archive, patches(spark, ("a", 1, "rf", 7)), "id", ["path", "seconds"], SCHEMA)

    def plan(*columns):
        return read_archive(spark, archive, SCHEMA, columns=columns)._jdf.queryExecution().optimizedPlan().toString()

    assert "Join" not in plan("id", "wide") and plan("id", "path").count("Join") == 1


def test_unchanged_rows_pass_an_upsert_without_being_grouped(spark, archive, monkeypatch):
    from gridledger.sinks import archive as sink
    plans, write = [], sink._replace_partitions

    def keep_plan(path, merged, key):
        plans.append(merged._jdf.queryExecution().optimizedPlan().toString())
        write(path, merged, key)

    monkeypatch.setattr(sink, "_replace_partitions", keep_plan)
    upsert(spark, archive, records(spark, ("a", 1, 2, "x2")), "id", ["version"], SCHEMA)
    assert "Aggregate" not in plans[0] and "LeftAnti" in plans[0]


def test_repeated_and_empty_batches(spark, archive):
    before = contents(spark, archive)
    assert upsert(spark, archive, records(spark, ("a", 1, 1, "x")).limit(0), "id", ["version"], SCHEMA)["rows"] == 0
    assert patch(spark, archive, patches(spark, ("a", 1, "r", 1)).where(F.lit(False)), "id", ["path", "seconds"], SCHEMA)["rows"] == 0
    assert contents(spark, archive) == before
    upsert(spark, archive, records(spark, ("a", 1, 3, "p"), ("a", 1, 3, "p"), ("a", 1, 2, "q")), "id", ["version"], SCHEMA)
    assert contents(spark, archive)[1][:2] == (3, "p")
