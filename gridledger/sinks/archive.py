"""Partitioned Parquet archives kept current by key: upserts, partial patches and exports.

An archive is a Parquet folder partitioned by ``ind`` (a day ``yyyy-MM-dd`` for jobs, a
year ``yyyy`` for tasks) whose rows are unique per ``(ind, id)``. Updates read only the
partitions they touch, merge in a DataFrame and replace exactly those partitions with
dynamic partition overwrite, which puts the new files in place once all are written; every
other partition keeps its files. The merge itself is a pure DataFrame function, so a table
format with ``MERGE`` could take over the write without changing results.

Fields that later jobs add to stored records live in layers: narrow tables with the same
partitions and keys, under ``_enrichment`` in the archive's folder. The schema names each such
field's layer (:func:`layer_field`) and starts with the key. A patch rewrites only its layer, a read joins
the layers whose fields it asks for, and :func:`fold` moves settled layers into the records.

The overwrite assumes one writer per archive and is not atomic across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType
from pyspark.errors import AnalysisException

from gridledger.operators.current import latest_rows
from gridledger.session import run_dir


def layer_field(name: str, data_type: DataType, layer: str) -> StructField:
    """A field of an archive schema that is kept apart from the records, in the named layer."""
    return StructField(name, data_type, True, {"layer": layer})


def layers_of(schema: StructType, columns=None) -> dict[str, list[StructField]]:
    """The layers of a schema with their fields; only those with one of ``columns`` if given."""
    layers: dict[str, list[StructField]] = {}
    for f in schema.fields:
        if "layer" in f.metadata:
            layers.setdefault(f.metadata["layer"], []).append(f)
    return {layer: fields for layer, fields in layers.items()
            if columns is None or any(f.name in columns for f in fields)}


def _layer(path: str, layer: str) -> str:
    return f"{path}/_enrichment/{layer}"


def _stored(spark: SparkSession, path: str, schema: StructType, partitions=None) -> DataFrame:
    """The rows of one partitioned folder (or of the listed partitions); an absent folder reads as empty."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if partitions is not None:
        df = df.where(F.col("ind").isin(list(partitions)))
    return df


def _stored_layer(spark: SparkSession, path: str, schema: StructType, layer: str, partitions=None) -> DataFrame:
    fields = [schema[0], *layers_of(schema)[layer], schema["ind"]]
    return _stored(spark, _layer(path, layer), StructType(fields), partitions).where(F.col(schema[0].name).isNotNull())


def read_archive(spark: SparkSession, path: str, schema: StructType, partitions=None, columns=None) -> DataFrame:
    """All rows of an archive (or of the listed partitions); an absent archive reads as empty.

    A filter on ``ind`` prunes partitions, so only the listed folders are opened. With ``columns``, only the layers
    that hold one of them are joined. A key's row in a layer overrules what was folded into its record, nulls included.
    """
    columns, keys = list(columns or schema.fieldNames()), ["ind", schema[0].name]
    df = _stored(spark, path, schema, partitions)
    for layer, fields in layers_of(schema, columns).items():
        names = [f.name for f in fields if f.name in columns]
        newer = _stored_layer(spark, path, schema, layer, partitions).select(
            *keys, *[F.col(c).alias(f"_new_{c}") for c in names], F.lit(True).alias("_hit"))
        df = df.join(newer, keys, "left").select(*[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in names else F.col(c)
            for c in dict.fromkeys([*keys, *columns])])
    return df.select(*columns)


def align(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns in schema order; columns the frame lacks become typed nulls."""
    have = set(df.columns)
    return df.selectExpr(*[f"CAST({'`' + f.name + '`' if f.name in have else 'NULL'} AS {f.dataType.simpleString()})"
                           f" AS `{f.name}`" for f in schema.fields])


def touched_partitions(batch: DataFrame) -> list[str]:
    """The distinct ``ind`` values of a batch: partition names are all that reach the Spark driver."""
    return sorted(r[0] for r in batch.select("ind").distinct().collect() if r[0] is not None)


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _match(rows: DataFrame, others: DataFrame, keys: list[str], how: str) -> DataFrame:
    """A join on keys that may be null, which match each other; the keys of ``rows`` are returned."""
    renamed = others.withColumnsRenamed({c: f"_{c}_" for c in keys})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}_")) for c in keys]
    return rows.join(renamed, same, how).drop(*[f"_{c}_" for c in keys])


def _replace_partitions(path: str, merged: DataFrame, key) -> None:
    """Write merged rows over their partitions, which the merge itself may read."""
    # Rebalancing on ind lets adaptive execution split a hot partition into several files
    # and pack small ones together; sorting by key keeps row-group statistics selective.
    # Bloom filters on the key let lookups skip row groups whose range holds a key that they lack.
    filters = {"parquet.bloom.filter.adaptive.enabled": "true"} | {f"parquet.bloom.filter.enabled#{c}": "true" for c in _keys(key)}
    (merged.hint("rebalance", "ind").sortWithinPartitions("ind", *_keys(key))
           .write.options(**filters).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ind").parquet(path))


def stage(spark: SparkSession, df: DataFrame, label: str, partition: str | None = "ind") -> DataFrame:
    """Materialise a frame once in a new staging folder and read it back.

    Later steps read the staged copy, so the frame is computed once and never re-read from
    an archive that has been replaced in the meantime.
    """
    path = run_dir(spark, f"stage-{label}")
    writer = df.write.mode("overwrite")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_counted(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, list[str], int]:
    """A staged frame with its partitions and row count, both observed while it is written."""
    seen = Observation()
    staged = stage(spark, df.observe(seen, F.count(F.lit(1)).alias("rows"), F.collect_set("ind").alias("parts")), label, None)
    return staged, sorted(seen.get["parts"]), seen.get["rows"]


def upsert(spark: SparkSession, path: str, batch: DataFrame, key: str | list[str], order: list[Column | str],
           schema: StructType, keep_fields: list[str] | None = None) -> dict:
    """Insert or wholly replace rows by ``(ind, key)``.

    Among a stored row and the batch rows of one key, the greatest ``order`` wins and the
    batch wins ties, so replaying a batch changes nothing. Only keys of the batch compete, by their
    ``order`` columns; every other stored row is passed on as it is. A replaced row loses fields the
    batch does not carry (such as enrichment) unless they are listed in ``keep_fields``,
    which carries the stored values over. Returns the rows written and partitions touched.
    """
    keys, order = ["ind", *_keys(key)], [*order, F.lit(0)]
    staged, parts, rows = stage_counted(spark, latest_rows(align(batch, schema), keys, order), "batch")
    if not parts:
        return {"rows": 0, "partitions": parts}
    stored, rank = _stored(spark, path, schema, parts), F.struct(*order)
    rivals = stored.select(*keys, rank.alias("_stored"))
    winners = stage(spark, _match(staged.select(*keys, rank.alias("_rank")), rivals, keys, "left").where(
        F.col("_stored").isNull() | (F.col("_rank") >= F.col("_stored"))).select(*keys), "winners", None)
    new = _match(staged, winners, keys, "left_semi")
    if keep_fields:
        old = stored.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in keep_fields])
        new = _match(new, old, keys, "left").select(
            *[F.coalesce(F.col(c), F.col(f"_old_{c}")).alias(c) if c in keep_fields else F.col(c) for c in new.columns])
    _replace_partitions(path, _match(stored, winners, keys, "left_anti").unionByName(align(new, schema)), key)
    for layer, fields in layers_of(schema).items():
        if not keep_fields or not {f.name for f in fields} <= set(keep_fields):
            _forget(spark, path, schema, layer, winners, parts)
    return {"rows": rows, "partitions": parts}


def _forget(spark: SparkSession, path: str, schema: StructType, layer: str, gone: DataFrame, parts: list[str]) -> None:
    """Remove keys from a layer; only partitions that hold one of them are rewritten."""
    keys = ["ind", schema[0].name]
    held = _stored_layer(spark, path, schema, layer, parts)
    hit = touched_partitions(held.join(gone, keys, "left_semi"))
    if hit:
        rest = held.where(F.col("ind").isin(hit)).join(gone, keys, "left_anti")
        _replace_partitions(_layer(path, layer), rest.unionByName(_markers(spark, rest.schema, hit)), keys[1])


def _markers(spark: SparkSession, schema: StructType, parts: list[str]) -> DataFrame:
    """One row without a key per partition: an overwrite skips partitions it gets no row for."""
    return align(spark.createDataFrame([(p,) for p in parts], "ind string"), schema)


def patch(spark: SparkSession, path: str, patches: DataFrame, key: str, fields: list[str], schema: StructType,
          write_nulls: bool = False) -> dict:
    """Set ``fields`` on existing rows matched by ``(ind, key)``; nothing is inserted.

    All ``fields`` belong to one layer, and only that layer is written; the records keep their files.
    By default a null in the patch keeps the stored value (a sparse update). With
    ``write_nulls`` every listed field is replaced, which clears stale values when a
    summary is recomputed. Returns the patches applied and partitions touched.
    """
    (layer, layer_fields), = layers_of(schema, fields).items()
    names, keys = [f.name for f in layer_fields], ["ind", key]
    staged, parts, _ = stage_counted(spark, patches.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in fields]), "patch")
    if not parts:
        return {"rows": 0, "partitions": parts}
    # Fields that stay need their stored values; where all are replaced, only the keys are looked up.
    kept = names if not write_nulls else [c for c in names if c not in fields]
    known = read_archive(spark, path, schema, parts, [*keys, *kept])
    value = {c: f"`_new_{c}`" if write_nulls else f"coalesce(`_new_{c}`, `{c}`)" for c in fields}
    patched, hit, rows = stage_counted(spark, known.join(staged, keys).selectExpr(
        *[f"CAST({value.get(f.name, f'`{f.name}`')} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in layer_fields],
        f"`{key}`", "ind"), "patched")
    if hit:
        rest = _stored_layer(spark, path, schema, layer, hit).join(patched, keys, "left_anti")
        _replace_partitions(_layer(path, layer), rest.unionByName(patched), key)
    return {"rows": rows, "partitions": hit}


def fold(spark: SparkSession, path: str, schema: StructType, partitions: list[str]) -> None:
    """Move the layers of the listed partitions into the records, so that reading them needs no join.

    The archive reads the same before, during and after it. Worth it for partitions that are no longer patched daily.
    """
    _replace_partitions(path, read_archive(spark, path, schema, partitions), schema[0].name)
    for layer in layers_of(schema):
        held = _stored_layer(spark, path, schema, layer, partitions)
        hit = touched_partitions(held)
        if hit:
            _replace_partitions(_layer(path, layer), _markers(spark, held.schema, hit), schema[0].name)


def bulk_actions(df: DataFrame, key: str, prefix: str, op: str = "update", fields: list[str] | None = None,
                 time_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> DataFrame:
    """Actions ``(op, index, id, doc)`` for a search index: ``update`` sets fields, ``index`` whole documents.

    ``doc`` is a JSON object of the non-null ``fields`` (absent ones left out), numbers as
    numbers and timestamps as ISO text in UTC.
    """
    fields = fields or [c for c in df.columns if c not in ("ind", key)]
    types = dict(df.dtypes)
    members = [F.date_format(F.col(c), time_format).alias(c) if types[c] == "timestamp" else F.col(c)
               for c in fields]
    return df.select(F.lit(op).alias("op"), F.concat(F.lit(prefix), F.col("ind")).alias("index"),
                     F.col(key).alias("id"), F.to_json(F.struct(*members)).alias("doc"))


def write_bulk_file(actions: DataFrame, path: str) -> None:
    """Write actions as newline-delimited bulk text: an action line, then its document or its patch under ``doc``."""
    action_line = F.to_json(F.create_map(F.col("op"), F.struct(F.col("index").alias("_index"), F.col("id").alias("_id"))))
    doc_line = F.when(F.col("op") == "update", F.concat(F.lit('{"doc":'), F.col("doc"), F.lit("}"))).otherwise(F.col("doc"))
    actions.select(F.concat_ws("\n", action_line, doc_line).alias("value")).write.text(path)
