"""Exact removal of byte strings that occur more than once, within a text or across texts.

All starts of long strings are first dealt to tasks by a part of fixed length that every long
string contains: the one with the least hash in it. Equal
strings have equal parts, so a part that occurs once settles all strings around it. The strings
around the other parts are put in order by a deep-shallow sort, where equal ones meet.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shingles import _BYTE_CODES, mix, powers
from gridledger.llm.string_sort import string_ranks
from gridledger.llm.tables import cut, read, small

LENGTH = 200
PART = 64
# A task sorts the strings of about this many stretches of text at once.
STRETCHES = 20_000


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every place on."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up, out=sums[1:])
    return mix((sums[length:] - sums[:count]) * down[:count])


def least_parts(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of string starts that share their least part: first start, end, part hash; and all part hashes."""
    parts = window_hashes(data, PART)
    width, least, reach = length - PART + 1, parts, 1
    if len(parts) < width:
        none = np.zeros(0, np.int64)
        return none, none, parts[:0], parts
    while reach * 2 <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    count = len(parts) - width + 1
    least = np.minimum(least[:count], least[width - reach:width - reach + count])
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    return starts, np.append(starts[1:], count), least[starts], parts


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def repeated_parts(texts: DataFrame, length: int) -> DataFrame:
    """``(id, parts)``: the least parts of each text that occur more than once anywhere."""

    def read_parts(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                piece = batch.slice(i, 500)
                found, ids, many = [], [], []
                for key, text in zip(piece.column(0).to_pylist(), piece.column(1)):
                    _, _, least, parts = least_parts(_bytes(text.as_py()), length)
                    least = np.unique(least)
                    hits, times = np.unique(parts[np.isin(parts, least)], return_counts=True)
                    found.append(hits), many.append(times > 1), ids.append(np.full(len(hits), key, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)),
                                                  pa.array(np.concatenate(ids)), pa.array(np.concatenate(many))],
                                                 ["part", "id", "again"])

    seen = texts.mapInArrow(read_parts, "part long, id long, again boolean").repartition("part")
    often = seen.groupBy("part").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again")
    return seen.select("part", "id").join(often.select(F.col("part").alias("same")), F.col("part") == F.col("same")) \
        .groupBy("id").agg(F.collect_list("part").alias("parts"))


def _stretches(texts: DataFrame, length: int, with_text: bool) -> DataFrame:
    """The text around each repeated part: its fingerprint and either its place or its bytes."""

    def read_stretches(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                rows = []
                for key, text, wanted in zip(*(c.to_pylist() for c in batch.slice(i, 200).columns)):
                    data = _bytes(text)
                    starts, ends, least, _ = least_parts(data, length)
                    keep = np.isin(least.view(np.int64), wanted)
                    for a, b, part in zip(starts[keep].tolist(), ends[keep].tolist(), least[keep].view(np.int64).tolist()):
                        piece = data[a:b + length - 1].tobytes()
                        mark = int.from_bytes(hashlib.blake2b(piece, digest_size=8).digest(), "little", signed=True)
                        rows.append((mark, part, piece) if with_text else (mark, key, a))
                columns = list(zip(*rows)) or [(), (), ()]
                kinds = (pa.int64(), pa.int64(), pa.binary() if with_text else pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["mark", "part", "piece"] if with_text else ["mark", "id", "start"]
    return texts.mapInArrow(read_stretches, ", ".join(f"{n} {'binary' if n == 'piece' else 'long'}" for n in names))


def repeated_starts(pieces: list[bytes], copied: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """For each stretch, the ranges of starts whose string occurs elsewhere among the stretches.

    ``copied`` marks stretches that occur more than once themselves.
    """
    sizes = np.array([len(p) for p in pieces])
    counts, firsts = sizes - length + 1, np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(pieces)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rank = string_ranks(b"".join(pieces), firsts[owner] + at, length)
    hit = (np.bincount(rank)[rank] > 1) | copied[owner]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])) | np.append(at == 0, True))
    ranges = [[] for _ in pieces]
    for a, b in zip(edge[:-1], edge[1:]):
        if hit[a]:
            ranges[owner[a]].append((int(at[a]), int(at[b - 1]) + 1))
    return ranges


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """``(id, ranges)``: the ranges of places in each text where a repeated string starts."""
    parts = cut(repeated_parts(texts, length))
    held = parts.agg(F.coalesce(F.sum(F.size("parts")), F.lit(0))).first()[0]
    # A row counts by its parts, eight to one row of the bound.
    around = texts.join(small(parts, held // 8), "id").select("id", "text", "parts")
    distinct = _stretches(around, length, True).groupBy("mark", "part").agg(
        F.count("*").alias("copies"), F.first("piece").alias("piece"))
    buckets = max(1, -(-held // STRETCHES))

    def solve(table: pa.Table) -> pa.Table:
        found = repeated_starts(table.column("piece").to_pylist(), table.column("copies").to_numpy() > 1, length)
        keep = [i for i, r in enumerate(found) if r]
        return pa.table({"mark": table.column("mark").take(pa.array(keep, pa.int64())),
                         "found": pa.array([[{"a": a, "b": b} for a, b in found[i]] for i in keep],
                                           pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))})

    solved = cut(distinct.groupBy(F.pmod("part", F.lit(buckets)).alias("bucket")).applyInArrow(
        solve, "mark long, found array<struct<a:long,b:long>>").dropDuplicates(["mark"]))
    return _stretches(around, length, False).join(small(solved), "mark").select(
        "id", F.transform("found", lambda r: F.struct((r["a"] + F.col("start")).alias("a"),
                                                      (r["b"] + F.col("start")).alias("b"))).alias("found")) \
        .groupBy("id").agg(F.flatten(F.collect_list("found")).alias("ranges"))


def remaining(text: str | None, ranges, copied: bool, length: int) -> tuple[bytes, int, int, int]:
    """The bytes left, the number of all and of removed bytes, and of removed stretches."""
    data = _bytes(text or "")
    steps = np.zeros(len(data) + 1, np.int64)
    if copied and len(data) >= length:
        ranges = [{"a": 0, "b": len(data) - length + 1}]
    for r in ranges if ranges is not None else ():
        steps[r["a"]] += 1
        steps[r["b"] + length - 1] -= 1
    gone = np.cumsum(steps)[:-1] > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return data[~gone].tobytes(), len(data), int(gone.sum()), spans


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
                          ) -> DataFrame:
    """``(id, kept, n_bytes, n_removed, n_spans)``: each text without its repeated byte strings.

    A byte goes if any ``length``-byte string over it starts at another place too, in the same
    text or another; all occurrences go. Null and empty texts keep nothing and lose nothing.
    Repeated rows of an id count as one text, the greatest. Rows without an id are left out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where(
        "id is not null")
    marks = cut(rows.select("id", F.sha2("text", 256).alias("sha"), F.octet_length("text").alias("size")))
    if not marks.groupBy("id").count().where("count > 1").isEmpty():
        rows = rows.groupBy("id").agg(F.max("text").alias("text"))
        marks = cut(rows.select("id", F.sha2("text", 256).alias("sha"), F.octet_length("text").alias("size")))
    groups = marks.where(F.col("size") >= length).groupBy("sha").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    copies = cut(marks.join(small(groups.where("n > 1")), "sha").select("id", "first"))
    # Whole copies are settled; only the first of them meets the other texts.
    others = rows.join(small(copies.where("id <> first").select("id")), "id", "left_anti")
    found = cut(repeated_ranges(others.where(F.octet_length("text") >= length), length))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def clean(texts: pd.Series, ranges: pd.Series, copied: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([remaining(t, r, c, length) for t, r, c in zip(texts, ranges, copied)],
                            columns=["kept", "n_bytes", "n_removed", "n_spans"])

    copied = copies.select("id", F.lit(True).alias("copied"))
    joined = rows.join(small(found), "id", "left").join(small(copied), "id", "left")
    return joined.select("id", F.inline(F.array(clean("text", "ranges", F.coalesce("copied", F.lit(False))))))


def documents_without_repeated_bytes(spark, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 200 or more that repeat, as counts and a digest."""
    left = remove_repeated_bytes(read(spark, data_dir, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
