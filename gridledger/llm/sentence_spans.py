"""Removing passages that repeat across texts, by hashes of runs of consecutive sentences.

Every run of a few consecutive sentences is hashed, equal runs are found over all texts, and
all sentences of a run go except where it occurs first. Runs slide by one sentence, so a
repeated passage is covered wherever it starts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shingles import mix, spans_hash
from gridledger.llm.tables import cut, free_name, read, small

SENTENCES = 2
# Runs of very short sentences go on until they hold this many words, as such runs repeat by chance.
# Sentences that reach it by themselves also end at commas and the like, so that they give runs of their own.
LEAST_WORDS = 20
# A run that more than one in this many runs equals is common; there are at most as many common runs.
COMMON = 1_000

_SPACES = "\t\n\v\f\r "
_ENDS = ".!?\u2026\u061f\u06d4\u0964\u0965"
_WIDE_ENDS = "\u3002\uff01\uff1f\uff0e\uff61"
_PAUSES = ",;:\u060c\u061b"
_WIDE_PAUSES = "\u3001\uff0c\uff1b\uff1a"
_CLOSERS = "\"')]}*_\u00bb\u2019\u201d\u203a\u300d\u300f\u3011\uff09"
# Blocks of scripts written without spaces: Thai and Lao, Burmese, Khmer, kana, and Chinese characters. The last
# entry stands for all code points beyond the first 65,536, which are rarer Chinese characters and symbols.
_UNSPACED = ((0xE01, 0xEDF), (0x1000, 0x109F), (0x1780, 0x17D3), (0x3041, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF),
             (0x10000, 0x10000))


def _table() -> np.ndarray:
    """For each code point, the kinds it belongs to as bits."""
    kinds = np.zeros(0x10001, np.uint8)
    for bit, marks in enumerate((_SPACES, _ENDS + _WIDE_ENDS, _PAUSES + _WIDE_PAUSES, _CLOSERS, _WIDE_ENDS + _WIDE_PAUSES)):
        kinds[[ord(c) for c in marks]] |= 1 << bit
    for first, last in _UNSPACED:
        kinds[first:last + 1] |= 32
    return kinds


_KINDS = _table()
_SPACE, _END, _PAUSE, _CLOSER, _WIDE, _ALONE = (1 << bit for bit in range(6))


def split_text(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each word, the first word of each sentence, and its first character; the last two with their end appended.

    Words stand between white space; in scripts without spaces every character is one. A
    sentence ends with a word that ends in a full stop, question or exclamation mark of any
    script, closing quotes and brackets after it included, and at every line end.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KINDS[np.minimum(points, 0x10000)]
    solid = (kinds & _SPACE) == 0
    if not solid.any():
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
    # The kinds of the last character that closes nothing, up to each place.
    told = kinds[np.maximum.accumulate(np.where(kinds & _CLOSER, 0, np.arange(len(points))))]
    before, told_before = np.append(_SPACE, kinds[:-1]), np.append(_SPACE, told[:-1])
    joins = (kinds & (_CLOSER | _END | _PAUSE)) > 0
    opens = ((before & _SPACE) > 0) | ((kinds & _ALONE) > 0) | (((told_before & (_ALONE | _WIDE)) > 0) & ~joins)
    starts = np.flatnonzero(solid & opens)
    ends = np.flatnonzero(solid & np.append(opens[1:] | ~solid[1:], True)) + 1
    lower = points + np.where((points >= 65) & (points <= 90), 32, 0).astype(np.uint32)
    words = spans_hash(mix(lower.astype(np.uint64) + np.uint64(1)), starts, ends)

    lines = np.concatenate([[0], np.cumsum(points == 10)])
    full = (told[ends - 1] & _END) > 0
    full[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    full[-1] = True
    stops = np.flatnonzero(full)
    long = np.diff(stops, prepend=-1) >= LEAST_WORDS
    full |= ((told[ends - 1] & _PAUSE) > 0) & long[np.searchsorted(stops, np.arange(len(starts)))]
    firsts = np.concatenate([[0], np.flatnonzero(full) + 1])
    return words, firsts, np.concatenate([[0], starts[firsts[1:-1]], [len(points)]])


def run_bounds(words: np.ndarray, sentences: int) -> tuple[np.ndarray, np.ndarray]:
    """First sentence and end of each run, given the first word of each sentence and the last word's end.

    A run starts at every sentence from which enough sentences and words follow. A text
    without any such run is one run itself.
    """
    n = len(words) - 1
    ends = np.maximum(np.arange(n) + sentences, np.searchsorted(words, words[:-1] + LEAST_WORDS))
    starts = np.flatnonzero(ends <= n)
    return (starts, ends[starts]) if len(starts) or not n else (np.zeros(1, int), np.full(1, n))


def run_hashes(text: str | None, sentences: int) -> np.ndarray:
    """One hash per run of sentences. White space and the case of A to Z don't matter."""
    words, firsts, _ = split_text(text)
    starts, ends = run_bounds(firsts, sentences)
    return spans_hash(words, firsts[starts], firsts[ends])


def without_runs(text: str, runs, sentences: int) -> tuple[str, int, int]:
    """The text without the sentences of the numbered runs, the number of its sentences and of those removed."""
    _, firsts, places = split_text(text)
    if not len(runs):
        return text, len(firsts) - 1, 0
    starts, ends = run_bounds(firsts, sentences)
    steps = np.zeros(len(firsts), int)
    np.add.at(steps, starts[runs], 1)
    np.add.at(steps, ends[runs], -1)
    gone = np.cumsum(steps)[:-1] > 0
    return "".join(text[places[i]:places[i + 1]] for i in np.flatnonzero(~gone)), len(gone), int(gone.sum())


def repeated_runs(docs: DataFrame, id_col: str, text_col: str, sentences: int) -> DataFrame:
    """``(id, runs)``: the numbers of a text's runs that occur earlier, in the order of id and place."""

    def hash_runs(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                runs = [run_hashes(t.as_py(), sentences) for t in part.column(1)]
                sizes = np.array([len(r) for r in runs], np.int64)
                ids = np.repeat(part.column(0).to_numpy(), sizes)
                at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(runs).view(np.int64)), pa.array(ids),
                                                  pa.array(at.astype(np.int32))], ["run", "id", "at"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id is not null and text is not null")
    # Stored, so that counting a run that many texts share can combine before the shuffle.
    runs = cut(rows.mapInArrow(hash_runs, "run long, id long, at int"))
    first = cut(runs.groupBy("run").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
                .select(F.col("run").alias("same"), "first", "n"))
    # Common runs are few, so they are sent to all tasks; no task of the other join gets much of one run.
    bound = first.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // COMMON
    common, match = F.broadcast(first.where(F.col("n") > bound)), F.col("run") == F.col("same")
    met = runs.join(common, match).unionByName(
        runs.join(common, match, "left_anti").join(first.where(F.col("n") <= bound), match))
    return met.where("id <> first.id or at <> first.at").groupBy("id").agg(F.collect_set("at").alias("runs"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             sentences: int = SENTENCES, count_cols: tuple[str, str] | None = None) -> DataFrame:
    """The rows with repeated runs of sentences removed from their text, all but the first occurrence.

    The first occurrence is the one with the least id, then the earliest place. A text that
    repeats another whole becomes empty. Null texts stay null, and rows without an id stay as
    they are. Repeated rows of an id count as one text. Texts of any length are read whole.
    ``count_cols`` names two columns to add: the number of sentences (parts of long ones count
    singly), and of those removed.
    """
    total, removed = count_cols or (free_name(docs, "n_sentences"), free_name(docs, "n_removed"))
    key, runs, out = (free_name(docs, x) for x in ("run_owner", "runs", "cleaned"))
    found = cut(repeated_runs(docs, id_col, text_col, sentences)).toDF(key, runs)

    @F.pandas_udf("text string, total int, removed int")
    def clean(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = [(None, 0, 0) if t is None else without_runs(t, () if g is None else g, sentences)
                for t, g in zip(texts, gone)]
        return pd.DataFrame(rows, columns=["text", "total", "removed"])

    joined = docs.join(small(found), docs[id_col].cast("long") == F.col(key), "left").withColumn(out, clean(text_col, runs))
    columns = [F.col(out)["text"].alias(c) if c == text_col else F.col(c) for c in docs.columns]
    counts = [F.col(out)["total"].alias(total), F.col(out)["removed"].alias(removed)] if count_cols else []
    return joined.select(*columns, *counts)


def documents_without_repeated_passages(spark, data_dir: str) -> DataFrame:
    """Every document without its repeated passages, with the number of sentences it had and lost."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, count_cols=("n_sentences", "n_removed"))
