"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of the wanted words by its weight, up to a number of passes over it.
A source is first taken whole as often as its target allows. The rest of the target is drawn:
every document gets an exponential key divided by its quality weight (Efraimidis and Spirakis),
and the documents with the least keys are taken until their words fill what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.running import bin_of, with_total_before
from gridledger.llm.tables import WORD, cut, free_name, read, small

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_PASSES = 2.0


def share_out(sizes: dict, weights: dict, wanted: float, most_passes: float = MOST_PASSES) -> dict:
    """Targets in proportion to the weights, none above ``most_passes`` times its source's size.

    What a full source can't take is shared among the others, again by weight.
    """
    targets, open_, left = {}, dict(weights), wanted
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if unit * w >= most_passes * sizes[s]]
        if not full:
            return targets | {s: unit * w for s, w in open_.items()}
        for s in full:
            targets[s] = most_passes * float(sizes[s])
            left -= targets[s]
            del open_[s]
    return targets


def quality_weight(text: Column) -> Column:
    """From 0.25 to 1: the share of a text that is not digits or symbols, which prose has few of."""
    symbols = "0123456789|*#$%&!{}<>[]=_~^\\/@+"
    return F.greatest(F.lit(0.25), F.coalesce(
        F.length(F.translate(text, symbols, "")) / F.greatest(F.length(text), F.lit(1)), F.lit(0.25)))


def mix(docs: DataFrame, share: float = SHARE, weights=WEIGHTS, most_passes: float = MOST_PASSES,
        seed: int = 1, keep: list[str] | None = None) -> DataFrame:
    """The rows with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies``.

    ``docs`` holds ``doc_id``, ``source`` and ``text``; ``keep`` names the columns to return (all
    by default). Sources in code-point order, null last, take ``weights`` in turn; together
    they get ``share`` times all words. ``mix_copies`` is how often the mix takes the row. A
    row's draw depends only on its id and the seed, so reruns agree; rows of equal id are drawn
    alike but counted one by one. Null and empty texts have no words and fill no target. Column names
    that are taken get a leading underscore.
    """
    names = keep if keep is not None else docs.columns
    source, size, ident, place, before, copies, u, w = (free_name(docs, f"mix_{x}") for x in (
        "source", "size", "id", "place", "before", "copies", "u", "w"))
    source_size, target, passes_, rest = (free_name(docs, f"mix_{x}") for x in ("source_size", "target", "passes", "rest"))
    rows = docs.select(
        *names, F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias(source),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias(size),
        F.col("doc_id").alias(ident),
        (F.expr(f"(pmod(xxhash64(doc_id, {int(seed)}), 9007199254740991) + 1) / 9007199254740992D")).alias(u),
        quality_weight(F.col("text")).alias(w))
    # 1 - exp(-key) rises with the key and spreads even weights evenly.
    rows = rows.withColumn(place, 1 - F.pow(F.col(u), 1 / F.col(w))).drop(u, w)
    totals = cut(rows.groupBy(source, bin_of(F.col(place)).alias("bin")).agg(F.sum(size).alias("total")))
    sizes = {r[0]: r.n for r in totals.groupBy(source).agg(F.sum("total").alias("n")).collect()}
    order = sorted(sizes, key=lambda s: (s == "null", s))
    targets = share_out(sizes, {s: weights[k % len(weights)] for k, s in enumerate(order)},
                        share * sum(sizes.values()), most_passes)
    plan = []
    for s in order:
        passes = int(targets[s] // sizes[s]) if sizes[s] else 0
        plan.append((s, sizes[s], float(targets[s]), passes, float(targets[s] - passes * sizes[s])))
    planned = docs.sparkSession.createDataFrame(
        plan, f"{source} string, {source_size} long, {target} double, {passes_} int, {rest} double")
    drawn = with_total_before(rows, totals, source, place, [ident, size], size, before)
    # The last document is taken if that brings the source nearer to its target.
    taken = drawn.join(small(planned, len(plan)), source).withColumn(copies, F.expr(
        f"{passes_} + if({rest} > 0 and {before} + {size} / 2 <= {rest}, 1, 0)"))
    return taken.select(*names, size, source_size, target, copies)


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """How many words of each document the standard mix takes: 150% of all words, sources weighted 5, 2, 1."""
    mixed = mix(read(spark, data_dir, "documents"), keep=["doc_id"])
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"),
                        (F.col("mix_copies") * F.col("mix_size")).cast("long").alias("taken"))


def mix_documents(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as the standard mix takes them: a document taken twice gives two rows."""
    mixed = mix(docs)
    copies, copy = mixed.columns[-1], free_name(docs, "mix_copy")
    return mixed.where(F.col(copies) > 0).select(*docs.columns, F.explode(F.sequence(F.lit(1), copies)).alias(copy)).drop(copy)
