"""Walking parent links: retry chains of jobs and parent chains of tasks.

Each node has at most one parent. Every node first knows the way to its parent; each round
then joins the way on from there, which doubles its length, so a chain of a thousand links
takes about ten rounds. Each round is written under the shared folder, which cuts the
lineage between rounds and lets a lost executor recompute only the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.current import latest_snapshots
from gridledger.session import run_dir
from gridledger.sinks.archive import stage


def descend_from_roots(spark: SparkSession, edges: DataFrame, roots: DataFrame, with_chain: bool = False,
                       label: str = "lineage") -> DataFrame:
    """Label every node reachable from ``roots`` with its root, depth and (optionally) chain.

    ``edges`` holds ``(node, parent)`` with one parent per node; ``roots`` holds ``node`` and
    any further columns, which every node takes over from its root. Returns the roots
    themselves at depth 0. Nodes that lead into a cycle without a root are left out.
    """
    out = run_dir(spark, label)
    carried = [f for f in roots.schema.fields if f.name != "node"]
    chain = [F.array("node").alias("chain")] if with_chain else []
    settled = roots.select("node", F.col("node").alias("root"), F.lit(0).alias("depth"), *chain,
                           *[f.name for f in carried], F.lit(True).alias("done"))
    chain = [F.array("parent", "node").alias("chain")] if with_chain else []
    ways = edges.select("node", F.col("parent").alias("root"), F.lit(1).alias("depth"), *chain,
                        *[F.lit(None).cast(f.dataType).alias(f.name) for f in carried], F.lit(False).alias("done"))
    settled.unionByName(ways).write.partitionBy("done").parquet(f"{out}/round=0")
    schema = settled.schema

    def read(rounds, done):
        return spark.read.schema(schema).option("basePath", out).parquet(
            *[f"{out}/round={r}" for r in rounds]).where(F.col("done") == done).select(*schema.names)

    last, left = 0, read([0], False).count()
    while left:
        on = read(range(last + 1), True).unionByName(read([last], False))
        on = on.select(*[F.col(c).alias(f"on_{c}") for c in schema.names])
        joined = read([last], False).join(on, F.col("root") == F.col("on_node"))
        chain = [F.concat("on_chain", F.slice("chain", 2, F.size("chain"))).alias("chain")] if with_chain else []
        joined.select("node", F.col("on_root").alias("root"), (F.col("depth") + F.col("on_depth")).alias("depth"), *chain,
                      *[F.col(f"on_{f.name}").alias(f.name) for f in carried], F.col("on_done").alias("done")
                      ).write.partitionBy("done").parquet(f"{out}/round={last + 1}")
        last, before = last + 1, left
        left = read([last], False).count()
        if left == before:  # depths have no gaps, so a round that settles no node leaves only cycles
            break
    return read(range(last + 1), True).drop("done")


def retry_edges(links: DataFrame) -> DataFrame:
    """``(node, parent)`` from retry links: distinct pairs with a newer child; a child with
    several parents keeps the smallest."""
    kept = (links.where((F.col("relation_type") == "retry") & (F.col("new_job_id") > F.col("old_job_id")))
                 .select("old_job_id", "new_job_id").distinct())
    return kept.groupBy(F.col("new_job_id").alias("node")).agg(F.min("old_job_id").alias("parent"))


def retry_lineage(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For every retry job: the original job of its chain, its depth and the chain of ids."""
    edges = stage(spark, retry_edges(links), "retry-edges", None)
    roots = edges.select(F.col("parent").alias("node")).distinct().join(edges.select("node"), "node", "left_anti")
    labelled = descend_from_roots(spark, edges, roots, with_chain=True, label="retry-lineage")
    return labelled.where(F.col("depth") > 0).select(F.col("node").alias("job_id"), F.col("root").alias("root_job_id"),
                                                     "depth", "chain")


def task_parent_edges(latest: DataFrame) -> DataFrame:
    """``(node, parent)`` for tasks whose parent is another task present in the table."""
    present = latest.select(F.col("task_id").alias("parent"))
    return (latest.where(F.col("parent_tid").isNotNull() & (F.col("parent_tid") != F.col("task_id")))
                  .select(F.col("task_id").alias("node"), F.col("parent_tid").alias("parent"))
                  .join(present, "parent", "left_semi"))


def _cycle_nodes(spark: SparkSession, edges: DataFrame, label: str) -> DataFrame:
    """Nodes that lie on a cycle: repeatedly remove nodes nobody points to."""
    out = run_dir(spark, label)
    alive = edges.select("node", "parent")
    rnd = 0
    while True:
        pointed = alive.select(F.col("parent").alias("node")).distinct()
        nxt = alive.join(pointed, "node", "left_semi")
        path = f"{out}/round={rnd}"
        nxt.write.mode("overwrite").parquet(path)
        nxt = spark.read.schema(alive.schema).parquet(path)
        if nxt.count() == alive.count():
            return nxt
        alive, rnd = nxt, rnd + 1


def _cycle_minimum(spark: SparkSession, cycle_edges: DataFrame, label: str) -> DataFrame:
    """``(node, root)`` where root is the smallest id on the node's cycle (min-label spreading)."""
    out = run_dir(spark, label)
    labels = cycle_edges.select("node", F.col("node").alias("root"))
    rnd = 0
    while True:
        passed = cycle_edges.join(labels.withColumnRenamed("node", "parent").withColumnRenamed("root", "r2"), "parent")
        nxt = (labels.join(passed.select("node", "r2"), "node", "left")
                     .select("node", F.least("root", F.coalesce("r2", "root")).alias("root")))
        path = f"{out}/round={rnd}"
        nxt.write.mode("overwrite").parquet(path)
        nxt = spark.read.schema(labels.schema).parquet(path)
        changed = nxt.alias("a").join(labels.alias("b"), "node").where(F.col("a.root") != F.col("b.root")).limit(1).count()
        if not changed:
            return nxt
        labels, rnd = nxt, rnd + 1


def task_lineage(spark: SparkSession, tasks: DataFrame) -> DataFrame:
    """For every task: the root of its parent chain, the steps to it, and whether the root's
    parent is missing from the table.

    Parents come from each task's latest snapshot. A chain that runs into a cycle stops on
    it: its root is the smallest id on the cycle and its depth the steps to reach the cycle.
    """
    latest = stage(spark, latest_snapshots(tasks.select("task_id", "modificationtime", "parent_tid")), "tasks", None)
    edges = stage(spark, task_parent_edges(latest), "task-edges", None)
    # A root names no parent, itself, or a task that is missing.
    missing = F.coalesce(F.col("parent_tid") != F.col("task_id"), F.lit(False))
    roots = latest.select(F.col("task_id").alias("node"), missing.alias("parent_missing")).join(
        edges.select("node"), "node", "left_anti")
    labelled = descend_from_roots(spark, edges, roots, label="task-lineage")
    rest = edges.join(labelled.select("node"), "node", "left_anti")
    if rest.limit(1).count():
        cycle = _cycle_nodes(spark, rest, "task-cycles")
        mins = _cycle_minimum(spark, cycle, "task-cycle-min").select(
            "node", F.col("root").alias("cycle_root"), F.lit(False).alias("parent_missing"))
        tree_edges = rest.join(cycle.select("node"), "node", "left_anti")
        from_cycles = descend_from_roots(spark, tree_edges, mins, label="task-cycle-trees")
        labelled = labelled.unionByName(from_cycles.select("node", F.col("cycle_root").alias("root"), "depth",
                                                           "parent_missing"))
    return labelled.select(F.col("node").alias("task_id"), F.col("root").alias("root_task_id"), "depth", "parent_missing")
