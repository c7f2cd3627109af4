from gridledger.operators import lineage as ln
from gridledger.plans import lineage as pl
from gridledger.plans.records import latest_job_versions
from tests.helpers import assert_matches_sql


def _brute_force(parents):
    """Follow parents one step at a time, stopping at a root or on a revisit."""
    out = {}
    for t in parents:
        path, cur = [t], t
        while True:
            p = parents[cur]
            if p is None or p == cur or p not in parents:
                out[t] = (cur, len(path) - 1)
                break
            if p in path:
                cycle = path[path.index(p):]
                out[t] = (min(cycle), path.index(p))
                break
            path.append(p)
            cur = p
    return out


def test_task_lineage_against_brute_force(spark):
    # Made-up parent links: a tree, a missing parent, a two-cycle with a tail and a three-cycle.
    parents = {1: 1, 2: 1, 3: 2, 4: 3, 10: 99, 11: 10, 20: 21, 21: 20, 22: 21, 23: 22,
               30: 31, 31: 32, 32: 30, 40: None}
    rows = [(t, 1000, p, f"task{t}") for t, p in parents.items()]
    rows += [(3, 500, 77, "task3")]  # an older snapshot with another parent is ignored
    df = spark.createDataFrame(rows, "task_id bigint, modificationtime bigint, parent_tid bigint, taskname string")
    got = {r.task_id: (r.root_task_id, r.depth, r.parent_missing) for r in ln.task_lineage(spark, df).collect()}
    expected = {t: (root, depth, root == 10) for t, (root, depth) in _brute_force(parents).items()}
    assert got == expected


def test_retry_lineage_matches_recursive_sql(spark, odd):
    assert_matches_sql(pl.retry_lineage(spark, odd), odd, pl.RETRY_LINEAGE_SQL)


def test_retry_chain_laws(spark, sf001):
    rows = pl.retry_lineage(spark, sf001).collect()
    by_id = {r.job_id: r for r in rows}
    for r in rows:
        assert len(r.chain) == r.depth + 1 and r.chain[0] == r.root_job_id and r.chain[-1] == r.job_id
        parent = r.chain[-2]
        if parent in by_id:
            assert by_id[parent].chain + [r.job_id] == r.chain


def test_retry_chain_wall_time_matches_sql(spark, odd):
    assert_matches_sql(pl.retry_chain_wall_time(spark, odd), odd, pl.RETRY_CHAIN_WALL_TIME_SQL)


def test_retry_chain_outcomes_follow_from_the_chains(spark, sf0001):
    chains = {}
    for r in pl.retry_lineage(spark, sf0001).collect():
        chains.setdefault(r.root_job_id, []).append((r.depth, r.job_id))
    status = {r.job_id: r.jobstatus for r in latest_job_versions(spark, sf0001).collect()}
    expected = {}
    for root, jobs in chains.items():
        depth, last = max(jobs)
        expected[root] = (len(jobs) + 1, depth, last, status.get(last), status.get(last) == "finished")
    got = {r.root_job_id: tuple(r)[1:] for r in pl.retry_chain_outcomes(spark, sf0001).collect()}
    assert got == expected and got


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    import os
    folders = []
    run_dir = ln.run_dir
    monkeypatch.setattr(ln, "run_dir", lambda *a: folders.append(run_dir(*a)) or folders[-1])
    # Made-up retries: one chain of 1,000 links beside a short one.
    links = spark.createDataFrame([(i, i + 1, "retry") for i in range(1, 1001)] + [(5000, 5001, "retry")],
                                  "old_job_id bigint, new_job_id bigint, relation_type string")
    rows = {r.job_id: r for r in ln.retry_lineage(spark, links).collect()}
    assert len(rows) == 1001 and rows[5001].chain == [5000, 5001]
    assert rows[1001].depth == 1000 and rows[1001].chain == list(range(1, 1002)) and rows[4].chain == [1, 2, 3, 4]
    assert len(os.listdir(folders[-1])) <= 12
