"""Similarity join of texts on word shingles with a token-group matrix.

Texts whose shingle sets are equal form one class and only its first member goes on. Similar
classes are put into groups (same least shingles under two hashes). The matrix holds, for
every group, the union of its members' leading tokens; a text is compared with a group only
if the matrix shows a shared leading token and the sizes allow the similarity, and inside an
opened group only if the group's full token union covers enough of the text. Opened groups
are solved exactly. A text's leading tokens are its rarest ones: two sets can only reach the
similarity if those meet, so texts that share no more than common passages are never compared.
Texts of a large group are first compared with one of them, and those it links are not compared
with each other any more.

Links are returned as connected components, so a group of copies costs one row per text and
never all of its pairs.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.components import least_reachable
from gridledger.llm.shingles import mix, shingle_set
from gridledger.llm.tables import cut, free_name, read, small

# A shingle counts as common once this many texts of one batch hold it. Common shingles come last in
# the token order; the order only affects speed. At most COMMON_KEPT of them are told apart.
COMMON_TEXTS = 3
COMMON_KEPT = 500_000
BATCH_SHINGLES = 6_000_000
# Groups are split so that the members of one part hold about this many shingles, and so do the queries
# that meet them in one task.
GROUP_SHINGLES = 2_000_000


def _common_shingles(rows: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of common shingles (sorted) and how many texts hold each, over all texts."""

    def count(batches):
        held, size = [], 0

        def flush():
            tokens, seen = np.unique(np.concatenate(held), return_counts=True)
            often = seen >= COMMON_TEXTS
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(seen[often])],
                                              ["token", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.append(shingle_set(text.as_py(), words))
                size += len(held[-1])
                if size > BATCH_SHINGLES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    top = (rows.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "token").limit(COMMON_KEPT).toPandas())
    tokens = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], top["n"].to_numpy(np.int64)[order]


def _signatures(rows: DataFrame, words: int, similarity: Fraction, common) -> DataFrame:
    """Per text: set size, set fingerprint, group token and leading tokens."""
    tokens, seen = common

    def sign(batches):
        for batch in batches:
            out = {k: [] for k in ("n", "k1", "k2", "g", "lead")}
            for text in batch.column(1):
                s = shingle_set(text.as_py(), words)
                n = len(s)
                out["n"].append(n)
                if not n:
                    for k in ("k1", "k2", "g", "lead"):
                        out[k].append(None)
                    continue
                other = mix(s ^ np.uint64(0xA5A5A5A55A5A5A5A))
                out["k1"].append(int(s.sum().view(np.int64)))
                out["k2"].append(int(np.bitwise_xor.reduce(other).view(np.int64)))
                # Two least shingles under two hashes: similar sets mostly agree on both, others hardly ever.
                out["g"].append(int(mix(other.min() + mix(s).min()).view(np.int64)))
                need = -(-similarity.numerator * n // similarity.denominator)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, s), len(tokens) - 1)
                    rank = np.where(tokens[at] == s, seen[at], 0)
                    s = s[np.argsort(rank, kind="stable")]
                out["lead"].append(s[:n - need + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(out["n"], pa.int64()), pa.array(out["k1"], pa.int64()),
                 pa.array(out["k2"], pa.int64()), pa.array(out["g"], pa.int64()),
                 pa.array(out["lead"], pa.list_(pa.int64()))], ["id", "n", "k1", "k2", "g", "lead"])

    return rows.mapInArrow(sign, "id long, n long, k1 long, k2 long, g long, lead array<long>")


def _enough_shared(similarity: Fraction) -> Column:
    """Whether a text shares enough leading tokens with a group to be similar to any member.

    Of two texts, the one whose leading tokens end first has all their common ones among the
    leading tokens of both. So their overlap is at most the ``shared`` leading tokens plus what
    follows the leading tokens of the larger text, and it must reach the overlap that the
    similarity asks of texts of these sizes. Over members of ``least`` to ``most`` tokens, the
    demand is lowest at one of the ends.
    """
    num, den = similarity.numerator, similarity.denominator
    ends = (f"greatest(least, floor(n * {num} / {den}))", f"least(most, ceil(n * {den} / {num}))")
    demand = [f"{num * den} * (n + {m}) - {num * (num + den)} * greatest(n, {m})" for m in ends]
    return F.expr(f"shared * {den * (num + den)} > least({demand[0]}, {demand[1]})")


def solve_group(ids: np.ndarray, member: np.ndarray, sets: list[np.ndarray], similarity: Fraction,
                among_members: bool = True) -> list[tuple[int, int]]:
    """Links that connect every pair of similar texts of one group, at most one per text.

    ``member`` marks the group's own texts; the others are queries, which are compared with
    members only and dropped first if the union of the members' tokens covers too little of them.
    Without ``among_members``, members are compared with queries only.
    """
    num, den = similarity.numerator, similarity.denominator
    union = np.unique(np.concatenate([s for s, m in zip(sets, member) if m]))
    keep = [i for i, s in enumerate(sets) if member[i]
            or den * np.isin(s, union, assume_unique=True).sum() >= num * len(s)]
    keep.sort(key=lambda i: (not member[i], ids[i]))
    ids, own, sets = ids[keep], member[keep], [sets[i] for i in keep]
    sizes = np.array([len(s) for s in sets])
    _, flat, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sets)), sizes)
    postings = owner[np.argsort(flat, kind="stable")]
    first = np.concatenate([[0], np.cumsum(seen)])
    root = np.arange(len(sets))

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i in range(1 if among_members else int(own.sum()), len(sets)):
        tokens = flat[ends[i] - sizes[i]:ends[i]]
        lead = sizes[i] - -(-num * sizes[i] // den) + 1
        if np.partition(seen[tokens], lead - 1)[lead - 1] == 1:
            continue  # its rarest tokens are its own, so no other text can be similar enough
        shared = np.bincount(np.concatenate([postings[first[t]:first[t + 1]] for t in tokens]), minlength=i)[:i]
        like = np.flatnonzero((den * shared >= num * (sizes[:i] + sizes[i] - shared)) & (own[:i] | own[i]))
        for j in like:
            a, b = find(i), find(j)
            if a != b:
                root[max(a, b)] = min(a, b)
    return [(int(ids[i]), int(ids[find(i)])) for i in range(len(sets)) if find(i) != i]


def _group_links(opened: DataFrame, similarity: Fraction) -> DataFrame:
    """Solve every opened group, each block of its queries in its own task."""

    def solve(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        links = solve_group(table.column("id").to_numpy(), table.column("member").to_numpy(), sets, similarity,
                            table.column("block")[0].as_py() == 0)
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()),
                         "b": pa.array([x[1] for x in links], pa.int64())})

    return opened.groupBy("grp", "block").applyInArrow(solve, "a long, b long")


def query_blocks(met: DataFrame, shingles: int) -> DataFrame:
    """``(id, grp, block, member)``: each group's queries in blocks of about ``shingles``, its members in every block.

    ``met`` holds ``id``, ``n``, ``grp`` and ``member``, each text of a group once.
    """
    blocks = met.where("not member").groupBy("grp").agg(F.expr(f"ceil(sum(n) / {shingles})").alias("blocks"))
    return met.join(small(blocks.where("blocks > 1")), "grp", "left").select("id", "grp", "member", F.explode(F.expr(
        "if(blocks is null, array(0L), if(member, sequence(0L, blocks - 1), array(pmod(xxhash64(id, 1), blocks))))"
    )).alias("block"))


def _near_first(rows: DataFrame, texts: DataFrame, groups: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """``(id, g, first)`` for texts of large groups that are similar to the first text of their group."""
    large = cut(groups.where(f"weight > {GROUP_SHINGLES}").select("g", "first"))
    heads = rows.join(small(large), F.col("id") == F.col("first")).groupBy("g", "first").agg(F.min("text").alias("head"))
    pairs = rows.join(texts.select("id", "g").join(small(large.select("g")), "g"), "id").join(small(cut(heads)), "g")

    def compare(batches):
        last, head = None, None
        for batch in batches:
            near = []
            for text, other in zip(batch.column(3), batch.column(4)):
                a, b = shingle_set(text.as_py(), words), other.as_py()
                if b != last:
                    last, head = b, shingle_set(b, words)
                both = len(np.intersect1d(a, head, assume_unique=True))
                near.append(both > 0 and similarity.denominator * both >= similarity.numerator * (len(a) + len(head) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:3], ["id", "g", "first"]).filter(pa.array(near, pa.bool_()))

    return pairs.select("id", "g", "first", "text", "head").mapInArrow(compare, "id long, g long, first long").distinct()


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                       similarity: Fraction | str = "4/5") -> DataFrame:
    """``(id, n_shingles, component_id)``: each text's group of near duplicates.

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word shingles
    (A to Z in lower case) is at least ``similarity``. ``component_id`` is the least id
    reachable over links, the text's own id included. Null, empty and blank texts have no
    shingles and are linked with nothing. Repeated rows of an id give one row, with the
    largest set of that id, and link all its texts. Rows without an id are left out; they
    can't be named in a result.
    """
    similarity = Fraction(similarity)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = cut(_signatures(rows, words, similarity, _common_shingles(rows, words)))
    full = signed.where("n > 0")
    classes = cut(full.groupBy("k1", "k2", "n").agg(F.min("id").alias("rep"), F.count("*").alias("copies")))
    copied = classes.where("copies > 1")
    copies = full.select("id", "k1", "k2", "n").join(small(copied.select("k1", "k2", "n", "rep")), ["k1", "k2", "n"])
    same = cut(copies.where("id <> rep").select("id", "k1", "k2", "n", "rep").distinct())
    # An id may have other texts than the copied one, and those go on.
    one_each = full.join(small(same.drop("rep")), ["id", "k1", "k2", "n"], "left_anti")

    groups = one_each.groupBy("g").agg(F.count("*").alias("texts"), F.sum("n").alias("weight"), F.min("id").alias("first"))
    groups = cut(groups)
    near = cut(_near_first(rows, one_each, groups, words, similarity))
    parts = (one_each.join(groups.drop("first"), "g").join(small(near), ["id", "g"], "left")
             .withColumn("part", F.expr(f"pmod(xxhash64(id), ceil(weight / {GROUP_SHINGLES}))"))
             .select("id", "n", "lead", "texts", "first", F.xxhash64("g", "part", "first").alias("grp")))
    parts = cut(parts)
    tokens = parts.select("id", "n", "grp", "texts", "first", F.explode("lead").alias("token")).repartition("token")
    matrix = tokens.groupBy("token", "grp", "texts", "first").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.count("*").alias("holders"))
    num, den = similarity.numerator, similarity.denominator
    # Of two groups the smaller one's texts are the queries, so each pair of groups meets once. A
    # text also asks its own group, where a shared token is one that another member holds too. Texts
    # linked with the same first text are connected already.
    met = tokens.alias("q").join(matrix.alias("m"), F.expr(
        "q.token = m.token and if(q.grp = m.grp, m.holders > 1, q.texts < m.texts or q.texts = m.texts and q.grp < m.grp)"
        " and coalesce(q.first <> m.first, true)"
        f" and {den} * q.n >= {num} * m.least and {den} * m.most >= {num} * q.n"))
    asked = cut(met.groupBy("q.id", "q.n", "m.grp").agg(
        F.count("*").alias("shared"), F.min("m.least").alias("least"), F.max("m.most").alias("most"))
        .where(_enough_shared(similarity)).select("id", "n", "grp"))
    opened = asked.select("grp").distinct()
    members = parts.select("id", "n", "grp").join(small(opened), "grp", "left_semi")
    met = cut(members.withColumn("member", F.lit(True)).unionByName(asked.withColumn("member", F.lit(False)))
              .groupBy("id", "grp").agg(F.max("member").alias("member"), F.max("n").alias("n")))
    places = cut(query_blocks(met, GROUP_SHINGLES)
                 .groupBy("id").agg(F.collect_list(F.struct("grp", "block", "member")).alias("places")))

    def read_sets(batches):
        for batch in batches:
            packed = [shingle_set(t.as_py(), words).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                             ["id", "places", "shingles"])

    sets = rows.join(small(places), "id").select("id", "places", "text").mapInArrow(
        read_sets, "id long, places array<struct<grp:long,block:long,member:boolean>>, shingles binary")
    links = _group_links(sets.select("id", "shingles", F.inline("places")), similarity)
    found = least_reachable(links.union(same.select("id", "rep")).union(near.where("id <> first").select("id", "first")))
    sizes = signed.groupBy("id").agg(F.max("n").alias("n_shingles"))
    return sizes.join(small(found), "id", "left").select(
        "id", "n_shingles", F.coalesce("least", "id").alias("component_id"))


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """All documents with their component under a similarity of 0.9 on three-word shingles."""
    found = similar_components(read(spark, data_dir, "documents"), words=3, similarity="9/10")
    return found.withColumnRenamed("id", "doc_id")


def keep_first_of_near_duplicates(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near duplicates: each component keeps its least ``doc_id``, once.

    Uses five-word shingles and a similarity of 0.8. Documents without words are only duplicates
    of rows with the same id, and those without an id all stay. Of the rows of one id, the one
    with the least text stays.
    """
    found = similar_components(docs)
    other = free_name(docs, "extra_id")
    gone = found.where("id <> component_id").select(F.col("id").alias(other))
    kept = docs.join(small(cut(gone)), F.col("doc_id") == F.col(other), "left_anti")
    # Only rows of repeated ids are shuffled.
    repeated = small(cut(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
                         .select(F.col("doc_id").alias(other))))
    again = F.col("doc_id") == F.col(other)
    first = kept.join(repeated, again, "left_semi").groupBy("doc_id").agg(
        F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("row")).select("row.*")
    return kept.join(repeated, again, "left_anti").unionByName(first)
