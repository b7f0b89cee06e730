"""A hash tree over a dataset, with a proof for each row.

Every document is a leaf. The leaves of one language form a tree in ascending order of id, in
which two neighbours become the hash of both, and the roots of all languages form a last tree.
A proof lists the siblings on the way from a leaf to the root, so a copy of one document can be
checked against the root alone.

Proofs grow by pointer jumping. Nodes first hold the siblings towards an ancestor ``STEP`` levels
up. A self-join then appends to each node the segment of the ancestor that it points to and
takes over that one's pointer, which doubles the distance, until every leaf points to the root.

Defined results: a null value differs from an empty text; null languages form a tree of their
own, the first; repeated rows are leaves side by side; a lone leaf is its own root; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.ordering import number_within
from natalis.operators.ranking import global_rank
from natalis.session import new_table_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = 6
TOP = -1  # the tree of all languages' roots


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, a dash where it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to. A sibling's first character says on which
    side it stands; an empty one stands for a node without a neighbour."""
    def up(node: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(sibling.startswith("L"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)
    return F.aggregate(siblings, leaf, up)


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.ceil(F.size(level) / 2).cast("int") - 1)
    return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))), 256))


def _climb(nodes: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Join runs of 2 ** STEP nodes of a tree. Each node gets the siblings up to its run's root in
    ``path``, that root's ``up_digest``, and ``last``: whether this is the root of the tree."""
    run = F.struct("pos", "digest", *keep)
    blocks = (nodes.groupBy("tree", "size", F.shiftright("pos", STEP).alias("block"))
              .agg(F.array_sort(F.collect_list(run)).alias("run"))
              .withColumns({"level_0": F.transform("run", lambda n: n["digest"]), "last": F.col("size") <= 2 ** STEP}))
    for k in range(STEP):  # a tree ends where one node is left; other runs always climb all levels
        done = F.col("last") & (F.size(f"level_{k}") == 1)
        blocks = blocks.withColumn(f"level_{k + 1}", F.when(done, F.col(f"level_{k}")).otherwise(_parents(F.col(f"level_{k}"))))

    def sibling(at: Column, k: int) -> Column:
        other = F.shiftright(at, k).bitwiseXOR(F.lit(1))
        side = F.when(other % 2 == 0, "L").otherwise("R")
        entry = F.coalesce(F.concat(side, F.get(F.col(f"level_{k}"), other)), F.lit(""))
        return F.when(~(F.col("last") & (F.size(f"level_{k}") == 1)), entry)

    each = blocks.select("*", F.posexplode("run").alias("at", "node"))
    path = F.filter(F.array(*[sibling(F.col("at"), k) for k in range(STEP)]), lambda s: s.isNotNull())
    return each.select("tree", "size", "node.*", "block", "last", path.alias("path"), F.get(f"level_{STEP}", F.lit(0)).alias("up_digest"))


def _grow(leaves: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, list[DataFrame], DataFrame]:
    """Climb all trees to their roots. Returns the leaves with their segments, the nodes of higher
    steps, and the roots (``tree``, ``digest``). Each step is stored; it has 2 ** STEP times fewer nodes."""
    spark, steps, roots, nodes = leaves.sparkSession, [], [], leaves
    while True:
        path = new_table_path(spark, "hash-tree")
        level, last = len(steps), F.col("last")
        climbed = _climb(nodes, keep if not steps else ())
        (climbed.withColumns({  # the root of a language is a leaf of the last tree
            "node": F.struct("tree", F.lit(level).alias("step"), "pos"),
            "up": F.when(last & (F.col("tree") != TOP), F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("step"), F.col("tree").alias("pos")))
                   .when(~last, F.struct("tree", F.lit(level + 1).alias("step"), F.col("block").alias("pos")))})
         .write.parquet(path))
        steps.append(spark.read.parquet(path))
        tops = steps[-1].filter(F.col("pos") % 2 ** STEP == 0)
        roots.append(tops.filter("last").select("tree", F.col("up_digest").alias("digest")))
        nodes = tops.filter("not last").select("tree", F.ceil(F.col("size") / 2 ** STEP).alias("size"),
                                               F.col("block").alias("pos"), F.col("up_digest").alias("digest"))
        if nodes.isEmpty():
            every = roots[0]
            for more in roots[1:]:
                every = every.unionByName(more)
            return steps[0], steps[1:], every


def prove(documents: DataFrame, *, fields: Sequence[str] = FIELDS, group: str = "lang", doc_id: str = "doc_id",
          extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, the ``subroot`` of its language, the dataset's
    ``root`` and the ``siblings`` that prove it, besides the ``extra`` columns."""
    spark, extra = documents.sparkSession, dict(extra or {})
    leaves = documents.select(F.col(doc_id).alias("doc_id"), F.col(group).alias("group"), leaf_digest(fields).alias("digest"),
                              *[c.alias(name) for name, c in extra.items()])
    placed = number_within(leaves, "group", ["doc_id", "digest"], "pos")
    trees = global_rank(placed.groupBy("group").agg(F.count(F.lit(1)).alias("size")), ["group"], "tree")
    trees = trees.select(F.col("group").alias("_group"), "size", (F.col("tree") - 1).alias("tree"))
    keep = ["doc_id", *extra]
    first, higher, subroots = _grow(placed.join(trees, F.col("group").eqNullSafe(F.col("_group"))).drop("group", "_group"), keep)

    tops = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(subroots.count()).cast("long").alias("size"), F.col("tree").alias("pos"), "digest")
    if tops.isEmpty():
        return first.select(*keep, F.col("digest").alias("leaf"), F.lit("").alias("subroot"), F.lit("").alias("root"), F.col("path").alias("siblings"))
    top, top_higher, root = _grow(tops)
    above = [d.select("node", "path", "up") for d in (*higher, top, *top_higher)]
    ancestors = above[0]
    for more in above[1:]:
        ancestors = ancestors.unionByName(more)

    proofs = first.select("tree", "digest", *keep, "path", "up")
    distance, longest = 1, 1 + len(above)
    while distance < longest:
        far = ancestors.select(F.col("node").alias("_node"), F.col("path").alias("_path"), F.col("up").alias("_up"))
        proofs, ancestors = [
            rows.join(far, F.col("up") == F.col("_node"), "left")
            .withColumns({"path": F.concat("path", F.coalesce("_path", F.array().cast("array<string>"))), "up": F.col("_up")})
            .select(*rows.columns) for rows in (proofs, ancestors)]
        path = new_table_path(spark, "hash-tree")
        ancestors.write.parquet(path)
        ancestors, distance = spark.read.parquet(path), 2 * distance
    return (proofs.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
            .select(*keep, F.col("digest").alias("leaf"), "subroot", F.lit(root.first()["digest"]).alias("root"), F.col("path").alias("siblings")))


def audit_documents(spark, data_dir: str) -> DataFrame:
    """Prove every row of the ``documents`` table and check a received copy against the root. To show
    that a change is found, the copy of every seventh document, by its id's checksum, claims one more character."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    received = {"n_chars": F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    proofs = prove(docs, extra={"received": leaf_digest([received.get(f, f) for f in FIELDS])})
    folded = proofs.withColumn("folded_root", fold(F.col("received"), F.col("siblings")))
    proof = F.sha2(F.concat_ws("", F.transform("siblings", lambda s: F.substring(s, 2, 64))), 256)
    return folded.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
