import hashlib

from pyspark.sql import functions as F

from natalis.llm.merkle import FIELDS, fold, leaf_digest, prove


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and each leaf's siblings."""
    paths, groups, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        for i, members in enumerate(groups):
            if i ^ 1 < len(level):
                for m in members:
                    paths[m].append(level[i ^ 1])
        level = [h(*level[i:i + 2]) for i in range(0, len(level), 2)]
        groups = [sum(groups[i:i + 2], []) for i in range(0, len(groups), 2)]
    return level[0], paths


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    leaves = {lang: sorted((r[0], h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r])) for r in rows if r[2] == lang)
              for lang in langs}
    grown = [tree([d for _, d in leaves[lang]]) for lang in langs]
    root, above = tree([g[0] for g in grown])
    return {(i, d, g[0], root, tuple(path + up)) for lang, g, up in zip(langs, grown, above)
            for (i, d), path in zip(leaves[lang], g[1])}


def proofs(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars int, text string, path string")
    found = prove(docs, extra={"same": leaf_digest(FIELDS)}).withColumn("folded", fold(F.col("same"), F.col("siblings"))).collect()
    assert all(r.folded == r.root for r in found)
    return {(r.doc_id, r.leaf, r.subroot, r.root, tuple(s[1:] for s in r.siblings if s)) for r in found}


def test_proofs_equal_a_tree_built_by_hand(spark):
    rows = [(i * 7919 % 5003, None if i % 50 == 0 else f"s{i % 3}", "en", i, f"text {i} é") for i in range(4500)]
    rows += [(10_000 + i, "s", "zz", None, None) for i in range(65)] + [(20_000, "", None, 0, ""), (20_001, "", "é", 0, "")]
    rows += [(30_000 + i, "s", "de", 5, "-") for i in range(64)]
    assert proofs(spark, rows) == expected(rows)


def test_small_and_empty_tables(spark):
    for rows in ([(1, "s", "en", 1, "a")], [(1, "s", None, 1, "a"), (2, "s", "", 1, "a" * 300_000)]):
        assert proofs(spark, rows) == expected(rows)
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")
    assert prove(docs).count() == 0


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", "en", 3, "abc") for i in range(9)], "doc_id long, source string, lang string, n_chars int, text string")
    wrong = leaf_digest(["doc_id", "source", "lang", F.lit(4), "text"])
    assert prove(docs, extra={"other": wrong}).filter(fold(F.col("other"), F.col("siblings")) == F.col("root")).count() == 0
