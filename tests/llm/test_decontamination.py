import re

import pytest
from pyspark.sql import functions as F

from natalis.llm.decontamination import drop_contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(1, "The quick brown fox jumps over the lazy dog, again and again tonight!"), (2, "Zwölf Boxkämpfer"),
         (3, ""), (4, None), (12, "over the lazy dog again and again tonight my friends"), (None, "lone item words")]
PASSAGE = "the QUICK brown-fox jumps over the lazy dog again and again tonight"
DOCS = [(1, "Intro é: " + PASSAGE + " and more."), (2, "zwölf  boxkämpfer zwölf boxkämpfer!"), (3, ""), (4, None),
        (5, "the quick brown fox jumps over"), (6, "nothing here"), (None, "a lone item words b"),
        (7, PASSAGE + " x " + PASSAGE), (7, PASSAGE + " x " + PASSAGE), (8, "word " * 30000 + PASSAGE)]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, n=10):
    doc, hit, items = words(text), set(), set()
    for item, item_text in ITEMS:
        w = words(item_text)
        for i in range(len(w) - min(n, len(w)) + 1 if w else 0):
            part = w[i:i + n]
            for j in range(len(doc) - len(part) + 1):
                if doc[j:j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    items.add("null" if item is None else str(item))
    return len(doc), sorted(hit), sorted(items)


@pytest.mark.parametrize("block_chars", [1 << 20, 40])
def test_hits_equal_a_word_by_word_search(spark, block_chars):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumn("hits", F.lit("other"))
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    texts = dict(DOCS)
    rows = find_contamination(docs, bench, block_chars=block_chars).collect()
    assert len(rows) == len(DOCS)
    for r in rows:
        assert (r.n_words, r.hits, r["items"]) == expected(texts[r.doc_id])
        covered = [w for s in r.spans for w in words(texts[r.doc_id][s["start"]:s["end"]])]
        if block_chars > 100:
            assert covered == [words(texts[r.doc_id])[i] for i in r.hits]


def test_clean_documents_keep_every_column(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert drop_contaminated(docs, bench.limit(0)).count() == len(DOCS)
    assert drop_contaminated(docs.limit(0), bench).count() == 0
