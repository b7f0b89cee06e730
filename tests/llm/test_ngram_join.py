import random

import natalis.llm.ngram_join as join
from natalis.llm.components import connected_components
from natalis.llm.ngram_join import choose_bands, classify, keep_one_of_each_class


def make_documents():
    pick = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    docs = []
    for base in range(12):
        text = pick.choices(words, k=pick.choice([30, 80, 200]))
        for _ in range(pick.choice([1, 3, 9])):
            own = list(text)
            for _ in range(pick.randint(0, 3)):
                own[pick.randrange(len(own))] = pick.choice(words)
            docs.append(" ".join(own))
    docs += [docs[0], docs[0].upper(), "two words", "Two  words", "other words", "", None, " ", "long " * 5, "x " * 20000]
    pick.shuffle(docs)
    ids = list(range(len(docs)))
    return [(i * 3 + 1, t) for i, t in zip(ids, docs)] + [(None, docs[5]), (1, docs[0]), (1, docs[0])]


def sequences(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(docs):
    sets = [sequences(t) for _, t in docs]
    links, root = [0] * len(docs), list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    out = []
    for i, (doc, _) in enumerate(docs):
        own = [d for (d, _), r in zip(docs, root) if r == root[i] and d is not None]
        out.append((str(doc), str(min(own, default=None)), links[i]))
    return sorted(out)


def test_links_and_classes_equal_all_pairs(spark, monkeypatch):
    docs = make_documents()
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n_links int")
    found = sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in classify(table).collect())
    assert found == expected(docs)
    monkeypatch.setattr(join, "TILE_NODES", 2)  # many tiles for each block
    found = sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in classify(table).collect())
    assert found == expected(docs)
    kept = keep_one_of_each_class(table)
    assert kept.columns == table.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted({c for _, c, _ in expected(docs)})
    assert classify(table.limit(0)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_components_of_paths_and_hubs(spark):
    edges = [(i, i + 1) for i in range(50, 90)] + [(200, i) for i in range(100, 140)] + [(7, 7), (1, 2)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == (
        {i: 50 for i in range(50, 91)} | {i: 100 for i in [*range(100, 140), 200]} | {1: 1, 2: 1})
    assert len(rows) == 41 + 41 + 2
