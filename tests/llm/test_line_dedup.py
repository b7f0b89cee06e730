from natalis.llm.line_dedup import dedupe_lines, remove_repeated_lines

SHARED = "one\ntwo\nthree\nfour"
DOCS = [(4, f"before\n{SHARED}\nafter"), (2, f"{SHARED}\nown end"), (9, f"start\n one \r\n\n two\nthree\nlast"), (5, "one\ntwo"),
        (6, None), (7, ""), (8, "a\na\na\na\na"), (3, "x\ny\nz"), (3, "x\ny\nz"), (None, f"{SHARED}"),
        (10, "\n".join(f"line {i}" for i in range(20000)) + "\n" + SHARED), (11, "two\nthree\nfour\nfive\none\ntwo\nthree")]


def expected(docs):
    """Windows compared one by one in document order."""
    seen, out = set(), {}
    for key in sorted(set(docs), key=lambda d: (d[0] is None, d[0] or 0)):
        lines = (key[1] or "").split("\n")
        full = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for a in range(len(full) - 2):
            window = tuple(lines[i].strip() for i in full[a:a + 3])
            if window in seen:
                gone |= set(range(full[a], full[a + 2] + 1))
            seen.add(window)
        out[key] = sorted(gone)
    return out


def test_later_occurrences_go(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, removed string")
    rows = remove_repeated_lines(docs).collect()
    assert len(rows) == len(DOCS)
    gone = expected(DOCS)
    for r in rows:
        own = gone[r.row.doc_id, r.row.text]
        assert r.removed == own
        if own:
            assert r.new_text == "\n".join(x for i, x in enumerate(r.row.text.split("\n")) if i not in own)
        else:
            assert r.new_text == r.row.text
    kept = dedupe_lines(docs)
    assert kept.columns == docs.columns and kept.count() == len(DOCS)
    assert dedupe_lines(docs.limit(0)).count() == 0
