import corpus_pipeline

PROSE = "the boats lay in the harbour and the gulls were loud over the pier while number {} waited for the tide to turn again"


def test_each_stage_takes_effect(spark, tmp_path):
    texts = [f"{PROSE.format(i)} {' '.join(f'name{i}x{j} was here' for j in range(20))}" for i in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)]
    passage = "which of these seven old harbours has the longest stone pier today"
    rows += [(40, texts[3] + " indeed"), (41, texts[5] + " " + passage), (42, "word### " * 3 + " ".join(f"x{i}###" for i in range(60))), (43, None),
             (44, "first shared line\nsecond shared line\nthird shared line"), (45, f"{PROSE.format(77)}\n{'and so on with it ' * 2}\nthe end of it all")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table, columns = docs, docs.columns
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == columns
        left.append({r.doc_id for r in table.collect()})
    assert not left[0] & {42, 43} and set(range(30)) <= left[0]
    assert 40 in left[1] and 40 not in left[2]
    assert 41 not in left[3] and set(range(30)) - {5} <= left[3]
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in done.collect()} == left[3]
