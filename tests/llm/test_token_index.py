import io
import os

import numpy as np
from tokenizers import Tokenizer

from natalis.llm.token_index import WaveletMatrix, read_documents, write_matrix, write_shards
from natalis.session import new_table_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, " lead", "trail ", "two  blanks   three", "line\n\nnext \n x", "a b\x1cc d", "don't we'll 12 34!! é ñ 日本 🙂",
         "x<|endoftext|> y <|endoftext|>", "\n", " ", "!!! ! !", "word " * 30000]


def test_matrix_answers_like_the_plain_array():
    ids = np.random.default_rng(3).zipf(1.3, 150_000).clip(0, 50_000).astype("<u4")
    out = io.BytesIO()
    write_matrix(out, ids, [7, None], np.array([100, len(ids)]))
    out.seek(0)
    m = WaveletMatrix(out)
    assert m.doc_ids == [7, None] and (m.tokens() == ids).all()
    for i in (0, 1, 65_535, 65_536, len(ids) - 1):
        assert m.access(i) == ids[i]
    for token in (1, 2, 77, 50_000, 49_999, 70_000):
        places = np.flatnonzero(ids == token)
        assert m.count(token) == len(places)
        assert m.count(token, 90_000) == (places < 90_000).sum()
        for k in {0, len(places) // 2, len(places) - 1} if len(places) else ():
            assert m.find(token, k) == places[k]


def test_round_trip_in_document_order(spark):
    rows = [(i * 7 % 13, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string")
    shards = write_shards(docs, VOCABULARY, new_table_path(spark, "shards"), shard_tokens=50)
    found = sorted(read_documents(shards).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(VOCABULARY)
    place = 0
    for r in found:
        assert r.start == place
        place += r.n_tokens
    order = [r.doc_id for r in found]
    assert order == sorted(order, key=lambda i: (i is None, i))
    expected = sorted((str(i), (*library.encode(t or "", add_special_tokens=False).ids, 0)) for i, t in rows)
    assert sorted((str(r.doc_id), tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == expected
    assert read_documents(write_shards(docs.limit(0), VOCABULARY, new_table_path(spark, "shards"))).count() == 0
