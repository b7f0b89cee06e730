import os
import random

from tokenizers import Tokenizer

from natalis.llm.bpe_trie import TrieEncoder, encode_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "Hello, World's  <|endoftext|> x<|startoftext|>y", "ÀÉ é ΑΣ Σ ß İẞ 日本語 한국어 🙂🙂",
       "\x1c\x85 a b\n\nc\r\n 1234 5", "x" * 70000, "a\x00b", "'s 's'd 'LL we'Re", "aaaa aaaaaaaaa aaab " * 3000]


def test_equals_the_library_on_odd_and_repeated_rows(spark):
    texts = [(i // 2, t) for i, t in enumerate([t for t in ODD for _ in range(2)])] + [(None, "no id")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, n_tokens int")
    library = Tokenizer.from_file(VOCABULARY)
    expected = []
    for i, t in texts:
        ids = library.encode(t or "", add_special_tokens=False).ids
        expected.append((str(i), len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))
    rows = encode_documents(docs, VOCABULARY).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.ids, r.decoded) for r in rows) == sorted(expected)
    assert encode_documents(docs.limit(0), VOCABULARY).count() == 0


def test_equals_the_library_on_random_words():
    encoder = TrieEncoder(VOCABULARY)
    pick = random.Random(5)
    parts = ["the", "th", "e", "ing", "in", "an", "er", "re", "on", "é", "ß", "1", "-", "!!", "tion", "aa", "ss", "'s"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(20000)]
    for text, (n, ids, decoded) in zip(texts, encoder.encode(texts)):
        expected = encoder.library.encode(text, add_special_tokens=False).ids
        assert (n, ids) == (len(expected), " ".join(map(str, expected))), text
