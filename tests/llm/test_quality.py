import re

from natalis.llm.quality import COUNTS, fit_label_model, judge_quality, keep_good

PROSE = ("It was a quiet morning and the boats lay in the harbour, waiting for the tide to turn. "
         "Nobody spoke for a while, but the gulls were loud enough for all of us on the pier that day. ")
# Made-up junk, as broken extraction leaves it behind.
SYMBOLS = " ".join(f"word{i}### thing{i}$$$ of%%%" for i in range(30))
TABLE = " | ".join(f"entry{i}" for i in range(60))
TEXTS = ([(i, f"{PROSE} Page {i} of the log says more about boats, nets and weather in the bay.")
          for i in range(40)]
         + [(100 + i, SYMBOLS + f" extra{i}") for i in range(4)] + [(110 + i, TABLE + f" | last{i}") for i in range(4)]
         + [(200, None), (201, ""), (202, "too few words"), (203, "a b\nc\n \nc\r\na b c\n a b"), (None, "x y " * 9000),
            (204, "one two three four five six one two three four five seven"), (204, "é" * 70000 + " " + SYMBOLS)])


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    repeated = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_counts_and_verdicts(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = judge_quality(docs).collect()
    assert len(rows) == len(TEXTS)
    expected = sorted((i is None, i or 0, *counted(t)) for i, t in TEXTS)
    assert sorted((r.doc_id is None, r.doc_id or 0, *(r[c] for c in COUNTS[:5])) for r in rows) == expected
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)
    kept = {r.doc_id for r in rows if r.kept}
    assert set(range(40)) <= kept
    assert not kept & set(range(100, 120))


def test_filter_keeps_columns_and_accepts_no_rows(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, n_words string")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= set(range(40))
    assert keep_good(docs.limit(0)).count() == 0


def test_fit_finds_the_reliable_rule():
    # Votes of three rules as base-3 digits; the third rule votes at random.
    good, bad = 2 + 2 * 3, 1 + 1 * 3
    patterns = {good + 9: 400, good + 18: 400, bad + 9: 100, bad + 18: 100}
    model = fit_label_model(patterns, 3)
    spread = [w[2] - w[1] for w in model.weights]
    assert spread[0] > 5 and spread[1] > 5 and abs(spread[2]) < 0.5
