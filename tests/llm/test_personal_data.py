import random
import re

from natalis.llm.personal_data import find_personal_data, strict_spans

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def by_definition(text):
    out = []
    for k, p in enumerate(PATTERNS):
        for m in re.finditer(p, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            if k == 1 and max(map(int, m[0].split("."))) > 255:
                continue
            if k == 2 and not (13 <= len(digits) <= 19 and sum(
                    sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0):
                continue
            if k == 3 and not 9 <= len(digits) <= 15:
                continue
            out.append((k, *m.span()))
    return out


def test_strict_finds_equal_the_plain_patterns():
    pick = random.Random(1)
    parts = ["a", "b_c", "@", ".", "x@y.z", "1", "255", "256", "0", "4417744280351547", " ", "-", "+1", "(555) ", "é", "%", "10.0.0.1",
             "+1 (487) 555-7209", "\n", "4", "000"]
    for _ in range(20000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        assert strict_spans(text) == by_definition(text), text
    assert strict_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_contexts_reveal_unseen_forms(spark):
    # All numbers and addresses are made up for this test.
    docs = [(i, f"For help phone +1 (555) 010-{1000 + i} now. The box weighs {i + 3} kg.") for i in range(12)]
    docs += [(50, "For help phone 555-0199 now."), (51, "The parcel 555-0100 weighs nothing."), (52, None), (53, ""),
             (54, "w " * 40000 + "phone 555-0155 now"), (None, "phone 555-0123 now"), (55, "same 7 7"), (55, "same 7 7")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, strict int")
    rows = find_personal_data(table).collect()
    assert len(rows) == len(docs)
    texts = dict(docs)
    added = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.added] for r in rows if r.added}
    assert added == {50: ["555-0199"], 54: ["555-0155"], None: ["555-0123"]}
    assert all(len(r.strict) == (r.doc_id is not None and r.doc_id < 12) for r in rows)
    assert find_personal_data(table.limit(0)).count() == 0
