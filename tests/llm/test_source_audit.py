import random
import re
from collections import Counter, defaultdict

from natalis.llm.source_audit import divergences

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows, min_documents=10, top=10):
    lower = {i: i + 32 for i in range(65, 91)}
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(lower))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        own = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q, p = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for s in own:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode(), t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(items, 1)}
    return out


def test_equal_to_a_sum_over_all_terms(spark):
    draw = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)] + ["É", "日本", "Don", "t"]
    rows = [(" ".join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=draw.choice([0, 5, 80, 400]))) + " Don't a1b",
             draw.choice(["en", "en", "en", None, "de"]), draw.choice(["a", "a", "b", "c", None, "ü"])) for _ in range(300)]
    rows += [(None, "en", "only nulls"), ("rare word", "xx", "a"), ("", "xx", None), ("A" * 100_000 + " don", "en", "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    found = divergences(docs)
    assert {tuple(r) for r in found.collect()} == by_hand(rows)
    assert found.count() == len(by_hand(rows))
    assert divergences(docs.limit(0)).count() == 0
