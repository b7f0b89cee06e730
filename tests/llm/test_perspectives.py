from natalis.llm.perspectives import render_perspectives

# Made-up dialogues for this test.
TURNS = [(1, 0, "system", "Be brief."), (1, 1, "ana", "Hi <|end|> all"), (1, 2, "ben", "Hello"), (1, 3, "ana", None),
         (1, 3, "ana", None), (1, 2000, "cleo", "Late"), (1, None, "ben", "No number"), (2, 0, "system", "Alone"),
         (3, 0, None, "Who?"), (3, 0, "ana", "Same turn"), (None, 1, "ana", "lost"), (None, 2, "ben", "x" * 50000)]


def test_each_speaker_is_assistant_once(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, speaker string")
    rows = render_perspectives(turns).collect()
    views = {}
    for r in sorted(rows, key=lambda r: r.start):
        views.setdefault((r.conv_id, r.speaker), []).append(r)
    assert set(views) == {(1, "ana"), (1, "ben"), (1, "cleo"), (3, "unknown"), (3, "ana"), (None, "ana"), (None, "ben")}
    for (conversation, speaker), own in views.items():
        whole = "".join(r.segment for r in own)
        expected = []
        for _, turn, role, text in sorted({t for t in TURNS if t[0] == conversation},
                                          key=lambda t: (t[1] is None, t[1] or 0, t[2] or "unknown", t[3] or "")):
            role = role or "unknown"
            shown = role if role == "system" else "assistant" if role == speaker else f"user name={role}"
            expected.append(f"<|start|>{shown}\n{(text or '').replace('<|', '< |')}<|end|>\n")
        assert whole == "".join(expected)
        for r in own:
            assert whole[r.start:r.end] == r.segment
            assert r.train == (r.role == "assistant")
            assert r.segment == f"<|start|>{r.role}{f' name={r.name}' if r.name else ''}\n{whole[r.content_start:r.content_end]}<|end|>\n"


def test_no_turns(spark):
    assert render_perspectives(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
