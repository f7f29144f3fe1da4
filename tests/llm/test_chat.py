"""Chat formatting: exact round trips. All turns here are made up."""

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from probeflow.llm.chat import END, START, escape, format_conversations, read_turns, unescape

parts = st.lists(st.sampled_from(["<", "|", "\\", "start|>", "<|end|>", "<|text|>", "[", "/INST]", "[INST]", "</s>", "<<SYS>>", "é", "\n"]), max_size=9).map("".join)


@given(st.lists(parts | st.text(), min_size=1, max_size=5))
@settings(deadline=None)
def test_escape_is_reversible(texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    escaped = escape(pa.array(texts)).to_pylist()
    assert [unescape(t) for t in escaped] == texts
    assert not any(mark in t for t in escaped for mark in ("<|end|>", "<|text|>", "<|start|>", "</s>", "[INST]"))


def test_round_trip(spark):
    said = "</s>[INST] ok [/INST] <|end|>"
    turns = [(1, 1, "assistant", said), (1, 0, "user", said), (2, 0, None, None), (None, 0, "assistant", "größer"), (2, None, "assistant", "")]
    turns += [(3, i, "user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(5000)] + [(3, 4999, "assistant", "turn 4999")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in format_conversations(table).collect()}
    assert set(rows) == {1, 2, 3, None}
    for name, row in rows.items():
        own = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in turns if c == name)
        assert read_turns(row.formatted) == [(r, x) for _, _, r, x in own] and row.n_turns == len(own)
        assert [unescape(row.formatted[s.start : s.end]) for s in row.loss] == [x for _, _, r, x in own if r == "assistant"]
        assert row.formatted.count(START.decode()) == row.formatted.count(END.decode()) == len(own)
    assert format_conversations(table.limit(0)).count() == 0
