import random

import pyarrow as pa
import pytest

from cohortlift.llm import chat_format
from cohortlift.llm.chat_format import ChatTemplate, assemble, format_report, formatted_conversations

#: Parts of control strings, put together at random to imitate them.
PARTS = ["<", "|", "start", "|>", "<|end|>", "\\", "</s>", "/s>", "s>", "[", "INST]", "[/INST]", "\\\\", "\n", "é", "字", "", "x y", "<|message|>"]


def random_turns(seed, conversations):
    rng = random.Random(seed)
    say = lambda: "".join(rng.choices(PARTS, k=rng.randrange(7)))
    return [(c, t, rng.choice(["user", "assistant", "system", say(), None]), rng.choice([say(), say(), None])) for c in range(conversations) for t in range(rng.randrange(1, 6))]


def batch(rows):
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*((c, r, t) for c, _, r, t in rows), strict=True)], ["id", "role", "text"])


def test_texts_and_spans_are_read_back(monkeypatch):
    monkeypatch.setattr(chat_format, "SCATTER_BYTES", 7)
    template, rows = ChatTemplate(), random_turns(1, 400)
    first, formatted, trained = assemble(batch(rows), template)
    assert len(first) == 400
    for c, (text, spans) in enumerate(zip(formatted.to_pylist(), trained.to_pylist(), strict=True)):
        own = [(r or "", t or "") for i, _, r, t in rows if i == c]
        assert list(template.turns(text)) == own
        assert text.count("<|start|>") == text.count("<|end|>") == len(own)
        assert "</s>" not in text and "[INST]" not in text
        assert [template.unescape(text[s["start"] : s["end"]]) for s in spans] == [t for r, t in own if r == "assistant"]


def test_long_conversations_come_in_parts(monkeypatch):
    monkeypatch.setattr(chat_format, "PART_BYTES", 50)
    rows = [(1, 0, "user", "a" * 10), *((2, k, "user", "b" * 20) for k in range(9)), (3, 0, "user", "c")]
    pieces = [b for b in chat_format._whole(batch(rows[k : k + 1]) for k in range(len(rows))) if b.num_rows]
    assert [x for b in pieces for x in b["text"].to_pylist()] == [t for *_, t in rows]
    assert [set(b["id"].to_pylist()) for b in pieces] == [{1}, *[{2}] * (len(pieces) - 2), {3}]
    assert len(pieces) > 3


def test_tables(spark):
    rows = random_turns(2, 60) + [(None, 1, "user", "left out")]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    formatted = formatted_conversations(table)
    report = {r.conv_id: r for r in format_report(formatted).collect()}
    assert len(report) == 60
    for c, found in report.items():
        own = [r for r in rows if r[0] == c]
        assert found.n_turns == len(own)
        assert found.loss_chars == sum(len(t or "") for *_, r, t in own if r == "assistant")
    assert formatted_conversations(table.limit(0)).collect() == []


def test_control_strings_must_not_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(start="<<a>>")
