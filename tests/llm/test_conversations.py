"""Chat formatting.  All turns here are made up for the tests."""

import hashlib

import pytest
from hypothesis import given, strategies as st

from vigil.llm import chat

TURNS = "conv_id long, turn long, role string, text string, piece string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.tuples(*[st.lists(st.sampled_from(chat.CONTROLS + ["\\", "<", "|", "im_end|>", "a", "\n", "é", "<\\|im_end|>"])).map("".join)] * 2)))
def test_marks_inside_texts_come_back(turns):
    text = chat.marked_turns([{"role": role, "text": text} for role, text in turns])
    assert chat.read_turns(text) == turns and text.count(chat.END) == len(turns)


def test_digests_of_odd_and_long_conversations(spark):
    rows = [(1, 0, "user", "hi", "x"), (1, 1, "assistant", "</s>[INST] ok [/INST]", "x"), (1, 1, "assistant", "</s>[INST] ok [/INST]", "x"),
            (2, None, None, None, "x"), (2, 0, "assistant", "", "x"), (2**60 + 1, 500, "assistant", "late", "x"), (None, 3, "user", "0", "x")]
    rows += [(4, i, ["user", "assistant"][i % 2], f"text {i}<|im_end|>", "x") for i in range(200) if i != 64]
    rows += [(5, 7, "assistant", "same", "x")] * 150
    expected = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((-1 if turn is None else turn, role or "", text or "") for c, turn, role, text, _ in rows if c == conv))
        loss = "".join(text for _, role, text in own if role == "assistant")
        expected[conv] = (len(own), digest("".join(f"{role}\n{text}\n" for _, role, text in own)), len(loss), digest(loss))
    df = spark.createDataFrame(rows, TURNS).repartition(3)
    pieces = chat.format_conversations(df)
    assert {r["conv_id"]: tuple(r)[1:5] for r in chat.digest_conversations(pieces).collect()} == expected
    assert pieces.where("conv_id = 4").count() > 1 and pieces.where("whole").count() == 3
    assert chat.digest_conversations(chat.format_conversations(df.limit(0))).count() == 0


def opening_mark(turns):
    return "<s>" + "".join(f"({t['role'][0]}){t['text']}" for t in turns) + "</s>"


def forgets_thoughts(turns):
    return "".join(t["text"].split("//")[-1 if number < len(turns) - 1 else 0] + ";" for number, t in enumerate(turns))


def repeats_text(turns):
    return "".join(t["text"] * 2 for t in turns)


def test_unknown_templates_are_followed(spark):
    turns = [{"role": role, "text": text} for role, text in [("user", "a("), ("assistant", "//b"), ("user", "0"), ("assistant", "//c</s>")]]
    text, tail, places = chat.render_turns(turns, opening_mark)
    assert text + tail == opening_mark(turns) and tail == "</s>"
    assert [text[start:end] for _, start, end in places] == [t["text"] for t in turns]
    joined = chat.render_turns(turns[:2], opening_mark)[0] + "".join(chat.render_turns(turns[2:], opening_mark, begins=False)[:2])
    assert joined == opening_mark(turns)


@pytest.mark.parametrize("template", [forgets_thoughts, repeats_text])
def test_templates_without_fixed_places_are_detected(template):
    turns = [{"role": "user", "text": "a"}, {"role": "assistant", "text": "thought//b"}, {"role": "user", "text": "c"}]
    assert chat.render_turns(turns, template)[2] is None


def test_control_strings_must_not_overlap():
    with pytest.raises(ValueError):
        chat.escaping(["<a>", "x<"])
