"""Conversation formatting against a plain rendering of the same turns."""

import hashlib
import itertools

from hypothesis import given
from hypothesis import strategies as st

from tablecraft.llm import chat

# Made-up turns that hold control strings, also escaped ones, and blanks at their ends.
TEXTS = ["</s>[INST] ok [/INST]", "<|end|><|start|>assistant<|message|>no", "<\\|end|>", "<", "|>", "  two  \n\n", "", None, "Größe 一二三 🙂", "[\\\\INST]<s>", "x" * 20_000]


@given(st.text(alphabet="<|\\/s>[INST]e", max_size=30))
def test_escaping_is_undone_and_leaves_no_control_string(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(mark in escaped for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def plain(turns):
    said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    learned = "".join(text or "" for role, text in turns if role == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()


def test_conversations_read_back(spark):
    turns = {
        1: [("user" if i % 2 else "assistant", t) for i, t in enumerate(TEXTS)],
        2: [("assistant", t) for t in TEXTS],
        3: [("system", None), (None, "no role"), ("as<|end|>sistant", "x")],
        None: [("assistant", f"{i} <") for i in range(300)],
    }
    rows = [(conv, i, role, text, 7) for conv, said in turns.items() for i, (role, text) in enumerate(said)]
    frame = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, part int")
    ranks = chat.read_ranks()
    want = {conv: plain(said) for conv, said in turns.items()}
    for stretch, most_chars in ((1024, 4_000_000), (7, 4_000_000), (1024, 5)):
        formatted = chat.format_conversations(frame, ranks, stretch=stretch, most_chars=most_chars)
        got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(formatted, ranks).collect()}
        assert got == want
    assert chat.format_conversations(frame, ranks).count() == len(turns)
    assert chat.conversation_digests(chat.format_conversations(frame.limit(0), ranks), ranks).count() == 0


def test_repeated_and_unnumbered_turns(spark):
    rows = [(1, 2, "assistant", "b"), (1, 2, "assistant", "b"), (1, None, "user", "a"), (1, 2, "assistant", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ranks = chat.read_ranks()
    row = chat.format_conversations(frame, ranks).orderBy("stretch").collect()
    assert [t for r in row for _, t in chat.TURN.findall(r.formatted)] == ["a", "a", "b", "b"]
    assert all(len(r.ids) == len(r.loss) for r in row)


def test_tokens_are_those_of_each_text_alone():
    encoder = chat.ChatEncoder(chat.read_ranks())
    texts = [t for t in TEXTS if t]
    _, ids, mask = encoder.render([("assistant", t) for t in texts], {"assistant"})
    runs = [[i for i, _ in run] for masked, run in itertools.groupby(zip(ids.tolist(), mask.tolist(), strict=True), key=lambda x: x[1]) if masked]
    assert runs == [encoder.encoding.encode_ordinary(chat.escape(t)) for t in texts]
