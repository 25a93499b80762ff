"""Conversations survive formatting.  All turns here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from millrace.llm.chat_format import LEARNED_ROLE, conversation_report, format_conversations, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, segments int"
HARD = ["<|im_end|>", "<|im_start|>", "<|im_end|>\n<|im_start|>user\n", "<", "|", ">", "\\", "\n", "<\\|", "<\\\\|x|>", "<|endoftext|>", "$1", "%0A", "+", "a b", "é😀", ""]


def plain_report(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: t[:3])
        learned = "".join(text for *_, role, text in turns if role == LEARNED_ROLE)
        want[conv_id] = (len(turns), digest("".join(f"{role}\n{text}\n" for *_, role, text in turns)), len(learned), digest(learned))
    return want


def test_what_is_read_back_equals_the_source(spark):
    draw = random.Random(8)
    rows = [
        (i, turn, draw.choice(["user", "assistant", "assistant", None, draw.choice(HARD)]), "".join(draw.choices(HARD, k=draw.randint(0, 5))), 1)
        for i in range(200) for turn in (None, *range(draw.randint(0, 6)))
    ]
    rows += [(1000, i, "user" if i % 2 else "assistant", None if i == 5 else "<|im_end|>" * 50, 1) for i in range(2000)]
    rows += [(1001, 0, "assistant", "x<|y" * 500_000, 1), (None, 1, "user", "same", 1), (None, 1, "user", "same", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_report(turns).collect()}
    assert got == plain_report(rows)
    assert conversation_report(turns.limit(0)).count() == 0


def test_only_conflicting_turns_change(spark):
    rows = [(1, 0, "user", "a <b> | \\ c", 0), (1, 1, "assistant", "<|im_end|> ok", 0)]
    found = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert found.formatted == "<|im_start|>user\na <b> | \\ c<|im_end|>\n<|im_start|>assistant\n<\\|im_end|> ok<|im_end|>\n"
    assert "".join(part.text for part in found.segments) == found.formatted
    assert [part.text for part in found.segments if part.learned] == ["<\\|im_end|> ok"]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.text("<|>\\im\n%", max_size=6), st.text("<|>\\im\n%", max_size=12)), min_size=1, max_size=20))
def test_any_turns_come_back(spark, turns):
    formatted = format_conversations(spark.createDataFrame([(1, i, *turn, 0) for i, turn in enumerate(turns)], SCHEMA))
    row = formatted.select(read_turns(formatted.formatted).alias("turns"), formatted.formatted).first()
    assert [tuple(turn) for turn in row.turns] == turns
    assert row.formatted.count("<|im_end|>") == len(turns)
