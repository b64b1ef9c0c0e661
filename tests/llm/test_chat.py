"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, collect_sorted_rows
from tonegauge.llm.chat import (
    WindowBudget,
    compute_window_spans,
    format_conversations,
    compute_audit_digests,
)
from tonegauge.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
)
from tonegauge.llm.corpus import store
from tonegauge.llm.vocabularies import Vocabulary

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PARTS = [*CONTROL_STRINGS, "<", ">", "[", "]", "/s", "INST", "\\", "\n", "é😀", "user"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(PARTS), max_size=6).map("".join)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=4,
    )
)
def test_template_round_trips_arbitrary_turns(turns):
    assert (
        list(parse_turns("".join(render_turn(*turn).formatted for turn in turns)))
        == turns
    )
    assert not any(
        marker in escape(text) for _, text in turns for marker in CONTROL_STRINGS
    )


def test_window_spans_include_history_only_within_budget():
    budget = WindowBudget(history_turns=2, history_tokens=6)
    spans = list(compute_window_spans([4, 3, 3, 2, 8, 30, 1], 0, 10, budget))
    assert spans == [(0, 0, 3), (1, 3, 4), (3, 4, 5), (5, 5, 6), (6, 6, 7)]


def test_windows_respect_token_budget_and_train_on_each_response_once(spark):
    rng = random.Random(1)
    roles = ["system", *["user", "assistant"] * 150]
    rows = [
        (1, 3 * n, role, " ".join(rng.choices(PARTS, k=4)))
        for n, role in enumerate(roles)
    ]
    rows += [
        (2, 0, "system", "alone"),
        (3, 0, "user", None),
        (3, 1, "assistant", "long " * 30_000),
    ]
    rows += [
        (4, None, "assistant", "last"),
        (4, 1, None, "b"),
        *[(4, 1, "assistant", "a")] * 2,
    ]
    rows += [(None, 0, "tool", "</s>[INST] ok [/INST]"), (5, 0, "assistant", "")]
    turns_df = create_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA).selectExpr(
        "*", "7 AS n", "7 AS place"
    )
    vocabulary = Vocabulary.read("piece_bpe_32k.model")
    budget = WindowBudget(150, 2, 60)
    windows_df = store(
        format_conversations(turns_df, vocabulary, budget, block_turns=32), "windows"
    )

    expected = []
    rows.sort(key=lambda row: (row[0] or 0, row[1] is None, row[1], row[2] or ""))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in group]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        texts = "".join(f"{role}\n{text}\n" for role, text in messages), assistant_text
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append(
            (conv_id, len(messages), digests[0], len(assistant_text), digests[1])
        )
    assert [
        row[:5] for row in collect_sorted_rows(compute_audit_digests(windows_df))
    ] == expected

    encode = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content).encode
    messages = [row[2:] for row in rows if row[0] == 1]
    later_windows = windows_df.filter("conv_id = 1 AND first_turn > 0").collect()
    for window in later_windows:
        start = window.first_turn - (window.n_context - 1)
        end = window.first_turn + window.n_new
        assert list(parse_turns(window.formatted)) == [
            messages[0],
            *messages[start:end],
        ]
        rendered_turns = (
            render_turn(*turn).formatted for turn in parse_turns(window.formatted)
        )
        assert (
            window.n_tokens == sum(len(encode(turn)) for turn in rendered_turns) <= 150
        )
    assert {window.n_context for window in later_windows} <= {2, 3} and len(
        later_windows
    ) > 40
    assert collect_sorted_rows(
        windows_df.filter("n_tokens > 150").select("conv_id", "n_new")
    ) == [(3, 1)]


def test_hot_key_handling_does_not_change_conversation_windows(spark):
    roles = ["system", *["user", "assistant"] * 6]
    conversation_df = create_df(
        spark,
        [(-7, n, role, f"turn {n}") for n, role in enumerate(roles[:12])],
        TURNS_SCHEMA,
    )
    other_conversations_df = spark.range(3000).selectExpr(
        "id", "0", "'user'", "'hello'"
    )
    vocabulary = Vocabulary.read("piece_bpe_32k.model")
    isolated_df, combined_df = (
        format_conversations(
            turns_df, vocabulary, WindowBudget(50, 1, 20), block_turns=4
        )
        for turns_df in (conversation_df, conversation_df.union(other_conversations_df))
    )
    assert collect_sorted_rows(
        combined_df.filter("conv_id = -7")
    ) == collect_sorted_rows(isolated_df)
