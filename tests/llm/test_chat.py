"""All conversations in these tests are synthetic."""

import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbstar.llm import chat
from curbstar.llm.queries import chat_digests
from tests.llm.support import prose, sample_rows, with_clashing_columns
from tests.support import to_multiset, create_dataframe

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
FRAGMENTS = ["<", "/", "turn>", "image 0>", "&", "lt;", "amp;", "#10;", "\n", "\\", "é"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def digests(conv_id, turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXT,
            st.lists(ADVERSARIAL_TEXT, max_size=3),
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_and_placeholder_injection(turns):
    visitor = chat.PartVisitor(len, chat.TokenCosts())
    for role, texts in turns:
        visitor.visit_turn(role, [{"type": "text", "text": text} for text in texts])
    result = visitor.result()
    expected_turns = [(role, "".join(texts)) for role, texts in turns]
    assert chat.parse_turns(result["text"]) == expected_turns
    assert (
        result["text"].count("<turn>") == result["text"].count("</turn>") == len(turns)
    )
    assert "<image 0>" not in result["text"]
    loss_texts = [
        chat.unescape(result["text"][span["start"] : span["end"]])
        for span in result["loss_spans"]
    ]
    assert loss_texts == [
        text for role, text in expected_turns if role == "assistant" and text
    ]


def test_attachments_get_ordered_placeholders_and_token_counts(spark, byte_ranks):
    user_parts = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "sign.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "call.wav", "seconds": 2.01},
        {"type": "document", "uri": "rules.pdf", "pages": 2},
        {"type": "video", "uri": "clip.mp4"},
    ]
    assistant_parts = [
        {"text": "Like "},
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"text": "😀"},
        None,
    ]
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in chat.PART_FIELDS.items()
    )
    schema = f"conv_id bigint, turn int, role string, content array<struct<{fields}>>"
    turns_df = create_dataframe(
        spark,
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, "user", None),
        ],
        schema,
    )
    (row,) = chat.format_conversations(turns_df, col("content"), byte_ranks).collect()

    assert chat.parse_turns(row.text) == [
        ("user", "Compare <image 0><audio 1><document 2><attachment 3>"),
        ("assistant", "Like <image 4><audio 5>😀"),
        ("user", ""),
    ]
    assert [
        (row.text[item.start : item.end], item.uri, item.n_tokens)
        for item in row.attachments
    ] == [
        ("<image 0>", "sign.png", 3),
        ("<audio 1>", "call.wav", 51),
        ("<document 2>", "rules.pdf", 2048),
        ("<attachment 3>", "clip.mp4", 1),
        ("<image 4>", None, 1),
        ("<audio 5>", None, 1),
    ]
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Like ", "😀"]
    text_chunks = (
        ["<turn>user\n"] * 2
        + ["<turn>assistant\n", "Compare ", "Like ", "😀"]
        + ["</turn>\n"] * 3
    )
    assert (
        row.n_tokens
        == sum(map(len, map(byte_ranks.encoder(), text_chunks))) + 3 + 51 + 2048 + 3
    )


def test_sample_conversations_round_trip_across_segments(spark, byte_ranks):
    rows = sample_rows("conversations")
    expected = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["turn"]):
        expected[row["conv_id"]].append((row["role"], row["text"]))
    formatted_df = chat.format_conversations(
        create_dataframe(spark, rows, TURNS_SCHEMA),
        chat.text_parts(),
        byte_ranks,
        turns_per_segment=3,
    )
    assert formatted_df.agg(F.max("n_turns")).first()[0] == 3
    assert to_multiset(chat_digests(formatted_df), *DIGEST_COLUMNS) == Counter(
        digests(*item) for item in expected.items()
    )


def test_format_conversations_handles_edge_cases(spark, byte_ranks):
    long_text = prose(1, 200_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, -1, None, None),
    ]
    rows += [
        (None, 0, "assistant", "twice"),
        (None, 0, "assistant", "twice"),
        (2, 0, "assistant", long_text),
    ]
    turns_df = with_clashing_columns(create_dataframe(spark, rows, TURNS_SCHEMA))
    expected = [
        digests(1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]),
        digests(None, [("assistant", "twice")] * 2),
        digests(2, [("assistant", long_text)]),
    ]
    formatted_df = chat.format_conversations(turns_df, chat.text_parts(), byte_ranks)
    assert to_multiset(chat_digests(formatted_df), *DIGEST_COLUMNS) == Counter(expected)
    assert chat_digests(
        chat.format_conversations(turns_df.limit(0), chat.text_parts(), byte_ranks)
    ).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_tied_and_duplicate_turns_respect_per_row_turn_limit(
    spark, byte_ranks, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    conversations = {
        None: [(0, "assistant", f"answer {i:02}") for i in range(25)],
        1: [(3, "user", "first")] + [(None, "assistant", "again")] * 21,
        2: [(0, "user", "short"), (1, "assistant", "enough")],
    }
    turns_df = create_dataframe(
        spark,
        [
            (conv_id, *turn)
            for conv_id in conversations
            for turn in reversed(conversations[conv_id])
        ],
        TURNS_SCHEMA,
    )
    formatted_df = chat.format_conversations(
        turns_df, chat.text_parts(), byte_ranks, turns_per_segment=10
    )
    assert to_multiset(
        formatted_df, "conv_id", "segment", "piece", "n_turns"
    ) == Counter(
        [(None, 0, 0, 10), (None, 0, 1, 10), (None, 0, 2, 5), (1, 0, 0, 1)]
        + [(1, None, 0, 10), (1, None, 1, 10), (1, None, 2, 1), (2, 0, 0, 2)]
    )
    expected = Counter(
        digests(conv_id, [turn[1:] for turn in conversations[conv_id]])
        for conv_id in conversations
    )
    assert to_multiset(chat_digests(formatted_df), *DIGEST_COLUMNS) == expected
