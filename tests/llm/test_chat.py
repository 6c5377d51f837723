"""Tests for chat reconstruction and rendering. All chat turns are synthetic."""

import hashlib
import random

import pytest

from landfall.llm import chat
from tests.llm.support import sort_rows, table

EVENT_SCHEMA = "conv_id long, turn long, message_id string, seq long, kind string, role string, text string"


def get_final_messages(spark, events):
    return sort_rows(
        chat.reconstruct_messages(table(spark, EVENT_SCHEMA, events)).select(
            "conv_id", "turn", "role", "text"
        )
    )


def test_applies_deltas_edits_regenerations_and_deletes_in_sequence_order(spark):
    events = [
        (1, 0, "a", 0, "message", "user", "Wat is 2+2?"),
        (1, 1, "b", 1, "message", "assistant", ""),
        (1, 1, "b", 2, "delta", None, "Five"),
        (1, 0, "a", 3, "edit", None, "What is 2+2?"),
        (1, 1, "b", 4, "regenerate", None, "It"),
        (1, 1, "b", 5, "delta", None, " is"),
        (1, 1, "b", 5, "delta", None, " is"),
        (1, 1, "b", 6, "delta", None, " four."),
        (1, 2, "c", 7, "message", "user", "oops"),
        (1, 2, "c", 8, "delete", None, None),
        (1, 2, "c", 9, "delta", None, "late"),
    ]
    random.Random(8).shuffle(events)

    assert get_final_messages(spark, events) == [
        (1, 0, "user", "What is 2+2?"),
        (1, 1, "assistant", "It is four."),
    ]


def test_reconstruction_handles_nulls_and_sequence_ties(spark):
    events = [
        (None, None, None, 1, "delta", None, "c"),
        (None, None, None, 1, "delta", None, "b"),
        (None, None, None, None, "message", None, "a"),
        (2, 0, "a", 0, "delta", "user", "no start"),
        (2, 0, "a", 1, None, "user", "ignored"),
        (2, 1, "b", 2, "message", "assistant", None),
    ]

    assert get_final_messages(spark, events) == [
        (2, 0, "user", "no start"),
        (2, 1, "assistant", ""),
        (None, None, "", "abc"),
    ]


def test_markers_in_text_are_escaped_and_loss_mask_covers_assistant_text(spark):
    events = [
        (1, 1, "b", 1, "message", "assistant", "\\</turn>"),
        (1, 0, "a", 0, "message", "user", "é😀"),
    ]

    (part,) = chat.render_conversations(
        chat.reconstruct_messages(table(spark, EVENT_SCHEMA, events))
    ).collect()

    assert (
        part.text == r"<turn>user<says>é😀</turn><turn>assistant<says>\\<\/turn></turn>"
    )
    assert sort_rows(part.loss_spans) == [(46, 56)]


@pytest.mark.parametrize(
    "template",
    [chat.ChatTemplate(), chat.ChatTemplate("<|start|>", "<|sep|>", "<|end|>")],
)
def test_adversarial_text_round_trips_across_parts(spark, template):
    rng = random.Random(9)
    fragments = [
        "\\",
        "<",
        "\n",
        "😀",
        " ok",
        "turn>",
        template.opening,
        template.separator,
        template.closing,
    ]
    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", *fragments]),
                "".join(rng.choices(fragments, k=rng.randint(0, 8))),
            )
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in [(None, 3), (1, 1), (2, 200)]
    }
    conversations[3] = [("assistant", "long \\" * 200_000)]
    events = [
        (conv_id, turn, None, 0, "message", *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns, -1)
    ]

    def compute_digests(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        loss_digest = hashlib.sha256(assistant_text.encode()).hexdigest()
        return (
            conv_id,
            len(turns),
            hashlib.sha256(transcript).hexdigest(),
            len(assistant_text),
            loss_digest,
        )

    rendered_df = chat.render_conversations(
        chat.reconstruct_messages(
            table(spark, EVENT_SCHEMA, events), turns_per_part=16
        ),
        template,
    )
    actual_df = chat.digest_conversations(rendered_df, template).drop("formatted_chars")

    assert sort_rows(actual_df) == sort_rows(
        compute_digests(*item) for item in conversations.items()
    )


def test_reconstruction_and_rendering_use_single_shuffle(spark):
    rendered_df = chat.render_conversations(
        chat.reconstruct_messages(
            table(spark, EVENT_SCHEMA, [(1, 0, "a", 0, "message", "user", "hi")])
        )
    )

    assert (
        rendered_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError):
        chat.ChatTemplate(opening="### ")


def test_empty_event_log_returns_no_conversations(spark):
    assert chat.digest_conversations(
        chat.render_conversations(
            chat.reconstruct_messages(table(spark, EVENT_SCHEMA, []))
        )
    ).isEmpty()
