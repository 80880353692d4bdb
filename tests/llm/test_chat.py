"""Tests for chat layout normalization and template round trips. All chats are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import lit

from aisleflow.llm.chat import RESERVED_TOKENS, ChatTemplate, audit_chats, format_chats
from aisleflow.llm.layouts import LAYOUTS, Layout, Turn, with_canonical_turns
from tests.llm.corpora import collect_sorted_by_id, table

CHAT_TURNS = [("user", "Q\n\nmore"), ("assistant", "A")]
RECORDS = {
    "messages": {
        "messages": [
            {
                "role": "user",
                "content": [{"type": "text", "text": "Q\n"}, {"text": "\nmore"}],
            },
            {"role": "assistant", "content": "A"},
        ]
    },
    "conversations": {
        "conversations": [
            {"from": "human", "value": "Q\n\nmore"},
            {"from": "gpt", "value": "A"},
        ]
    },
    "contents": {
        "contents": [
            {"role": role, "parts": [{"text": text}]} for role, text in CHAT_TURNS
        ]
    },
    "dialog": {
        "dialog": {
            "turns": [{"speaker": role, "utterance": text} for role, text in CHAT_TURNS]
        }
    },
    "instruction_output": {"instruction": "Q", "input": "more", "output": "A"},
    "instruction_response": {"instruction": "Q", "context": "more", "response": "A"},
    "prompt_completion": {"prompt": "Q\n\nmore", "completion": "A", "meta": {"id": 1}},
    "prompt_response": {"prompt": "Q\n\nmore", "response": "A", "system": None},
    "preference": {"prompt": "Q\n\nmore", "chosen": "A", "rejected": "B"},
    "question_answer": {"question": "Q", "context": "more", "answer": "A"},
}


def make_records_df(spark, records):
    return table(spark, "doc_id long, record string", enumerate(records))


def messages(turns):
    return json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )


def test_all_layouts_normalize_to_same_turns(spark):
    converted_df = with_canonical_turns(
        make_records_df(spark, map(json.dumps, RECORDS.values()))
    )
    assert collect_sorted_by_id(converted_df, "layout", "turns") == [
        (layout.name, CHAT_TURNS) for layout in LAYOUTS
    ]


def test_fingerprints_depend_only_on_json_paths(spark):
    records = ['{"a": 1, "b": [{"c": 2}]}', '{"b": [{"c": "x"}, {"c": null}], "a": ""}']
    records += ['{"a": 1, "b": {"c": 2}}']
    custom_layouts = [Layout("custom", (Turn("assistant", ("b.c",)),))]
    converted_df = with_canonical_turns(
        make_records_df(spark, records), layouts=custom_layouts
    )
    rows = collect_sorted_by_id(converted_df, "fingerprint", "turns")
    assert rows[0] == rows[1] and rows[0][0] != rows[2][0]
    assert (rows[0][1], rows[2][1]) == (None, [("assistant", "2")])


def test_handles_malformed_and_edge_case_records(spark):
    malformed = [None, "", "{cut", "[" * 100_000]
    long_text = "word " * 400_000
    parseable = [
        messages([(None, None)]),
        messages([("user", "\ud800"), ("assistant", long_text)]),
    ]
    records_df = make_records_df(spark, [*malformed, "[1]", *parseable, parseable[0]])
    records_df = records_df.withColumns(
        dict.fromkeys(["text", "turns", "formatted"], lit("other"))
    )
    rows = collect_sorted_by_id(
        format_chats(records_df), "fingerprint", "turns", "formatted", "text"
    )
    assert rows[:4] == [(None, None, None, "other")] * 4
    assert rows[4][0] and rows[4][1:3] == (None, None)
    assert (
        rows[5][1:3] == ([("", "")], "<|im_start|>\n<|im_end|>\n")
        and rows[7] == rows[5]
    )
    assert rows[6][1] == [("user", "?"), ("assistant", long_text)]
    assert format_chats(make_records_df(spark, [])).collect() == []


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[INST]", "</s>")])
def test_adversarial_turns_round_trip_without_control_token_injection(template):
    rng = random.Random(0)
    fragments = [
        *RESERVED_TOKENS,
        "<|im_start|>",
        "<|im_end|>",
        "<|im_",
        "end|>",
        "&#60;",
        *"&#;<[\né😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    for _ in range(500):
        turns = [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(3)
        ]
        formatted, spans = template.render(turns)
        assert template.parse(formatted) == turns
        markers = (template.opening, template.closing)
        assert all(
            formatted.count(token) == 3 * (token in markers)
            for token in (*RESERVED_TOKENS, *markers)
        )
        loss_span_texts = [
            template.unescape(formatted[start:end]) for start, end in spans
        ]
        assert loss_span_texts == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize(
    "markers", [("### Human", "</s>"), ("<a>", "<<>><<"), ("", "</s>")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_audit_concatenates_conversation_parts_in_order(spark):
    turns = [("user", "</s>"), ("assistant", "é [INST]"), ("assistant", "end")]
    rows = [
        (1, None, messages(turns[2:])),
        (1, 4, messages(turns[:2])),
        (None, 0, None),
    ]
    formatted_df = format_chats(
        table(spark, "conv_id long, part int, record string", rows)
    )
    audits = {row.conv_id: row for row in audit_chats(formatted_df).collect()}
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, "é [INST]end")
    ]
    assert audits[1] == (
        1,
        3,
        digests[0],
        11,
        digests[1],
        len(ChatTemplate().render(turns)[0]),
    )
    assert audits[None].n_turns == 0
