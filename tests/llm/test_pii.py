"""Tests for CRF inference (checked against brute-force enumeration) and PII span detection.

All names, addresses and numbers here are synthetic test data.
"""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from aisleflow.llm import crf
from aisleflow.llm.pii import PATTERN_KINDS, find_pii, redact_pii, train_pii_tagger
from aisleflow.llm.pii_examples import LABELLED_SCHEMA, generate_labelled_examples
from aisleflow.llm.pii_patterns import pattern_spans
from aisleflow.llm.queries import personal_data
from aisleflow.llm.recipe import pii_tagger
from tests.llm.corpora import (
    collect_sorted_by_id,
    generate_low_quality_text,
    make_text_df,
    generate_prose,
    table,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def is_valid_match(kind, matched_text):
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii_tagger(spark)


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = [3, 1, 5, 2]
    emissions = rng.normal(size=(sum(lengths), 3))
    transitions = rng.normal(size=(3, 3))
    start_mask = np.concatenate([np.arange(length) == 0 for length in lengths])
    best_tags = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(seq_emissions)))
        path_edges = [list(pairwise((0, *path, 0))) for path in paths]
        weights = np.exp(
            [seq_emissions[range(len(seq_emissions)), path].sum() for path in paths]
        )
        weights *= np.exp(
            [sum(transitions[edge] for edge in edges) for edges in path_edges]
        )
        best_tags += paths[weights.argmax()]
        marginals.append(
            np.tensordot(weights / weights.sum(), np.eye(3)[np.array(paths)], 1)
        )
        for edges, prob in zip(path_edges, weights / weights.sum()):
            np.add.at(transition_counts, tuple(zip(*edges)), prob)
    assert crf.viterbi(emissions, transitions, start_mask).tolist() == best_tags
    actual = crf.forward_backward(emissions, transitions, start_mask)
    assert np.allclose(actual[0], np.vstack(marginals)) and np.allclose(
        actual[1], transition_counts
    )


def test_tagger_matches_full_viterbi_decoding_on_held_out_examples(spark, tagger):
    rows = generate_labelled_examples(spark, rows=600, seed=1).collect()
    tokens = tagger.tokenizer([row.text for row in rows])
    viterbi_tags = crf.viterbi(
        tagger.crf.emissions(tokens.features), tagger.crf.transitions, tokens.opens
    )
    assert (tagger.crf.decode(tokens.features, tokens.opens) == viterbi_tags).all()
    predicted_spans = tagger.tagged_spans([row.text for row in rows])
    assert (
        np.mean([spans == row.spans for spans, row in zip(predicted_spans, rows)])
        > 0.97
    )


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@.-+_ ()é",
        "a",
        "b.c",
        "1",
        "25",
        "0255",
        "256",
        "1.2",
        "+1",
        "4111 1111 ",
        "1" * 8,
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(5_000)]
    expected = list(map(plain_spans, texts))
    assert list(map(pattern_spans, texts)) == expected
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)


def test_long_repetitive_inputs_take_linear_time(tagger):
    texts = [
        "a" * 1_000_000 + "@",
        "1" * 500_000,
        "1 " * 20_000,
        "0" * 9_000 + "1.2.3.4",
    ]
    assert [[span[0] for span in spans] for spans in tagger.spans(texts)] == [
        [],
        [],
        [],
        ["ip"],
    ]


def test_redacts_pattern_matches_and_contextual_pii(spark, tagger):
    cases = {
        "😀 Write to jo.doe@example.org, or 10.0.0.1.": "😀 Write to [EMAIL], or [IP].",
        "pay 4111 1111 1111 1111 or ring +44 20 7946 0000 now": "pay [CARD] or ring [PHONE] now",
        "ask Mrs. Quill at 12 Fable Street, tel: 555-0142": (
            "ask Mrs. [PERSON] at [ADDRESS], tel: [PHONE]"
        ),
        "it is 000-12-3456\nand (202) 555-0100 too": "it is [SSN]\nand [PHONE] too",
        "mail 1.2.3.4@example.org today": "mail [EMAIL] today",
    }
    clean_texts = [
        None,
        "",
        "In 1999 the New Company sold 4111 1111 1111 1112 units at 999.1.2.3 each.",
    ]
    clean_texts += [
        generate_prose(0, 50_000).title(),
        generate_low_quality_text(0, 99),
        generate_low_quality_text(1, 99),
        generate_low_quality_text(2, 99).title(),
    ]
    clean_texts += ["Nd, " * 200, "under the GNU General Public License, version 3."]
    redacted_df = redact_pii(make_text_df(spark, [*cases, *clean_texts]), tagger)
    assert collect_sorted_by_id(redacted_df, "text") == [*cases.values(), *clean_texts]


def test_corpus_report_includes_all_pattern_spans_and_few_extras(
    spark, corpus, corpus_texts
):
    report_df = personal_data(spark, corpus)
    docs_with_extra_spans = 0
    for text, row in zip(
        corpus_texts,
        collect_sorted_by_id(report_df, *report_df.columns[1:]),
        strict=True,
    ):
        spans = plain_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        assert row[:5] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row[5].split(","))
        docs_with_extra_spans += row[5] != ",".join(serialized_spans)
    assert docs_with_extra_spans <= 2


def test_training_learns_custom_pii_kinds_and_tolerates_malformed_rows(spark):
    badge_spans = [{"kind": "badge", "start": 5, "end": 12}]
    rows = [("show AB-1234 here", badge_spans), ("show 1234 or AB here", None)] * 5
    rows += [
        (None, badge_spans),
        ("", badge_spans),
        ("x", [None, {"kind": None, "start": 0, "end": 1}]),
    ]
    labelled_df = table(spark, LABELLED_SCHEMA, rows)
    docs_df = make_text_df(spark, ["the XY-9876 door"])
    assert collect_sorted_by_id(
        find_pii(docs_df, train_pii_tagger(labelled_df)), "pii_spans"
    ) == [[("badge", 4, 11, True)]]
    untrained_tagger = train_pii_tagger(table(spark, LABELLED_SCHEMA, []))
    assert untrained_tagger.spans(["XY-9876 a@b.c"]) == [[("email", 8, 13, False)]]
    with pytest.raises(ValueError, match="more than 10 bytes"):
        train_pii_tagger(labelled_df, max_bytes=10)
