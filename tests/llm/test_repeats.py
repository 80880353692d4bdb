"""Tests that compare suffix arrays and substring deduplication with brute-force references."""

import hashlib
import random
import re

import numpy as np
import pytest

from aisleflow.llm.arrays import lengths_to_offsets
from aisleflow.llm.queries import repeated_passages
from aisleflow.llm.repeats import remove_repeats
from aisleflow.llm.suffix_array import build_suffix_arrays
from tests.llm.corpora import (
    collect_sorted_by_id,
    apply_random_edits,
    make_text_df,
    generate_prose,
    table,
)


def brute_force_repeats(texts, length):
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


@pytest.mark.parametrize("alphabet", [1, 2, 3, 256])
def test_suffix_arrays_match_sorted_suffixes(alphabet):
    rng = random.Random(alphabet)
    texts = [
        bytes(rng.choices(range(alphabet), k=rng.randrange(80))) for _ in range(200)
    ]
    texts += [b"", b"abaababaabaababaababa", b"\xff\x00" * 50, b""]
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = [
        offset + start
        for text, offset in zip(texts, offsets)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_repeated_passages_match_brute_force(spark, corpus, corpus_texts):
    expected = [
        (
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            corpus_texts, brute_force_repeats(corpus_texts, 100)
        )
    ]
    report_df = repeated_passages(spark, corpus)
    assert collect_sorted_by_id(report_df, *report_df.columns[1:]) == expected


def test_handles_frequent_passages_periodic_text_and_boundaries(spark):
    line = generate_prose(1, 40)[:99]
    passage = generate_prose(2, 60)
    long_text = generate_prose(3, 60_000)
    texts = [
        *[
            f"{generate_prose(seed, 15)}{line}{generate_prose(-seed - 500, 15)}"
            for seed in range(10, 130)
        ],
        *[
            f"{generate_prose(seed, 5)} {passage} {generate_prose(seed + 1, 5)}"
            for seed in range(200, 320)
        ],
        *[apply_random_edits(passage, seed, 1) for seed in range(30)],
        *[
            "a" * 100,
            "a" * 101,
            "a" * 5_000,
            "ab" * 400,
            "é" * 80,
            "€" + "é" * 80,
            None,
            "",
        ],
        *[
            "x" * 99,
            "x" * 99,
            long_text[:60],
            long_text[60:120],
            long_text,
            long_text[:-1] + long_text[:150],
        ],
    ]
    result_df = remove_repeats(make_text_df(spark, texts).repartition(5))
    assert collect_sorted_by_id(
        result_df, "removed_spans", "kept_bytes"
    ) == brute_force_repeats(texts, 100)


def test_handles_short_windows_with_small_alphabet_and_group_size(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(200))) for _ in range(60)]
    result_df = remove_repeats(make_text_df(spark, texts), min_bytes=14, group_pieces=2)
    assert collect_sorted_by_id(
        result_df, "removed_spans", "kept_bytes"
    ) == brute_force_repeats(texts, 14)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_prose(0, 50)
    docs_df = table(
        spark, "doc_id long, text string", [(None, text), (7, text), (7, text)]
    )
    retained_sizes = [
        (row.doc_id, len(row.kept_bytes)) for row in remove_repeats(docs_df).collect()
    ]
    assert sorted(retained_sizes, key=str) == [
        (7, len(text)),
        (7, len(text)),
        (None, 0),
    ]
