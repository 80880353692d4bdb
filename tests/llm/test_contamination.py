"""Tests comparing Wu-Manber search and contamination detection with brute-force references."""

import random
import re

import numpy as np
import pytest

from aisleflow.llm.arrays import lengths_to_offsets
from aisleflow.llm.contamination import (
    SHARD_BYTES,
    drop_contaminated,
    find_contamination,
)
from aisleflow.llm.wu_manber import PatternSearch
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_text_df,
    get_physical_plan,
    generate_prose,
    table,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize(item)
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(matched_positions),
        ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("alphabet", [1, 2, 26])
def test_search_finds_every_occurrence(alphabet):
    rng = random.Random(alphabet)
    text = bytes(rng.choices(range(alphabet), k=3_000))
    starts = [0, *rng.sample(range(2_700), 40)]
    patterns = [
        text[start : start + rng.choice([1, 3, 9, 20, 33, 290])] for start in starts
    ]
    patterns += [text[-40:], b"\xff" * 12, b"\xff" + text[:300]]
    offsets = lengths_to_offsets([len(pattern) for pattern in patterns])
    matches = PatternSearch(b"".join(patterns), offsets[:-1], offsets[1:]).find(text)
    assert sorted(matches.tolist()) == [
        [pattern_id, start, start + len(pattern)]
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if text.startswith(pattern, start)
    ]


def test_search_without_patterns_or_text():
    empty_offsets = np.zeros(0, np.int64)
    assert not len(PatternSearch(b"", empty_offsets, empty_offsets).find(b"text"))
    assert not len(PatternSearch(b"abc", np.array([0]), np.array([3])).find(b""))


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 250])
def test_contamination_matches_brute_force_regardless_of_shard_size(spark, shard_bytes):
    item = generate_prose(0, 30)
    words = generate_prose(0, 30).split()
    items = [(10, item), (9, item), (2, "Short, É item"), (2, "q")]
    items += [(None, "no id"), (3, "?"), (4, None)]
    texts = [
        *[
            item.upper(),
            "_".join(words[:13]),
            " ".join(words[:12]),
            " ".join(words[12:24]),
        ],
        *[f"{' '.join(words[:13])} {'pad ' * size}" for size in (247, 248)],
        *[
            "short É item",
            "short é item",
            "shorter É item",
            "q q-q",
            "NO ID",
            None,
            "",
            "...",
        ],
        f"{generate_prose(1, 60_000)} {item} q",
    ]
    docs = make_text_df(spark, texts)
    benchmark_df = table(spark, "item_id long, text string", items)
    expected = [brute_force_contamination(text, items) for text in texts]
    result_df = find_contamination(docs, benchmark_df, shard_bytes=shard_bytes)
    assert (
        collect_sorted_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    clean_df = drop_contaminated(docs, benchmark_df, shard_bytes=shard_bytes)
    assert collect_sorted_by_id(clean_df, "text") == [
        text for text, row in zip(texts, expected) if not row[-1]
    ]


def test_empty_benchmark_keeps_all_rows_in_one_pass_without_shuffle(spark):
    clean_df = drop_contaminated(
        make_text_df(spark, ["some text"]), make_text_df(spark, [], "item_id")
    )
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    assert clean_df.count() == 1
