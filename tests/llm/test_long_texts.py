"""Tests that chunking long texts preserves results and bounds memory usage.

All texts, including the PII they contain, are synthetic.
"""

import random
import tracemalloc

import numpy as np
import pytest

from aisleflow.llm import quality
from aisleflow.llm.batches import CHUNK_BYTES
from aisleflow.llm.language import count_ngrams
from aisleflow.llm.pii_examples import generate_labelled_examples
from aisleflow.llm.recipe import pii_tagger
from aisleflow.llm.repeats import remove_repeats
from aisleflow.llm.simhash import fingerprints
from tests.llm.corpora import collect_sorted_by_id, make_text_df, generate_prose
from tests.llm.test_repeats import brute_force_repeats

SIZES = [1, 2, 7, 60, 500]
TEXT_FRAGMENTS = [
    "a",
    "a",
    "Bc",
    "é",
    "İ",
    "ΟΣ",
    "😀",
    " ",
    " ",
    "   ",
    "\n",
    "\t",
    "\0",
    "x" * 70,
]
TEXTS = [
    *[
        "".join(random.Random(count).choices(TEXT_FRAGMENTS, k=count))
        for count in range(0, 200, 9)
    ],
    *[
        " " * 90,
        "x" * 90,
        f"one{' ' * 90}two  three",
        "same " * 40,
        generate_prose(0, 200, "fr"),
    ],
]


@pytest.fixture(scope="module")
def model() -> quality.QualityModel:
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(quality.NUM_FEATURE_TYPES << quality.BUCKET_BITS, 2))
    return quality.QualityModel(embeddings, rng.normal(size=(2, 2)), np.zeros(2))


@pytest.fixture(scope="module")
def tagger(spark):
    return pii_tagger(spark)


@pytest.mark.parametrize("size", SIZES)
@pytest.mark.parametrize("shingle_words", [1, 4])
def test_chunking_preserves_fingerprints(size, shingle_words):
    texts = [text.encode() for text in TEXTS]
    chunked = [fingerprints([text], shingle_words, size)[0] for text in texts]
    assert chunked == fingerprints(texts, shingle_words).tolist()


@pytest.mark.parametrize("size", SIZES)
def test_chunking_preserves_quality_scores(model, size):
    texts = [text.encode() for text in TEXTS]
    scorer = quality.make_chunk_scorer(model, size)
    expected = quality.make_chunk_scorer(model)(texts)
    assert [scorer([text])[0] for text in texts] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("size", SIZES)
def test_chunking_preserves_ngram_counts(size):
    for text, expected in zip(TEXTS, count_ngrams(TEXTS).rows()):
        np.testing.assert_array_equal(count_ngrams([text], size).rows()[0], expected)


@pytest.mark.parametrize("joint", [" ", "\n", " ... -- "])
def test_chunking_preserves_pii_spans(spark, tagger, joint):
    pii_text = joint.join(
        row.text for row in generate_labelled_examples(spark, 120, seed=5).collect()
    )
    expected = tagger.tagged_spans([pii_text, *TEXTS])
    assert len(expected[0]) > 40
    for size in SIZES:
        assert [
            tagger.tagged_spans([text], size)[0] for text in (pii_text, *TEXTS)
        ] == expected


def test_finds_repeats_across_chunk_boundaries(spark):
    rng = random.Random(0)
    first, second = (rng.randbytes(CHUNK_BYTES // 2 + 200).hex() for _ in range(2))
    starts = [CHUNK_BYTES + offset for offset in (-100, -99, -1, 0)]
    spliced_text = second[: CHUNK_BYTES - 50] + first[:100] + second[CHUNK_BYTES:]
    texts = [first, *[first[start : start + 100] for start in starts], spliced_text]
    result_df = remove_repeats(make_text_df(spark, texts))
    assert collect_sorted_by_id(
        result_df, "removed_spans", "kept_bytes"
    ) == brute_force_repeats(texts, 100)


@pytest.mark.parametrize(
    "operator", ["fingerprint", "quality", "language", "personal_data"]
)
def test_peak_memory_growth_is_bounded_relative_to_text_size(model, tagger, operator):
    run_operator = {
        "fingerprint": lambda text: fingerprints([text.encode()], 4),
        "quality": lambda text: quality.make_chunk_scorer(model)([text.encode()]),
        "language": lambda text: count_ngrams([text]),
        "personal_data": lambda text: tagger.spans([text]),
    }[operator]

    def measure_peak_bytes(text: str) -> int:
        tracemalloc.start()
        try:
            run_operator(text)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    base_text = f"{generate_prose(0, 1_000)} " * 100
    assert measure_peak_bytes(base_text * 3) - measure_peak_bytes(base_text) < 4 * len(
        base_text * 2
    )
