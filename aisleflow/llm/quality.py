"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and within-word character 3- to 5-grams are hashed to rows of an embedding
table. A document is represented by its mean embedding, with each feature type weighted equally so
that the more numerous n-grams don't dominate the words. A softmax layer classifies it as good or
bad. The embeddings and softmax layer are trained jointly by stochastic gradient descent (SGD) on a
bounded sample.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from aisleflow.llm.arrays import (
    SPACE,
    SpanHasher,
    SparseRows,
    to_code_points,
    hash_ngrams,
    offsets_to_segment_ids,
    mix_hashes,
    softmax,
    sum_segments,
)
from aisleflow.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    decode_utf8,
    is_oversized_text,
    apply_text_udf,
    iter_word_slices,
)
from aisleflow.llm.documents import collect_training_sample
from aisleflow.sources.scratch import materialize

MIN_QUALITY_SCORE = 0.3
# Each feature type has its own range of hash buckets in the embedding table.
BUCKET_BITS = 16
SHORTEST_NGRAM, LONGEST_NGRAM = 3, 5
NUM_FEATURE_TYPES = LONGEST_NGRAM - SHORTEST_NGRAM + 3
BAD, GOOD = CLASSES = (0, 1)

_CONTROLS_AS_SPACES = bytes(max(byte, SPACE) for byte in range(256))


@dataclass(frozen=True)
class SgdConfig:
    """SGD hyperparameters. Each step uses one document; the learning rate decays linearly to 0."""

    dimensions: int = 8
    steps: int = 12_000
    rate: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """The embedding table and softmax layer. Model size is independent of corpus size."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _extract_features(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the hash buckets of all texts and per-text offsets into them."""
    code_points, offsets = to_code_points(texts, " ", " ")
    code_points = np.maximum(code_points, SPACE)
    non_space = code_points != SPACE
    within_word = non_space[1:]
    for size, hashes in hash_ngrams(code_points, LONGEST_NGRAM):
        if size > 2:
            within_word = within_word[:-1] & non_space[size - 2 : -1]
        if size >= SHORTEST_NGRAM:
            positions = np.flatnonzero(within_word)
            yield hashes[positions] >> (32 - BUCKET_BITS), np.searchsorted(
                positions, offsets
            )

    starts, ends = (
        (np.flatnonzero(non_space[1:] != non_space[:-1]) + 1).reshape(-1, 2).T
    )
    words = SpanHasher(code_points)(starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    prev_words = np.roll(words, 1)
    prev_words[word_offsets[word_offsets < len(words)]] = 0
    # All repeated-word bigrams share one bucket, so repetition is detected even for unseen words.
    bigrams = np.where(
        words == prev_words, 0, mix_hashes(mix_hashes(prev_words) + words)
    )
    for hashes in (words, bigrams):
        yield (hashes >> (64 - BUCKET_BITS)).astype(np.uint32), word_offsets


def _compute_feature_weights(texts: Sequence[str]) -> list[tuple[np.ndarray, ...]]:
    """Return each text's distinct embedding indices and their weights in its mean embedding."""
    features_by_text = [[] for _ in texts]
    for type_idx, (buckets, offsets) in enumerate(_extract_features(texts)):
        flat_indices = (
            offsets_to_segment_ids(offsets, np.uint32) << BUCKET_BITS | buckets
        )
        count_matrix = SparseRows.counting(flat_indices, len(texts), BUCKET_BITS)
        for features, (indices, counts) in zip(features_by_text, count_matrix.rows()):
            features.append(
                (
                    indices + (type_idx << BUCKET_BITS),
                    counts / (NUM_FEATURE_TYPES * counts.sum()),
                )
            )
    return [tuple(map(np.concatenate, zip(*features))) for features in features_by_text]


def _fit_sgd(
    examples: Sequence[tuple], labels: np.ndarray, config: SgdConfig
) -> QualityModel:
    rng = np.random.default_rng(0)
    embeddings = np.zeros(
        (NUM_FEATURE_TYPES << BUCKET_BITS, config.dimensions), np.float32
    )
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, len(CLASSES)))
    # Fix the bias at the class priors, so a text with no known features is scored at the prior.
    bias = np.log(np.bincount(labels, minlength=len(CLASSES)) + 1.0)
    nonempty_idx = [idx for idx, (buckets, _) in enumerate(examples) if len(buckets)]
    for step, idx in enumerate(
        rng.choice(nonempty_idx, config.steps) if nonempty_idx else []
    ):
        buckets, weights = examples[idx]
        vectors = embeddings.take(buckets, 0)
        mean = weights @ vectors
        error = softmax(mean @ output + bias)
        error[labels[idx]] -= 1
        error *= config.rate * (1 - step / config.steps)
        # Scale the update so the mean embedding moves as far for long, varied texts as short ones.
        update = (output @ error / (weights @ weights)).astype(np.float32)
        embeddings[buckets] = vectors - np.outer(weights, update)
        output -= np.outer(mean, error)
    return QualityModel(embeddings, output, bias)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 6_000,
    max_bytes: int = 10 << 20,
    config: SgdConfig = SgdConfig(),
) -> QualityModel:
    """Train on the documents that ``labels`` marks as good (1) or bad (0), joined on ``doc_id``.

    Training uses at most ``max_rows`` distinct, untruncated texts totalling at most ``max_bytes``.
    Labels that are null, have any other value or match no document are ignored. A text with both
    labels is an example of each class. With no examples, every score is 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("label").isin(*CLASSES))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .distinct()
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_rows)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = collect_training_sample(
        materialize(labelled.select("text", "label")), max_rows, max_bytes
    )
    examples = [
        row
        for chunk in iter_chunks(sample["text"])
        for row in _compute_feature_weights(decode_utf8(chunk))
    ]
    return _fit_sgd(examples, sample["label"].to_numpy(), config)


def _sum_logits(texts: list[bytes], logit_tables: np.ndarray) -> np.ndarray:
    """Return per-class logit sums followed by the feature count, for each feature type and text."""
    totals = []
    for type_idx, (buckets, offsets) in enumerate(
        _extract_features(decode_utf8(texts))
    ):
        logits = [
            sum_segments(table.take(buckets), offsets)
            for table in logit_tables[:, type_idx]
        ]
        totals.append([*logits, np.diff(offsets)])
    return np.array(totals)


def _sum_logits_in_slices(
    text: bytes, logit_tables: np.ndarray, slice_size: int
) -> np.ndarray:
    slices = iter_word_slices(text.translate(_CONTROLS_AS_SPACES), 1, slice_size)
    totals = _sum_logits([next(slices)], logit_tables)
    for part in slices:
        # Subtract the overlapping first word: it was already counted and only completes a bigram.
        totals += _sum_logits([part], logit_tables) - _sum_logits(
            [part.partition(b" ")[0]], logit_tables
        )
    return totals


def make_chunk_scorer(
    model: QualityModel, slice_size: int = CHUNK_BYTES
) -> Callable[[list[bytes]], np.ndarray]:
    """Return a function that computes the probability that each text in a chunk is good."""
    # The output layer is linear, so apply it once to the embedding table rather than per document.
    logit_tables = (model.embeddings @ model.output).T.astype(np.float32, order="C")
    logit_tables, bias = (
        logit_tables.reshape(len(CLASSES), NUM_FEATURE_TYPES, -1),
        model.bias,
    )

    def score(texts: list[bytes]) -> np.ndarray:
        if is_oversized_text(texts, slice_size):
            totals = _sum_logits_in_slices(texts[0], logit_tables, slice_size)
        else:
            totals = _sum_logits(texts, logit_tables)
        logits = (totals[:, :-1] / np.maximum(totals[:, -1:], 1)).mean(0)
        return softmax(logits.T + bias)[:, GOOD]

    return score


def _score(model: QualityModel) -> Column:
    return apply_text_udf(make_chunk_scorer(model), pa.float64())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the predicted probability that the full ``text`` is good.

    Null or blank text gets the class prior from the training set. No shuffle is required.
    """
    return documents.withColumn("quality_score", _score(model))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``min_score``, adding no columns."""
    return documents.filter(_score(model) >= min_score)
