"""Language identification by sparse multinomial logistic regression.

Each text is encoded as an L2-normalised TF-IDF vector of hashed, lower-cased character 1- to
3-grams. Document frequencies are counted over all labelled rows. The weights are fitted on a
bounded sample by follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al.,
2013), which leaves most of them at zero. Scores are calibrated by temperature scaling on held-out
rows (Guo et al., 2017).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aisleflow.llm.arrays import (
    SparseRows,
    to_code_points,
    hash_ngrams,
    offsets_to_segment_ids,
    softmax,
    sum_segments,
)
from aisleflow.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    decode_utf8,
    is_oversized_text,
    apply_text_udf,
    encode_utf8,
)
from aisleflow.llm.documents import count_rows_by_class, collect_training_sample

UNDETERMINED = "und"
BUCKET_BITS = 18
MAX_NGRAM_LENGTH = 3
MAX_LANGUAGES = 256
CALIBRATION_STRIDE = 5

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters, including the learning rate's scale and offset and the penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    batch_rows: int = 16

    def weights(self, linear_term: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the penalised sum of all linearised losses so far."""
        thresholded = np.sign(linear_term) * np.maximum(
            np.abs(linear_term) - self.l1, 0
        )
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def fit(
        self, examples: Sequence[Example], labels: np.ndarray, class_count: int
    ) -> np.ndarray:
        """Train with mini-batch FTRL and return the weights, indexed by class and hash bucket."""
        linear_term, grad_sq_sum = np.zeros(
            (2, 1 << BUCKET_BITS, class_count), np.float32
        )
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            order = rng.permutation(len(examples))
            for start in range(0, len(order), self.batch_rows):
                batch = order[start : start + self.batch_rows]
                active_buckets, features = _to_dense_matrix(
                    [examples[index] for index in batch]
                )
                prev_sq_sum = grad_sq_sum[active_buckets]
                weights = self.weights(linear_term[active_buckets], prev_sq_sum)
                errors = softmax(features @ weights)
                errors[np.arange(len(batch)), labels[batch]] -= 1
                gradient = features.T @ errors
                grad_sq_sum[active_buckets] = new_sq_sum = prev_sq_sum + gradient**2
                linear_term[active_buckets] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum))
                    / self.alpha
                    * weights
                )
        return np.ascontiguousarray(self.weights(linear_term, grad_sq_sum).T)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its size depends on the number of languages, not on the corpus."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the most likely language and its probability for each text in a chunk."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        probs = softmax(
            _compute_tf_idf(texts, self.idf).scores(self.weights) / self.temperature
        )
        return [
            (
                (self.languages[best_index], prob)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best_index, prob in zip(texts, probs.argmax(1), probs.max(1))
        ]


def _count_ngrams_in_slices(text: str, slice_size: int) -> SparseRows:
    """Count one text's n-grams into a sparse row. Each is counted in the slice where it starts."""
    padded = f" {text.lower()} "
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for start in range(0, len(padded), slice_size):
        code_points, _ = to_code_points(
            [padded[start : start + slice_size + MAX_NGRAM_LENGTH - 1]], "", ""
        )
        for _, hashes in hash_ngrams(code_points, MAX_NGRAM_LENGTH):
            np.add.at(counts, hashes[:slice_size] >> (32 - BUCKET_BITS), 1)
    active_buckets = np.flatnonzero(counts).astype(np.uint32)
    return SparseRows(
        np.array([0, len(active_buckets)]),
        active_buckets,
        counts[active_buckets].astype(np.float32),
    )


def count_ngrams(texts: Sequence[str], slice_size: int = CHUNK_BYTES) -> SparseRows:
    """Count the n-grams per hash bucket for each text in a chunk."""
    if is_oversized_text(texts, slice_size):
        return _count_ngrams_in_slices(texts[0], slice_size)
    code_points, offsets = to_code_points([text.lower() for text in texts], " ", " ")
    row_keys = offsets_to_segment_ids(offsets, np.uint32) << BUCKET_BITS
    cell_keys = []
    for ngram_length, hashes in hash_ngrams(code_points, MAX_NGRAM_LENGTH):
        end_row_keys = row_keys[ngram_length - 1 :]
        cell_keys.append(
            (end_row_keys | hashes >> (32 - BUCKET_BITS))[
                end_row_keys == row_keys[: len(end_row_keys)]
            ]
        )
    return SparseRows.counting(np.concatenate(cell_keys), len(texts), BUCKET_BITS)


def _compute_tf_idf(texts: Sequence[str], idf: np.ndarray) -> SparseRows:
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf.take(counts.columns)
    norms = np.sqrt(sum_segments(values * values, counts.offsets)).astype(np.float32)
    return replace(counts, values=values / norms.repeat(np.diff(counts.offsets)))


def _to_dense_matrix(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the examples' active buckets and a dense feature matrix over only those buckets."""
    buckets, values = zip(*examples)
    active_buckets, columns = np.unique(np.concatenate(buckets), return_inverse=True)
    matrix = np.zeros((len(examples), len(active_buckets)), np.float32)
    rows = np.arange(len(examples)).repeat([len(row) for row in buckets])
    matrix[rows, columns] = np.concatenate(values)
    return active_buckets, matrix


def _compute_idf(labelled_df: DataFrame, row_count: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                np.add.at(doc_counts, count_ngrams(decode_utf8(chunk)).columns, 1)
        active_buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"bucket": active_buckets, "texts": doc_counts[active_buckets]}
        )

    partial_counts_df = labelled_df.select(encode_utf8().alias("text")).mapInArrow(
        count_doc_frequencies, "bucket long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequencies = np.zeros(1 << BUCKET_BITS)
    doc_frequencies[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + row_count) / (1 + doc_frequencies))).astype(np.float32)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy, or 1 if there are no rows.

    Label smoothing adds a uniform prior weighted as half a row, so a perfectly classified sample
    can't drive the temperature to 0.
    """
    if not len(labels):
        return 1.0
    row_count, class_count = logits.shape
    targets = (row_count * np.eye(class_count)[labels] + 0.5 / class_count) / (
        row_count + 0.5
    )
    low, high = 0.01, 100.0
    while high / low > 1.001:
        middle = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high


def train_language_model(
    labelled_df: DataFrame,
    label_col: str = "lang",
    max_rows: int = 8_000,
    max_bytes: int = 12 << 20,
    optimiser: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a language classifier on the rows where ``text`` and ``label_col`` are not null.

    The weights are fitted on at most ``max_rows`` distinct, untruncated texts totalling at most
    ``max_bytes``, balanced across languages. Every fifth sampled text of each language is held out
    for temperature calibration.
    """
    valid_df = labelled_df.select(
        "text", col(label_col).cast("string").alias("label")
    ).dropna()
    class_counts = count_rows_by_class(valid_df, MAX_LANGUAGES)
    idf = _compute_idf(valid_df, sum(class_counts.values()))
    sample = collect_training_sample(
        valid_df, max_rows, max_bytes, balance=class_counts
    )
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    chunk_vectors = [
        _compute_tf_idf(decode_utf8(chunk), idf)
        for chunk in iter_chunks(sample["text"])
    ]
    examples = [row for vectors in chunk_vectors for row in vectors.rows()]

    is_holdout = np.zeros(len(labels), bool)
    for language in range(len(languages)):
        row_indices = np.flatnonzero(labels == language)
        is_holdout[row_indices[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]] = True
    train_set, holdout_set = (
        [examples[row] for row in np.flatnonzero(mask)]
        for mask in (~is_holdout, is_holdout)
    )
    weights = optimiser.fit(train_set, labels[~is_holdout], len(languages))
    logits = np.array([weights[:, buckets] @ values for buckets, values in holdout_set])
    return LanguageModel(
        tuple(languages), idf, weights, fit_temperature(logits, labels[is_holdout])
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``lang_score``, using the full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    had no training rows. Ties are broken by language name, ascending. No shuffle is needed.
    """
    return_type = pa.struct({"language": pa.string(), "score": pa.float64()})
    prediction = apply_text_udf(
        lambda texts: model.predict(decode_utf8(texts)), return_type
    )
    return documents.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )
