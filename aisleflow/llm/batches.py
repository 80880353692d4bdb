"""Helpers for processing Arrow batches with NumPy in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

from aisleflow.llm.arrays import lengths_to_offsets, find_runs

# Intermediate arrays can be up to 100x the size of the input text and should fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# A text's index within its chunk fits into 12 bits.
CHUNK_TEXTS = 1 << 12


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def decode_utf8(texts: Iterable[bytes]) -> list[str]:
    """Decode UTF-8 texts, substituting the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in texts]


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Yield whole texts in order, in chunks of up to ``max_bytes``. Larger texts get their own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + CHUNK_TEXTS)
        yield texts[start:end].to_pylist()
        start = end


def is_oversized_text(chunk: Sequence[bytes | str], max_length: int) -> bool:
    """Return whether the chunk is a single text that exceeds ``max_length`` and needs slicing."""
    return len(chunk) == 1 and len(chunk[0]) > max_length


def iter_word_slices(text: bytes, overlap: int, slice_bytes: int) -> Iterator[bytes]:
    """Split a text at spaces into one or more slices of about ``slice_bytes`` bytes.

    Each subsequent slice repeats the previous ``overlap`` words and adds at least one new word.
    """
    words, start, has_yielded = [], 0, False
    while start < len(text):
        next_space = text.find(b" ", start + slice_bytes)
        end = len(text) if next_space < 0 else next_space
        words += filter(None, text[start:end].split(b" "))
        start = end
        if len(words) > overlap:
            yield b" ".join(words)
            words = words[len(words) - overlap :]
            has_yielded = True
    if not has_yielded:
        yield b" ".join(words)


def apply_text_udf(
    func: Callable[[list[bytes]], Iterable],
    return_type: pa.DataType,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply an Arrow UDF to a text column. ``func`` takes a chunk and returns one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), return_type)
            for chunk in iter_chunks(texts, chunk_bytes)
        ]
        return pa.concat_arrays([pa.array([], return_type), *results])

    return arrow_udf(process_batch, from_arrow_type(return_type))(encode_utf8(text))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by a numeric key so that no key spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_run_start = int(find_runs(combined[key].to_numpy())[0][-1])
        pending = [combined[last_run_start:]]
        if last_run_start:
            yield combined[:last_run_start]
    yield from pending
