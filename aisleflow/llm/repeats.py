"""Exact substring deduplication using suffix arrays.

A *window* is a substring of the minimum duplicate length. A suffix array over the whole corpus
would not fit in memory, so windows are partitioned by content to co-locate identical windows:

1. A window's *anchor* is its minimizer: the minimum hash among its shorter substrings (Roberts et
   al., 2004). Consecutive windows with the same anchor form a *chunk*. Only anchors and positions
   are shuffled at first, since a chunk whose anchor occurs once cannot contain a duplicate.
2. The remaining candidate chunks are extracted from their documents and deduplicated before the
   shuffle, keeping the earliest copy. If an anchor still has too many chunks, they are re-chunked
   using longer substrings, down to single windows, so every anchor group stays small.
3. A suffix array is built for each group, making identical windows adjacent. The first occurrence
   is kept. Every other window in the candidate chunks from step 1 is a duplicate.

Hashes are used only to partition the chunks; windows are compared byte for byte.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    inline_outer,
    lit,
    struct,
    substring,
    transform,
    zip_with,
)

from aisleflow.llm.arrays import (
    SpanHasher,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_runs,
    find_segments,
)
from aisleflow.llm.batches import CHUNK_BYTES, iter_chunks, encode_utf8, rebatch_by_key
from aisleflow.llm.documents import (
    KEY_COLUMNS,
    join_by_document_key,
    build_key_columns,
    let,
)
from aisleflow.llm.suffix_array import build_suffix_arrays
from aisleflow.operators.joins import skew_join
from aisleflow.session import settings
from aisleflow.sources.scratch import materialize

MIN_BYTES = 100
WINDOWS_PER_CHUNK = 64
MAX_CHUNKS_PER_GROUP = 48
RECHUNK_FACTOR = 4

_RUN_SCHEMA = "id long, version long, start int, windows int"
_CHUNK_POSITION_SCHEMA = f"{_RUN_SCHEMA}, anchor long, periodic boolean"
_SPANS = "array<struct<start: int, end: int>>"
_LOW_BITS = np.uint64(0xFFFFFFFF)
_STEP_SETTINGS = {
    # Delete a step's shuffle files to free disk space as soon as its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Chunking expands a batch to several times its size, in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def _materialize_step(df: DataFrame) -> DataFrame:
    with settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def _pack_texts(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Return the packed bytes, per-text byte offsets, window starts and per-text window offsets."""
    offsets = lengths_to_offsets([len(text) for text in texts])
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    data = np.frombuffer(b"".join(texts), np.uint8)
    return (
        data,
        offsets,
        concat_ranges(offsets[:-1], counts),
        lengths_to_offsets(counts),
    )


def _compute_minimizers(
    data: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each position and each window's leftmost minimizer position."""
    substring_length = length - width + 1
    hashes = SpanHasher(data)(
        slice(None, -substring_length), slice(substring_length, None)
    )
    minima = hashes & ~_LOW_BITS | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return hashes, (minima & _LOW_BITS).view(np.int64)


def _build_run_columns(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    run_starts: np.ndarray,
    counts: np.ndarray,
):
    """Convert runs of batch-wide window indices to document key and position columns."""
    row_idx = np.searchsorted(offsets, run_starts, "right") - 1
    starts = batch["start"].to_numpy()[row_idx] + run_starts - offsets[row_idx]
    position_cols = {
        "start": starts.astype(np.int32),
        "windows": counts.astype(np.int32),
    }
    return {name: batch[name].take(row_idx) for name in KEY_COLUMNS} | position_cols


def _iter_text_slices(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[pa.RecordBatch, list[bytes], int]]:
    """Yield (rows, text slices, byte offset) tuples. Each window appears in exactly one slice."""
    for texts in iter_chunks(batch["text"]):
        rows = batch[: len(texts)]
        batch = batch[len(texts) :]
        for start in range(0, max(map(len, texts)), CHUNK_BYTES):
            yield rows, [
                text[start : start + CHUNK_BYTES + length - 1] for text in texts
            ], start


def _split_into_chunks(
    batch: pa.RecordBatch, length: int, width: int, with_text: bool
) -> Iterator[pa.RecordBatch]:
    """Split texts at document offset ``start`` into chunks of up to ``width`` windows."""
    for rows, texts, slice_offset in _iter_text_slices(batch, length):
        data, _, windows, offsets = _pack_texts(texts, length)
        if not len(windows):
            continue
        hashes, anchor_positions = _compute_minimizers(data, length, width)
        anchor_positions = anchor_positions[windows]
        anchors = hashes[anchor_positions]
        starts, sizes = find_segments(
            (anchors[1:] != anchors[:-1]) | (np.diff(windows) > 1)
        )
        n_chunks = -(-sizes // width)
        run_offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) * width
        chunk_starts = starts.repeat(n_chunks) + run_offsets
        counts = sizes.repeat(n_chunks) - run_offsets
        counts = np.minimum(counts, width)
        chunks = _build_run_columns(rows, offsets, chunk_starts, counts)
        chunks["start"] += slice_offset
        chunks["anchor"] = anchors[chunk_starts].view(np.int64)
        # A chunk can contain identical windows only if its anchor substring occurs in it twice.
        chunks["periodic"] = (
            anchor_positions[chunk_starts]
            != anchor_positions[chunk_starts + counts - 1]
        )
        if with_text:
            buffer, bounds = data.tobytes(), zip(
                windows[chunk_starts].tolist(), counts.tolist()
            )
            chunks["text"] = [
                buffer[start : start + count + length - 1] for start, count in bounds
            ]
        yield pa.record_batch(chunks)


def _find_candidate_chunks(documents: DataFrame, length: int, width: int) -> DataFrame:
    """Return per-document positions (``pieces``) of chunks whose anchor occurs more than once."""

    def locate_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (
                parts := list(_split_into_chunks(batch, length, width, with_text=False))
            ):
                continue
            chunks = pa.concat_batches(parts)
            anchors = chunks["anchor"].to_numpy()
            order = anchors.argsort()
            run_starts, counts = find_runs(anchors[order])
            # Leave one chunk per anchor and batch unsalted to match across batches. The rest are
            # known candidates, so salt them to avoid skew when a passage appears in every document.
            salt = chunks["version"].to_numpy() + chunks["start"].to_numpy() | 1
            salt[order[run_starts]] = 0
            is_known_candidate = np.ones(len(anchors), bool)
            is_known_candidate[order[run_starts]] = counts > 1
            salted = chunks.append_column("salt", pa.array(salt))
            yield salted.append_column("known", pa.array(is_known_candidate))

    texts = documents.select(
        *build_key_columns(), lit(0).alias("start"), encode_utf8().alias("text")
    )
    anchor_count = F.count("*").over(Window.partitionBy("anchor", "salt"))
    return (
        texts.mapInArrow(
            locate_chunks, f"{_CHUNK_POSITION_SCHEMA}, salt long, known boolean"
        )
        .withColumn("met", anchor_count)
        .filter((col("met") > 1) | col("known") | col("periodic"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            collect_set(struct("start", "windows", "anchor", "periodic")).alias(
                "pieces"
            )
        )
    )


def _attach_chunk_bytes(
    documents: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Return one row per candidate chunk, including its bytes."""

    def extract_chunks(text: Column) -> Column:
        return transform(
            "pieces",
            lambda chunk: chunk.withField(
                "text",
                substring(text, chunk["start"] + 1, chunk["windows"] + length - 1),
            ),
        )

    joined = join_by_document_key(
        documents.select("doc_id", "text"), candidates, "inner"
    )
    with_bytes = joined.select(
        *build_key_columns(), let(encode_utf8(), extract_chunks).alias("pieces")
    )
    return with_bytes.select(*KEY_COLUMNS, inline_outer("pieces"))


def _iter_bounded_groups(
    chunks: DataFrame, length: int, width: int, max_chunks: int
) -> Iterator[DataFrame]:
    """Yield deduplicated chunks at their earliest position, at most ``max_chunks`` per anchor."""
    earliest = F.min(struct(*KEY_COLUMNS, "start")).alias("place")
    deduped = chunks.groupBy("anchor", "periodic", "text").agg(earliest)
    deduped = _materialize_step(deduped.select("anchor", "periodic", "text", "place.*"))
    group_sizes = deduped.groupBy("anchor").count()
    hot_anchors = _materialize_step(
        group_sizes.filter(col("count") > max_chunks).select("anchor")
    )
    if width == 1 or hot_anchors.isEmpty():
        yield deduped
        return
    yield skew_join(deduped, hot_anchors, ["anchor"], "left_anti")
    next_width = max(width // RECHUNK_FACTOR, 1)

    def rechunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _split_into_chunks(batch, length, next_width, with_text=True)

    hot_chunks = skew_join(deduped, hot_anchors, ["anchor"], "left_semi")
    hot_chunks = hot_chunks.mapInArrow(
        rechunk, f"{_CHUNK_POSITION_SCHEMA}, text binary"
    )
    yield from _iter_bounded_groups(hot_chunks, length, next_width, max_chunks)


def _find_first_occurrences(chunks: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of windows that are first occurrences within their anchor group."""
    data, offsets, windows, window_offsets = _pack_texts(
        chunks["text"].to_pylist(), length
    )
    group_starts = find_runs(chunks["anchor"].to_numpy())[0]
    window_ids = np.full(len(data), -1)
    window_ids[windows] = np.arange(len(windows))
    sorted_ids = window_ids[
        build_suffix_arrays(data, np.append(offsets[group_starts], len(data)))
    ]
    sorted_ids = sorted_ids[sorted_ids >= 0]
    strings = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)[
        windows[sorted_ids]
    ]
    starts, sizes = find_segments(strings[1:] != strings[:-1])

    chunk_ids = offsets_to_segment_ids(window_offsets)
    chunk_order = np.lexsort(
        [chunks[name].to_numpy() for name in ("start", "version", "id")]
    )
    sort_keys = chunk_order.argsort()[chunk_ids[sorted_ids]] << 32 | sorted_ids
    earliest_ids = np.sort(np.minimum.reduceat(sort_keys, starts) & 0xFFFFFFFF)
    starts, sizes = find_segments(np.diff(windows[earliest_ids]) > 1)
    return pa.record_batch(
        _build_run_columns(chunks, window_offsets, earliest_ids[starts], sizes)
    )


def _iter_first_occurrences(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunks in rebatch_by_key(batches, "anchor"):
        sizes = find_runs(chunks["anchor"].to_numpy())[1]
        needs_dedup = (sizes > 1).repeat(sizes) | chunks["periodic"].to_numpy(
            zero_copy_only=False
        )
        yield chunks.filter(~needs_dedup).select([*KEY_COLUMNS, "start", "windows"])
        if needs_dedup.any():
            yield _find_first_occurrences(chunks.filter(needs_dedup), length)


def _boundaries_to_spans(boundaries: pa.Array, length: int) -> pa.Array:
    """Convert run boundaries to the byte spans of windows covered by exactly one run."""
    values = boundaries.values.to_numpy()
    offsets = boundaries.offsets.to_numpy()
    spans = []
    for row_start, row_end in zip(offsets, offsets[1:]):
        starts, ends = np.sort(values[row_start:row_end]).reshape(-1, 2).T
        nonempty = ends > starts
        spans.append(merge_spans(starts[nonempty], ends[nonempty] + length - 1))
    return pa.array(
        spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    )


def _find_repeated_spans(
    documents: DataFrame, length: int, group_pieces: int
) -> DataFrame:
    """Return ``removed_spans`` by document key for every document with candidate chunks."""
    width = min(WINDOWS_PER_CHUNK, 2 * length // 3)
    candidates = _materialize_step(_find_candidate_chunks(documents, length, width))
    chunks = _materialize_step(_attach_chunk_bytes(documents, candidates, length))
    levels = _iter_bounded_groups(chunks, length, width, group_pieces)
    first_occurrences = (
        reduce(DataFrame.unionByName, levels)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .withColumn("windows", F.length("text") - length + 1)
        .mapInArrow(partial(_iter_first_occurrences, length=length), _RUN_SCHEMA)
    )

    @arrow_udf(_SPANS)
    def to_duplicate_spans(boundaries: pa.Array) -> pa.Array:
        return _boundaries_to_spans(boundaries, length)

    candidate_runs = candidates.select(*KEY_COLUMNS, inline("pieces")).select(
        first_occurrences.columns
    )
    boundaries = flatten(collect_list(array("start", col("start") + col("windows"))))
    by_document = (
        candidate_runs.union(first_occurrences)
        .repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
    )
    return _materialize_step(
        by_document.agg(to_duplicate_spans(boundaries).alias("removed_spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    group_pieces: int = MAX_CHUNKS_PER_GROUP,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also starts at an earlier position.

    Positions are ordered by ``doc_id``, then by offset within the document. Substrings never cross
    document boundaries and are matched against the original input. Adds ``removed_spans``, the
    maximal byte ranges removed from the UTF-8 ``text``, and ``kept_bytes``, which may contain
    partial multi-byte characters. ``group_pieces`` limits the chunks per anchor group, bounding
    suffix array size without affecting the result.

    Null text is treated as empty, and null IDs sort last. Rows with the same ID and text count as
    one document and get the same result; different texts with the same ID are ordered by hash.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must have at least two bytes")
    with_spans = join_by_document_key(
        documents, _find_repeated_spans(documents, min_bytes, group_pieces)
    )
    spans = coalesce("removed_spans", array().cast(_SPANS))
    kept_bytes = let(encode_utf8(), lambda text: _remove_spans(text, spans))
    return with_spans.withColumns({"removed_spans": spans, "kept_bytes": kept_bytes})
