"""Detect benchmark contamination in documents.

Texts are lower-cased (A to Z only) and tokenised on non-alphanumeric ASCII characters. Each
13-word window of a benchmark item becomes a pattern for a Wu-Manber search of the documents. The
patterns are sent to the executors one size-bounded benchmark shard at a time; with a single shard,
which is the usual case, no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from aisleflow.llm.arrays import (
    Words,
    build_normalization_table,
    merge_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_runs,
)
from aisleflow.llm.batches import apply_text_udf, encode_utf8
from aisleflow.llm.documents import (
    KEY_COLUMNS,
    join_by_document_key,
    build_key_columns,
    make_unique_column_name,
)
from aisleflow.llm.wu_manber import PatternSearch
from aisleflow.sources.scratch import materialize

WINDOW_WORDS = 13
WORDS_PER_HIT = 20
SHARD_BYTES = 4 << 20

_NORMALIZATION_TABLE = build_normalization_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "items": pa.list_(pa.string()),
    }
)

BenchmarkItem = tuple[str | None, bytes]


class _BenchmarkShard:
    """A search index of a shard's distinct word windows, mapped to the items that contain them."""

    def __init__(self, items: Sequence[BenchmarkItem], window_words: int):
        words = Words.of([text for _, text in items], _NORMALIZATION_TABLE)
        starts, ends, offsets = words.windows(window_words)
        # A pattern includes the spaces around it, so that it matches whole words only.
        ends = ends + 1
        windows_by_pattern = defaultdict(list)
        for window, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            windows_by_pattern[words.data[start:end]].append(window)
        windows = np.array(
            [window for group in windows_by_pattern.values() for window in group],
            np.int64,
        )
        self._offsets = lengths_to_offsets(
            [len(group) for group in windows_by_pattern.values()]
        )
        self._items = offsets_to_segment_ids(offsets)[windows]
        self._ids = [item_id for item_id, _ in items]
        distinct_windows = windows[self._offsets[:-1]]
        self._search = PatternSearch(
            words.data, starts[distinct_windows], ends[distinct_windows]
        )

    def _ids_of(self, pattern_ids: np.ndarray) -> list[str]:
        starts = self._offsets[pattern_ids]
        ends = self._offsets[pattern_ids + 1]
        item_indices = np.unique(self._items[concat_ranges(starts, ends - starts)])
        return [
            self._ids[index] for index in item_indices if self._ids[index] is not None
        ]

    def hits(self, texts: list[bytes]) -> list[tuple]:
        """Return each text's word count, merged spans of matched words and matched item ids."""
        words = Words.of(texts, _NORMALIZATION_TABLE)
        matches = self._search.find(words.data)
        pattern_ids, starts, ends = matches[np.argsort(matches[:, 1])].T
        starts = np.searchsorted(words.gaps, starts)
        ends = np.searchsorted(words.gaps, ends - 1)
        text_ids = np.searchsorted(words.offsets, starts, "right") - 1
        in_bounds = ends <= words.offsets[text_ids + 1]
        pattern_ids = pattern_ids[in_bounds]
        text_ids = text_ids[in_bounds]
        starts = starts[in_bounds] - words.offsets[text_ids]
        ends = ends[in_bounds] - words.offsets[text_ids]

        hits = [(word_count, [], []) for word_count in np.diff(words.offsets).tolist()]
        for run_start, run_length in zip(*find_runs(text_ids)):
            run = slice(run_start, run_start + run_length)
            text_id = text_ids[run_start]
            spans = merge_spans(starts[run], ends[run])
            hits[text_id] = (
                hits[text_id][0],
                spans,
                self._ids_of(np.unique(pattern_ids[run])),
            )
        return hits


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[tuple[list[BenchmarkItem], bool]]:
    """Yield ``(shard, has_more)`` pairs. Only a single-item shard can exceed ``shard_bytes``."""
    items_df = benchmark.filter(col("text") != "").select(
        col("item_id").cast("string"), encode_utf8()
    )
    shard, current_bytes = [], 0
    for item_id, text in items_df.toLocalIterator():
        if shard and current_bytes + len(text) > shard_bytes:
            yield shard, True
            shard, current_bytes = [], 0
        shard.append((item_id, bytes(text)))
        current_bytes += len(text)
    yield shard, False


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    zero = lit(0).cast("long")
    initial_value = struct(zero.alias("total"), zero.alias("reach"))
    return aggregate(sort_array(spans), initial_value, add_span)["total"]


def _with_benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    hits_col: str,
    window_words: int,
    shard_bytes: int,
) -> DataFrame:
    """Add a struct column named ``hits_col`` with each document's hits across all shards."""
    shard_hit_dfs = []
    for items, has_more in _iter_benchmark_shards(benchmark, shard_bytes):
        hits = apply_text_udf(_BenchmarkShard(items, window_words).hits, _HITS_TYPE)
        if has_more:
            hits_df = documents.select(*build_key_columns(), inline(array(hits)))
            shard_hit_dfs.append(
                materialize(hits_df.filter(size("spans") > 0).distinct())
            )
    if not shard_hit_dfs:
        return documents.withColumn(hits_col, hits)
    agg_exprs = [
        flatten(collect_list(field)).alias(field) for field in ("spans", "items")
    ]
    prior_hits_df = (
        reduce(DataFrame.union, shard_hit_dfs)
        .groupBy(*KEY_COLUMNS)
        .agg(struct(*agg_exprs).alias(hits_col))
    )
    merged_fields = [
        coalesce(concat(hits[field], col(hits_col)[field]), hits[field]).alias(field)
        for field in ("spans", "items")
    ]
    merged_hits = struct(hits["n_words"].alias("n_words"), *merged_fields)
    return join_by_document_key(documents, prior_hits_df).withColumn(
        hits_col, merged_hits
    )


def _is_contaminated(hits: Column, words_per_hit: int) -> Column:
    return _count_covered_positions(hits["spans"]) * words_per_hit >= greatest(
        hits["n_words"], lit(1)
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Check whole documents for overlap with a benchmark of ``item_id`` and ``text`` rows.

    Adds ``n_words``; ``hit_spans``, the word ranges covered by matching windows; ``n_hit``, the
    number of matched words; ``item_ids``, the sorted ids of the matched items, as strings; and
    ``contaminated``, true if at least one word in ``words_per_hit`` is matched.

    A null text has no words, and a text without words is never contaminated. An item shorter than
    a window is treated as one window, and one without words is ignored. Rows with the same item id
    count as one item. An item with a null id is matched as usual but omitted from ``item_ids``.
    The documents are scanned once per ``shard_bytes`` of benchmark text; spans from different
    shards may overlap.
    """
    hits = col("hit_spans")
    return _with_benchmark_hits(
        documents, benchmark, "hit_spans", window_words, shard_bytes
    ).withColumns(
        {
            "n_words": hits["n_words"],
            "hit_spans": sort_array(hits["spans"]),
            "n_hit": _count_covered_positions(hits["spans"]),
            "item_ids": sort_array(array_distinct(hits["items"])),
            "contaminated": _is_contaminated(hits, words_per_hit),
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the rest unchanged."""
    hits_col = make_unique_column_name("hits")
    with_hits_df = _with_benchmark_hits(
        documents, benchmark, hits_col, window_words, shard_bytes
    )
    return with_hits_df.filter(~_is_contaminated(col(hits_col), words_per_hit)).drop(
        hits_col
    )
