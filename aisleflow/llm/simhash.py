"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Exact Hamming distances between distinct fingerprints are computed in tiles using XOR and popcount.
Fingerprints are sorted by popcount first, so a pair of tiles can be skipped when their popcounts
differ by more than the radius.

To avoid a quadratic all-pairs comparison, the bits are split into more blocks than the radius.
Two fingerprints within the radius match on some whole blocks, so bucketing them into cells by each
combination of blocks misses no pair. Oversized cells are split, and each pair of splits is a
separate task. A task emits a spanning forest of its matches rather than every matching pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from aisleflow.llm.arrays import (
    Words,
    build_normalization_table,
    offsets_to_segment_ids,
    find_runs,
)
from aisleflow.llm.batches import (
    CHUNK_BYTES,
    is_oversized_text,
    apply_text_udf,
    rebatch_by_key,
    iter_word_slices,
)
from aisleflow.llm.documents import (
    KEY_COLUMNS,
    join_by_document_key,
    build_key_columns,
    make_unique_column_name,
    with_key,
)
from aisleflow.llm.stars import contract_to_stars
from aisleflow.operators.joins import skew_join
from aisleflow.operators.ranking import top_per_key
from aisleflow.sources.scratch import materialize

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE_ROWS = 256
CELL_ROWS = 2_048
CELLS_PER_PARTITION = 4

_NORMALIZATION_TABLE = build_normalization_table(b" \t\n\v\f\r")
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _compute_bit_votes(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Return, per text and bit, the count of shingle hashes with the bit set minus those without."""
    words = Words.of(texts, _NORMALIZATION_TABLE)
    starts, ends, offsets = words.windows(shingle_words)
    data = words.data
    bounds = zip((starts + 1).tolist(), ends.tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], SEED) for start, end in bounds], "<u8"
    )
    bin_offsets = offsets_to_segment_ids(offsets) * 256
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(votes) - np.diff(offsets)[:, None]


def fingerprints(
    texts: list[bytes], shingle_words: int, slice_size: int = CHUNK_BYTES
) -> np.ndarray:
    """Return each text's SimHash: the bits set in over half of its shingles' XXH64 hashes."""
    chunks = [texts]
    if is_oversized_text(texts, slice_size):
        slices = iter_word_slices(
            texts[0].translate(_NORMALIZATION_TABLE), shingle_words - 1, slice_size
        )
        chunks = ([text_slice] for text_slice in slices)
    majority = sum(_compute_bit_votes(chunk, shingle_words) for chunk in chunks) > 0
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs within the radius, per candidate pair of tiles.

    Both inputs must be unsigned and sorted by popcount. If they are the same array, each pair of
    tiles is compared only once.
    """
    left_popcounts, right_popcounts = (
        np.bitwise_count(side).astype(int) for side in (left, right)
    )
    for row in range(0, len(left), TILE_ROWS):
        tile = left[row : row + TILE_ROWS, None]
        popcounts = left_popcounts[row : row + TILE_ROWS]
        for column in range(row if left is right else 0, len(right), TILE_ROWS):
            other_popcounts = right_popcounts[column : column + TILE_ROWS]
            if (
                other_popcounts[0] - popcounts[-1] > radius
                or popcounts[0] - other_popcounts[-1] > radius
            ):
                continue
            distances = np.bitwise_count(tile ^ right[column : column + TILE_ROWS])
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), len(other_popcounts)
            )
            yield rows + row, columns + column


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given node pairs and return each node's root (vectorized union-find)."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _link_local_components(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to its component's minimum within each pair of splits (``meeting``)."""
    for batch in rebatch_by_key(batches, "meeting"):
        task_ids, sides, values = (column.to_numpy() for column in batch.columns)
        min_values = values.copy()
        for start, count in zip(*find_runs(task_ids)):
            rows = slice(start, start + count)
            unsigned = values[rows].view(np.uint64)
            right_start = np.searchsorted(sides[rows], 1)
            is_self_join = sides[start] == 2
            left, right = (
                (unsigned, unsigned)
                if is_self_join
                else (unsigned[:right_start], unsigned[right_start:])
            )
            roots = np.arange(count)
            for left_indices, right_indices in find_close_pairs(left, right, radius):
                roots = _union_components(
                    roots, left_indices, right_indices + right_start
                )
            np.minimum.at(min_values[rows], roots, values[rows])
            min_values[rows] = min_values[rows][roots]
        yield pa.record_batch({"node": values, "root": min_values}).filter(
            values != min_values
        )


def build_block_masks(radius: int, num_cells: int) -> list[int]:
    """Return signed bit masks such that fingerprints within the radius match on at least one.

    Uses the fewest masks that each have enough bits to distinguish ``num_cells`` cells.
    """
    num_blocks = radius + 1
    while (num_blocks - radius) * (64 // num_blocks) < (
        num_cells - 1
    ).bit_length() and num_blocks < 64:
        num_blocks += 1
    masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    unsigned = [sum(subset) for subset in combinations(masks, num_blocks - radius)]
    return np.array(unsigned, np.uint64).view(np.int64).tolist()


def link_fingerprints(
    distinct_df: DataFrame, radius: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Add ``root``, the minimum of the connected component, to distinct ``fingerprint`` rows.

    ``cell_rows`` is the target cell size and does not affect the result.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be between 0 and 63 bits")
    fingerprint = col("fingerprint")
    num_cells = distinct_df.count() // cell_rows + 1
    cell_ids = [
        pmod(xxhash64(fingerprint.bitwiseAND(mask)), lit(num_cells)) + index * num_cells
        for index, mask in enumerate(build_block_masks(radius, num_cells))
    ]
    bucketed = distinct_df.select(fingerprint, explode(array(*cell_ids)).alias("cell"))
    required_splits = ceil(F.count("*") / (CELLS_PER_PARTITION * cell_rows))
    oversized_cells = materialize(
        bucketed.groupBy("cell").agg(required_splits.alias("parts")).filter("parts > 1")
    )

    num_splits = coalesce("parts", lit(1))
    split = pmod(xxhash64(fingerprint, "cell"), num_splits)
    other_split = col("other")
    task_offset = (
        (least(split, other_split) * num_splits + greatest(split, other_split))
        * len(cell_ids)
        * num_cells
    )
    side = when(split < other_split, 0).when(split > other_split, 1).otherwise(2)
    edges = (
        skew_join(bucketed, oversized_cells, ["cell"], "left")
        .withColumn("other", explode(sequence(lit(0), num_splits - 1)))
        .select(
            (task_offset + col("cell")).alias("meeting"),
            side.alias("side"),
            fingerprint,
        )
        .repartition("meeting")
        .sortWithinPartitions("meeting", "side", bit_count(fingerprint))
        .mapInArrow(
            partial(_link_local_components, radius=radius), "node long, root long"
        )
    )
    roots = contract_to_stars(edges).withColumnRenamed("node", "fingerprint")
    with_roots = skew_join(distinct_df, roots, ["fingerprint"], "left")
    return with_roots.withColumn("root", coalesce("root", fingerprint))


def _compute_duplicate_groups(
    documents: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, ...]:
    """Return document fingerprints, fingerprint roots, and each root's ``first`` document."""
    fingerprint = apply_text_udf(
        partial(fingerprints, shingle_words=shingle_words), pa.int64()
    )
    doc_fingerprints = materialize(
        documents.select(
            *build_key_columns(), "doc_id", fingerprint.alias("fingerprint")
        )
    )
    first_doc = F.min(struct(*KEY_COLUMNS, "doc_id")).alias("first")
    with_roots = link_fingerprints(
        materialize(doc_fingerprints.groupBy("fingerprint").agg(first_doc)), radius
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    return doc_fingerprints.drop("doc_id"), with_roots.drop("first"), representatives


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Add the signed ``fingerprint`` of each full ``text`` and its ``component_id``.

    Fingerprints are linked if they differ in at most ``radius`` bits, and each connected component
    is identified by its minimum ``doc_id``. Texts are lowercased (A to Z only) and split on ASCII
    whitespace. A text with fewer words than a shingle counts as one shingle. A null or blank text
    has fingerprint zero, which is linked like any other. Rows with a null ID belong to a component
    but do not determine its ID, so ``component_id`` is null only if every member's ID is null.
    """
    doc_fingerprints, roots, representatives = _compute_duplicate_groups(
        documents, shingle_words, radius
    )
    component_ids = skew_join(roots, representatives, ["root"]).select(
        "fingerprint", col("first.doc_id").alias("component_id")
    )
    return join_by_document_key(
        documents,
        skew_join(doc_fingerprints.distinct(), component_ids, ["fingerprint"]),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one unmodified row per component of :func:`group_near_duplicates`.

    Keeps the row with the smallest ID, nulls last. Ties are broken by the text hash, then by the
    other columns cast to string.
    """
    keyed, key_aliases = with_key(documents)
    key_columns = list(key_aliases.values())
    tiebreaker = struct(
        *[documents[f"`{name}`"] for name in documents.columns if name != "text"]
    )
    rank_column = make_unique_column_name("rank")
    deduplicated = top_per_key(
        keyed, key_columns, [tiebreaker.cast("string")], 1, rank_column
    )
    representatives = _compute_duplicate_groups(documents, shingle_words, radius)[
        2
    ].select("first.id", "first.version")
    return deduplicated.join(
        representatives.withColumnsRenamed(key_aliases), key_columns, "left_semi"
    ).drop(*key_columns, rank_column)
