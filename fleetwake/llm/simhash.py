"""Near-duplicate detection using SimHash (Charikar, 2002) and pivot distance tables.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any pivot. A table of distances to many pivots therefore prunes almost all
pairs, and exact distances are computed only for the remaining candidates.

Pivot distances vary too little to serve as partition keys. Instead, fingerprints are split into bit
blocks, some of which must match exactly between near duplicates (Manku, Jain and Das Sarma, 2007). Each
combination of blocks defines a bucket key, and each task builds the distance table for its own buckets.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetwake.functions.columns import ColumnOrName, named_columns
from fleetwake.llm.arrays import (
    Words,
    parent_indices,
    pair_chunks,
    build_translation_table,
)
from fleetwake.llm.groups import find_hot_keys, map_tiles
from fleetwake.llm.rows import (
    document_key,
    join_document_results,
    map_blocks,
    encode_utf8,
    nest_columns,
)
from fleetwake.operators.components import connected_components
from fleetwake.operators.joins import hot_key_join, lookup_join
from fleetwake.session import write_scratch_table

_WORD_TABLE = build_translation_table(b" \t\n\v\f\r")
_SHINGLE_SEED = 42
_FINGERPRINT_BITS = 64

# Target mean bucket size. More blocks give smaller buckets but more copies of each fingerprint.
_BUCKET_ROWS = 128
_MAX_MATCHING_BLOCKS = 4

# Buckets that are still skewed after this many splits are compared tile by tile.
_MAX_BUCKET_SPLITS = 3


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive
    words joined by spaces, or all words of a shorter text. A text without words has fingerprint 0.
    """
    return map_blocks(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        encode_utf8(text),
        "bigint",
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest id in the connected component, including the document's own.

    Null and empty texts have fingerprint 0 and are linked like any other; long texts are not truncated.
    Each input row produces one output row, including duplicates. ``component_id`` is null only if every id
    in the component is null. Empty input returns no rows, and other columns are ignored.
    """
    clustered = _with_canonical_documents(documents, shingle_words, max_distance)
    return clustered.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text and
    then by the remaining columns.
    """
    canonical = _with_canonical_documents(
        documents, shingle_words, max_distance
    ).filter("document = leader.document")
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    distinct = (
        nest_columns(documents)
        .groupBy(document_key().alias("document"))
        .agg(F.min_by("row", tiebreaker).alias("row"))
    )
    return join_document_results(
        distinct, canonical.select("document"), "document", "left_semi"
    ).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, pivots: int = 32, tile_rows: int = 2048
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values in the same near-duplicate component.

    The components are the same as if every pair within ``max_distance`` were linked. Each task returns a
    spanning forest of the pairs it finds, so the edge count stays linear even for dense clusters. Neither
    ``pivots`` nor ``tile_rows`` affects connectivity.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS or pivots < 1:
        raise ValueError("the distance must be from 0 to 63, and there must be a pivot")
    masks = _build_bucket_masks(fingerprints.count(), max_distance)
    bucket_keys = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks
    )
    entries = fingerprints.selectExpr(
        f"explode(array({bucket_keys})) AS key", "fingerprint"
    )
    entries = _split_skewed_buckets(entries, max_distance, tile_rows)
    pivot_values = np.array(
        [xxh64_intdigest(b"pivot", seed) for seed in range(pivots)], np.uint64
    )
    kernel = partial(
        _build_spanning_forest, pivots=pivot_values, max_distance=max_distance
    )
    return map_tiles(
        entries, "fingerprint", F.lit(1 / tile_rows), kernel, "a bigint, b bigint"
    ).distinct()


def _with_canonical_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``document`` with its ``fingerprint`` and ``leader``, the first document in its component."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    columns = named_columns(
        document=document_key(),
        doc_id="row.doc_id",
        fingerprint=fingerprint("row.text", shingle_words),
    )
    fingerprints = write_scratch_table(nest_columns(documents).select(*columns))
    distinct = write_scratch_table(
        fingerprints.groupBy("fingerprint").agg(
            *named_columns(first="min(struct(document, doc_id))")
        )
    )

    edges = write_scratch_table(
        link_fingerprints(distinct.select("fingerprint"), max_distance)
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    labelled = distinct.join(components, "fingerprint", "left")
    labelled = write_scratch_table(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_by_component = labelled.groupBy("component").agg(
        *named_columns(leader="min(first)")
    )
    canonical_by_fingerprint = hot_key_join(
        labelled, canonical_by_component, ["component"]
    ).select("fingerprint", "leader")
    return hot_key_join(fingerprints, canonical_by_fingerprint, ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts, _WORD_TABLE)
    text_indices, first_word, end_word = words.windows(shingle_words)
    buffer = words.data.tobytes()
    starts = memoryview(words.spaces[first_word] + 1)
    ends = memoryview(words.spaces[end_word])
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[a:b], _SHINGLE_SEED) for a, b in zip(starts, ends)),
        "<u8",
        len(text_indices),
    )

    # A histogram of byte values per text is far cheaper than counting each bit separately.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    shingle_counts = np.bincount(text_indices, minlength=len(texts))[:, None]
    result = np.empty((len(texts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        counts = np.bincount(
            text_indices * 256 + values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        result[:, byte_index] = np.packbits(
            2 * (counts @ byte_to_bits) > shingle_counts
        )
    return pa.array(result.view("<i8").ravel())


def _build_bucket_masks(count: int, max_distance: int) -> list[int]:
    """Build signed bitmasks such that fingerprints within ``max_distance`` match under at least one mask."""
    for num_matching in range(1, _MAX_MATCHING_BLOCKS + 1):
        num_blocks = max_distance + num_matching
        if count <= _BUCKET_ROWS * 2 ** (_FINGERPRINT_BITS * num_matching / num_blocks):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, num_matching)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _split_skewed_buckets(
    entries: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Split the buckets for which tiling would replicate each fingerprint more than splitting does.

    Near duplicates share most bits, so each skewed bucket gets its own block masks. Bits are ranked by how
    evenly they split the bucket and assigned round-robin, so that each block gets some of the bits that vary.
    """
    num_blocks, non_skewed = max_distance + 1, []
    bit_imbalances = (
        f"struct(abs(2 * sum(getbit(fingerprint, {bit})) - count(*)), {bit} AS bit)"
        for bit in range(_FINGERPRINT_BITS)
    )
    masks = (
        " | ".join(
            f"shiftleft(1L, bits[{rank}])"
            for rank in range(block, _FINGERPRINT_BITS, num_blocks)
        )
        for block in range(num_blocks)
    )
    ranked_bits_sql = f"array_sort(array({', '.join(bit_imbalances)})).bit"
    masks_sql = f"array({', '.join(masks)})"
    for _ in range(_MAX_BUCKET_SPLITS):
        hot_keys = find_hot_keys(entries, num_blocks * tile_rows)
        if hot_keys.isEmpty():
            break
        non_skewed.append(lookup_join(entries, hot_keys, ["key"], "left_anti"))
        skewed = write_scratch_table(lookup_join(entries, hot_keys, ["key"]))
        bucket_masks = (
            skewed.groupBy("key")
            .agg(*named_columns(bits=ranked_bits_sql))
            .selectExpr("key", f"explode({masks_sql}) AS mask")
        )
        entries = lookup_join(
            skewed, write_scratch_table(bucket_masks), ["key"]
        ).select(
            *named_columns(key="xxhash64(key, mask, fingerprint & mask)"), "fingerprint"
        )
    return reduce(DataFrame.unionByName, non_skewed, entries)


def _build_spanning_forest(
    batch: pa.RecordBatch, tiles: np.ndarray, pivots: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    fingerprints, node_ids = np.unique(
        batch["fingerprint"].to_numpy(), return_inverse=True
    )
    bits = fingerprints.view(np.uint64)
    pivot_distances = np.bitwise_count(pivots[:, None] ^ bits).astype(np.int8)

    # Sort each tile by distance to the first pivot, so that an entry's candidate matches directly follow it.
    sort_keys = (
        parent_indices(np.diff(tiles)) * (4 * _FINGERPRINT_BITS)
        + pivot_distances[0, node_ids]
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    node_ids = node_ids[order]
    next_indices = np.arange(1, len(order) + 1)
    roots = np.arange(len(fingerprints))
    for left, right in pair_chunks(
        next_indices,
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - next_indices,
    ):
        left, right = node_ids[left], node_ids[right]
        is_disconnected = roots[left] != roots[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        for distances in pivot_distances[1:]:
            is_candidate = np.abs(distances[left] - distances[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_sets(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each pair. ``roots`` maps each node to the smallest member of its set."""
    while (is_disconnected := roots[left] != roots[right]).any():
        left = roots[left[is_disconnected]]
        right = roots[right[is_disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
