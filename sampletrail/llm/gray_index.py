"""An exact Hamming self-join of 64-bit fingerprints on a Gray-order hierarchical index (Tang et al., EDBT 2015).

Neighbours in Gray order differ in few bits, so each index node summarizes a range of them with a ``mask`` of
their common bits and the ``pattern`` of those bits. The distance between two nodes is a lower bound on the
distance between their fingerprints, so a node pair is pruned as soon as it exceeds the threshold.

To distribute the join, the index is replicated once per blocking ``key``. Keys consist of whole bit blocks,
chosen so that any two fingerprints within the threshold share at least one key (Manku et al., WWW 2007). Spark
sorts the entries and splits them into segments of bounded size, whose roots form the index's upper level. A
skewed key spans several segments. Their roots are compared in a join, and each candidate segment pair is
searched independently, so no task ever holds more than two segments.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, shiftrightunsigned, struct

from sampletrail.llm.batches import arrow_schema, configure_session
from sampletrail.operators.materialize import materialize_to_parquet

SEGMENT_SIZE = 32_768
SEGMENTS = (
    "key_mask long, open_key long, mask long, pattern long, fingerprints array<long>"
)

# Target bucket size. Longer keys require more index replicas but leave less to search in each.
_FINGERPRINTS_PER_KEY = 1024
_NODE_PAIRS_AT_ONCE = 1 << 16


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, segment_size: int = SEGMENT_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all ``fingerprint`` pairs within the distance.

    Each search emits a spanning forest rather than all pairs, so an edge's endpoints may be connected only
    transitively. Null fingerprints are dropped. Duplicates only add work, and the input is read several
    times, so pass a deduplicated, materialized DataFrame.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    spark = fingerprints.sparkSession
    configure_session(spark)
    key_masks = build_key_masks(max_distance, fingerprints.count())
    segments_df = materialize_to_parquet(
        _build_segments(fingerprints, key_masks, segment_size)
    )

    # Each root summarizes up to ``segment_size`` fingerprints, and only roots with the same key are joined.
    roots_df = segments_df.filter("open_key IS NOT NULL").drop("fingerprints")
    candidate_pairs_df = (
        roots_df.alias("a")
        .join(roots_df.alias("b"), ["key_mask", "open_key"])
        .filter(
            f"a.segment < b.segment AND bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {max_distance}"
        )
        .selectExpr(
            "key_mask", "a.segment AS left_segment", "b.segment AS right_segment"
        )
    )
    inter_segment_df = (
        candidate_pairs_df.join(
            segments_df.selectExpr("segment AS left_segment", "fingerprints AS left"),
            "left_segment",
        )
        .join(
            segments_df.selectExpr("segment AS right_segment", "fingerprints AS right"),
            "right_segment",
        )
        .select("key_mask", "left", "right", "left_segment", "right_segment")
    )
    intra_segment_df = segments_df.filter("size(fingerprints) > 1").selectExpr(
        "key_mask",
        "fingerprints AS left",
        "NULL AS right",
        "segment AS left_segment",
        "segment AS right_segment",
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in batch.to_struct_array()):
            segments = [
                pair[side].values.to_numpy().view(np.uint64)
                for side in ("left", "right")
                if pair[side].is_valid
            ]
            values = np.concatenate(segments).view(np.int64)
            component_ids = search_segments(
                segments, pair["key_mask"].as_py() % 2**64, max_distance
            )
            has_edge = component_ids != np.arange(len(values))
            yield pa.record_batch(
                {"a": values[component_ids[has_edge]], "b": values[has_edge]}
            )

    # Set the partition count explicitly: searches are far more expensive than their input size suggests to Spark.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs_df = inter_segment_df.unionByName(intra_segment_df).repartition(
        num_partitions, "left_segment", "right_segment"
    )
    return pairs_df.select("key_mask", "left", "right").mapInArrow(
        search_partition, "a long, b long"
    )


def build_key_masks(max_distance: int, fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the distance are equal under at least one.

    With ``max_distance + k`` blocks, at least k must match exactly. k is increased until the expected bucket
    size is small enough, which affects performance but never the connected components.
    """
    blocks_per_key = next(
        (
            k
            for k in (1, 2)
            if fingerprints <= _FINGERPRINTS_PER_KEY << 64 * k // (max_distance + k)
        ),
        3,
    )
    n_blocks = max_distance + blocks_per_key
    block_masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    return [sum(key_blocks) for key_blocks in combinations(block_masks, blocks_per_key)]


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's rank in the reflected Gray sequence, minus 2**63 so it sorts as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(-(2**63))


class IndexLevel(NamedTuple):
    """One level of the index tree. Node i has children 2i and 2i + 1 on the level below."""

    mask: np.ndarray
    pattern: np.ndarray


def build_levels(fingerprints: np.ndarray, height: int) -> list[IndexLevel]:
    """Build the index over Gray-ordered fingerprints, leaves first. Each parent stores its children's common bits."""
    levels = [
        IndexLevel(np.full(len(fingerprints), 2**64 - 1, np.uint64), fingerprints)
    ]
    for _ in range(height):
        mask, pattern = (
            np.append(values, values[-1]) if len(values) % 2 else values
            for values in levels[-1]
        )
        parent_mask = mask[::2] & mask[1::2] & ~(pattern[::2] ^ pattern[1::2])
        levels.append(IndexLevel(parent_mask, pattern[::2] & parent_mask))
    return levels


def search_segments(
    segments: list[np.ndarray], key_mask: int, max_distance: int
) -> np.ndarray:
    """Connect fingerprints that share a key and are within the distance, in one segment or across two.

    Returns each fingerprint's component root as an index into the concatenated segments. Both trees are
    traversed together, depth first, in bounded batches of node pairs. Pairs already in the same component
    are skipped, which avoids quadratic cost on large clusters of near-duplicates.
    """
    is_self_join = len(segments) == 1
    height = max(len(segment) for segment in segments).bit_length()
    left = build_levels(segments[0], height)
    right, right_offset = (
        (left, 0)
        if is_self_join
        else (build_levels(segments[1], height), len(segments[0]))
    )
    union_find = _UnionFind(sum(len(segment) for segment in segments))

    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, i, j = stack.pop()
        a, b = left[level], right[level]
        is_valid = (
            (i < len(a.mask)) & (j < len(b.mask)) & ((i <= j) | (not is_self_join))
        )
        i, j = i[is_valid], j[is_valid]
        diff_bits = (a.pattern[i] ^ b.pattern[j]) & a.mask[i] & b.mask[j]
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & np.uint64(key_mask) == 0
        )
        i, j = i[is_candidate], j[is_candidate]
        if level == 0:
            union_find.unite(i, j + right_offset)
            continue
        left_components = union_find.of_nodes(i, level, 0, len(segments[0]))
        right_components = union_find.of_nodes(
            j, level, right_offset, len(segments[-1])
        )
        should_expand = (left_components != right_components) | (left_components < 0)
        i = (2 * i[should_expand, None] + [0, 0, 1, 1]).ravel()
        j = (2 * j[should_expand, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(i), _NODE_PAIRS_AT_ONCE):
            stack.append(
                (
                    level - 1,
                    i[start : start + _NODE_PAIRS_AT_ONCE],
                    j[start : start + _NODE_PAIRS_AT_ONCE],
                )
            )
    return union_find.leaders


class _UnionFind:
    """Vectorized union-find with full path compression. Each element points to the smallest index in its component."""

    def __init__(self, size: int) -> None:
        self.leaders = np.arange(size)
        self._runs = np.arange(size)

    def unite(self, i: np.ndarray, j: np.ndarray) -> None:
        while (is_disjoint := self.leaders[i] != self.leaders[j]).any():
            i = self.leaders[i[is_disjoint]]
            j = self.leaders[j[is_disjoint]]
            np.minimum.at(self.leaders, np.maximum(i, j), np.minimum(i, j))
            while not np.array_equal(
                grandparents := self.leaders[self.leaders], self.leaders
            ):
                self.leaders = grandparents
            self._runs = np.cumsum(np.diff(self.leaders, prepend=0) != 0)

    def of_nodes(
        self, nodes: np.ndarray, level: int, start: int, size: int
    ) -> np.ndarray:
        """Return each node's component, or -1 if it spans several. The segment has ``size`` elements from ``start``."""
        first = start + (nodes << level)
        last = start + np.minimum((nodes + 1) << level, size) - 1
        return np.where(self._runs[first] == self._runs[last], self.leaders[first], -1)


def _build_segments(
    fingerprints: DataFrame, key_masks: list[int], segment_size: int
) -> DataFrame:
    """Build the index as rows with the ``SEGMENTS`` schema, plus a ``segment`` ID column.

    A segment contains either keys that occur in no other segment, or a single ``open_key`` that may span several.
    """
    signed_masks = array(
        *(lit(mask - 2**64 * (mask >> 63)).cast("long") for mask in key_masks)
    )
    entries_df = (
        fingerprints.select("fingerprint")
        .dropna()
        .select(
            "fingerprint",
            gray_rank(col("fingerprint")).alias("rank"),
            explode(signed_masks).alias("key_mask"),
        )
        .orderBy("key_mask", col("fingerprint").bitwiseAND(col("key_mask")), "rank")
        .select("key_mask", "fingerprint")
    )
    schema = arrow_schema(SEGMENTS)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            while buffer.shape[1] >= segment_size:
                yield pa.RecordBatch.from_pylist(
                    list(_split_sorted_run(*buffer[:, :segment_size])), schema
                )
                buffer = buffer[:, segment_size:]
        yield pa.RecordBatch.from_pylist(list(_split_sorted_run(*buffer)), schema)

    # Unlike a sequence number, this ID does not depend on how a task attempt received its batches.
    segment_id = struct("key_mask", col("fingerprints")[0].alias("first"))
    return entries_df.mapInArrow(split_partition, SEGMENTS).withColumn(
        "segment", segment_id
    )


def _split_sorted_run(
    key_masks: np.ndarray, fingerprints: np.ndarray
) -> Iterator[dict]:
    for key_mask in np.unique(key_masks):
        run = fingerprints[key_masks == key_mask]
        keys = run & key_mask
        is_first = keys == keys[0]
        is_last = (keys == keys[-1]) & ~is_first
        for open_key, values in (
            (keys[0], run[is_first]),
            (None, run[~is_first & ~is_last]),
            (keys[-1], run[is_last]),
        ):
            if len(values):
                mask = ~np.bitwise_or.reduce(values ^ values[0])
                root = {"mask": mask, "pattern": values[0] & mask}
                yield root | {
                    "key_mask": key_mask,
                    "open_key": open_key,
                    "fingerprints": values,
                }
