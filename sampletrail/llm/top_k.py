"""Exact top-k vector search, pruned by segment statistics at several resolutions (Hwang et al., CVPR 2012).

When two vectors are split into the same segments, their squared distance is at least the sum, over the segments,
of ``length * ((mean - mean')**2 + (std - std')**2)``, and finer segments give a tighter bound. Since
``2 q.x = |q|**2 + |x|**2 - distance**2``, this also gives an upper bound on the inner product. A candidate is
pruned at the coarsest level that proves it cannot beat the current k-th best score. The rest are scored exactly.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is searched
independently. Nothing is broadcast or collected, and each block pair shuffles only k result rows per query.
"""

from collections.abc import Callable, Iterator
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from sampletrail.llm.batches import arrow_schema, configure_session

Metric = Literal["inner_product", "euclidean"]

HIT_SCHEMA = "query_id long, vec_id long, score long"
BLOCK_COMPONENTS = 1 << 21

# Below this squared norm, neither metric can overflow a long.
_MAX_SAFE_SQUARED_NORM = 2.0**60
_LARGEST_SCORE, _NO_SCORE = 2**63 - 1, -(2**63)
_QUERIES_AT_ONCE = 256
_CANDIDATES_AT_ONCE = 2048
_COMPONENTS_AT_ONCE = 1 << 17
# While more than this fraction of a tile is unpruned, a dense matrix product is cheaper than gathering those pairs.
_DENSITY_THRESHOLD = 0.02


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to a long. Null or non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        return when(
            F.abs(component) < float("inf"), floor(component.cast("double") * scale)
        )

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    exclude_self: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` best candidates for each query, as rows of ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``vector``, an integer array (see ``quantize``). The score is the inner
    product or the negative squared distance. Ranks start at 1, and ties are broken by ascending vec_id. With
    ``exclude_self``, candidates with the same id as the query are skipped.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Scores are clamped to ±(2**63 - 1). Duplicate candidate rows are ranked separately.
    Queries are deduplicated by id, keeping the lexicographically greatest vector.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and metric 'inner_product' or 'euclidean'"
        )
    spark = candidates.sparkSession
    configure_session(spark)
    queries, candidates = _filter_valid_vectors(queries).groupBy("vec_id").agg(
        F.max("vector").alias("vector")
    ), _filter_valid_vectors(candidates)
    query_stats, candidate_stats = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    dim = max(query_stats[1] or 1, candidate_stats[1] or 1)
    query_blocks = max(1, ceil(query_stats[0] * dim / block_components))
    # Use smaller blocks than memory requires to keep all cores busy, but large enough for pruning to be effective.
    blocks_for_parallelism = min(
        ceil(spark.sparkContext.defaultParallelism / query_blocks),
        candidate_stats[0] // _CANDIDATES_AT_ONCE,
    )
    candidate_blocks = max(
        1, ceil(candidate_stats[0] * dim / block_components), blocks_for_parallelism
    )

    def group_by_block_pair(
        df: DataFrame,
        num_blocks: int,
        stride: int,
        other_blocks: int,
        other_stride: int,
    ) -> DataFrame:
        first_cell = pmod(xxhash64("vec_id"), lit(num_blocks)) * stride
        cells = sequence(
            first_cell,
            first_cell + (other_blocks - 1) * other_stride,
            lit(other_stride),
        )
        num_partitions = min(
            query_blocks * candidate_blocks,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        replicated_df = df.withColumn("cell", explode(cells)).withColumn(
            "task", (col("cell") % num_partitions).cast("int")
        )
        return replicated_df.repartitionById(num_partitions, "task").groupBy(
            "task", "cell"
        )

    schema = arrow_schema(HIT_SCHEMA)

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        hits = search_block(
            VectorBlock(query_table, dim),
            VectorBlock(candidate_table, dim),
            k,
            metric,
            exclude_self,
        )
        return pa.Table.from_batches(
            [pa.record_batch(list(columns), schema) for columns in hits], schema
        )

    hits_df = (
        group_by_block_pair(
            queries, query_blocks, candidate_blocks, candidate_blocks, 1
        )
        .cogroup(
            group_by_block_pair(
                candidates, candidate_blocks, 1, query_blocks, candidate_blocks
            )
        )
        .applyInArrow(search_block_pair, HIT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def segment_lengths(dim: int) -> list[int]:
    """Return the segment length of each level for vectors of dimension ``dim``, coarsest first: ..., 32, 8, 2."""
    lengths = [2]
    while 4 * lengths[0] < dim:
        lengths.insert(0, 4 * lengths[0])
    return lengths


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return per-segment means and standard deviations, scaled so the distance between two rows is the lower bound."""
    starts = np.arange(0, vectors.shape[1], segment_length)
    sizes = np.diff(starts, append=vectors.shape[1])
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    sum_squared_deviations = np.add.reduceat(
        (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squared_deviations)])


class VectorBlock:
    """A block of vectors sorted by id, with their segment statistics from coarsest to finest."""

    def __init__(self, table: pa.Table, dim: int) -> None:
        table = table.sort_by("vec_id")
        list_array = table["vector"].combine_chunks()
        self.ids = table["vec_id"].to_numpy()
        self.vectors = np.zeros((len(table), dim), np.int64)
        self.vectors[
            np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]
        ] = list_array.flatten().to_numpy()
        float_vectors = self.vectors.astype(float)
        self.squares = np.einsum("ij,ij->i", float_vectors, float_vectors)
        self.levels = [
            segment_statistics(float_vectors, length) for length in segment_lengths(dim)
        ]


def search_block(
    queries: VectorBlock,
    candidates: VectorBlock,
    k: int,
    metric: Metric,
    exclude_self: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query ids, candidate ids and scores for each query's top k in this candidate block."""
    for query_start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
        query_slice = slice(query_start, query_start + _QUERIES_AT_ONCE)
        query_ids = queries.ids[query_slice]
        top_scores = np.full((len(query_ids), k), _NO_SCORE)
        top_indices = np.zeros((len(query_ids), k), np.intp)
        tile_start = 0
        while tile_start < len(candidates.ids):
            # Start with small tiles and double them, to get a good pruning threshold before most of the work.
            tile = slice(
                tile_start,
                tile_start + min(max(tile_start, 4 * k), _CANDIDATES_AT_ONCE),
            )
            q, c = prune_candidate_pairs(
                queries, query_slice, candidates, tile, top_scores[:, -1], metric
            )
            scores = _compute_exact_scores(
                queries, q + query_start, candidates, c + tile_start, metric
            )
            qualifies = (scores > top_scores[q, -1]) & (
                (query_ids[q] != candidates.ids[tile][c]) | (not exclude_self)
            )
            top_scores, top_indices = _merged(
                top_scores,
                top_indices,
                q[qualifies],
                scores[qualifies],
                c[qualifies] + tile_start,
            )
            tile_start = tile.stop
        is_hit = top_scores > _NO_SCORE
        yield query_ids[np.nonzero(is_hit)[0]], candidates.ids[
            top_indices[is_hit]
        ], top_scores[is_hit]


def prune_candidate_pairs(
    queries: VectorBlock,
    query_slice: slice,
    candidates: VectorBlock,
    tile: slice,
    kth_scores: np.ndarray,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile-relative query and candidate indices of the pairs that pass the bound at every level.

    Candidates are sorted by ascending id and scores are integers, so entering the top k requires a score of at
    least ``kth_scores + 1``. This also prunes later duplicates when many vectors are identical.
    """
    squared_norm_sums = queries.squares[query_slice, None] + candidates.squares[tile]
    threshold = np.where(kth_scores == _NO_SCORE, -np.inf, kth_scores + 1.0)[:, None]
    # Convert to a minimum inner product, with a tolerance well above the floating-point error of the bounds.
    threshold = (
        (threshold + squared_norm_sums) / 2 if metric == "euclidean" else threshold
    ) - 1e-9 * squared_norm_sums

    keep_mask = np.ones(threshold.shape, bool)
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        if np.count_nonzero(keep_mask) > _DENSITY_THRESHOLD * keep_mask.size:
            keep_mask &= query_stats[query_slice] @ candidate_stats[tile].T >= threshold
        else:
            q, c = np.nonzero(keep_mask)
            keep_mask[q, c] = (
                _apply_to_pairs(
                    _dot, query_stats[query_slice], q, candidate_stats[tile], c
                )
                >= threshold[q, c]
            )
    return np.nonzero(keep_mask)


def _compute_exact_scores(
    queries: VectorBlock,
    q: np.ndarray,
    candidates: VectorBlock,
    c: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    def score_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            _dot(left, right)
            if metric == "inner_product"
            else -_dot(left - right, left - right)
        )

    scores = _apply_to_pairs(score_pairs, queries.vectors, q, candidates.vectors, c)
    for i in np.flatnonzero(
        np.maximum(queries.squares[q], candidates.squares[c]) >= _MAX_SAFE_SQUARED_NORM
    ):
        (unclamped_score,) = score_pairs(
            queries.vectors[[q[i]]].astype(object),
            candidates.vectors[[c[i]]].astype(object),
        )
        scores[i] = max(-_LARGEST_SCORE, min(unclamped_score, _LARGEST_SCORE))
    return scores


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _apply_to_pairs(
    func: Callable, left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Apply ``func`` to the rows ``left[i]`` and ``right[j]``, copying them in batches to bound memory use."""
    results = np.empty(len(i), left.dtype)
    batch_size = max(1, _COMPONENTS_AT_ONCE // left.shape[1])
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        results[batch] = func(left[i[batch]], right[j[batch]])
    return results


def _merged(
    top_scores: np.ndarray,
    indices: np.ndarray,
    query_indices: np.ndarray,
    scores: np.ndarray,
    new_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    num_queries, k = top_scores.shape
    query_indices = np.concatenate(
        [np.repeat(np.arange(num_queries), k), query_indices]
    )
    scores = np.concatenate([top_scores.ravel(), scores])
    indices = np.concatenate([indices.ravel(), new_indices])
    order = np.lexsort((indices, ~scores, query_indices))
    selected = order[
        np.searchsorted(query_indices[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return scores[selected], indices[selected]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
