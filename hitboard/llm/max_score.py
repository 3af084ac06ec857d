"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose posting list holds the vectors that are nonzero in it. Vectors are
partitioned into shards and queries into blocks, both of bounded size, and each task searches one shard
for one block. The per-shard results are truncated to the top ``k`` before the shuffle, then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, forall, row_number, transform, when

from hitboard import tuning
from hitboard.llm.arrays import to_contiguous

_HITS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("query_id", "query_hash", "vec_id", "score")}
)


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Map each component to ``floor(scale * x)``; return null if the vector or any component is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_vectors: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``; rows where either, or any component,
    is null are dropped. Vectors with the query's own id are excluded, and ties are broken by the
    smaller id. Shorter vectors are zero-padded. Queries are deduplicated, while duplicate vectors
    remain separate candidates. The job fails if a score could overflow 64 bits. ``shard_vectors``
    and ``block_queries`` only bound per-task memory.
    """
    queries = _filter_valid_vectors(queries).distinct()
    vectors = _filter_valid_vectors(vectors)
    num_blocks = queries.count() // block_queries + 1
    num_shards = vectors.count() // shard_vectors + 1
    query_blocks = queries.selectExpr(
        "vec_id AS query_id",
        "xxhash64(vector) AS query_hash",
        "vector AS query",
        f"int(pmod(xxhash64(vec_id, vector), {num_blocks})) AS block",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
    )
    vector_shards = vectors.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id, vector, spark_partition_id()), {num_shards})) AS shard",
    ).selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS block")

    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    num_partitions = tuning.shuffle_partitions(vectors.sparkSession)
    query_blocks, vector_shards = (
        df.repartition(num_partitions, "block", "shard").groupBy("block", "shard")
        for df in (query_blocks, vector_shards)
    )
    hits = query_blocks.cogroup(vector_shards).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        ", ".join(f"{name} bigint" for name in _HITS_SCHEMA.names),
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class ShardIndex:
    """Inverted index over one shard, with per-term weight bounds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._ids, self._k = ids, k
        self._weights = np.ascontiguousarray(vectors.T)
        self._postings = [
            (rows := np.flatnonzero(weights), weights[rows])
            for weights in self._weights
        ]
        self._lowest = vectors.min(axis=0, initial=0)
        self._highest = vectors.max(axis=0, initial=0)
        rows_by_weight = np.argsort(self._weights, axis=1)
        self._lightest = rows_by_weight[:, : k + 1].copy()
        self._heaviest = rows_by_weight[:, : -k - 2 : -1].copy()
        self.weights_read = 0

    def search(self, query: np.ndarray, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors in descending score order, excluding ``own_id``."""
        if (
            np.abs(query, dtype=float) @ (self._highest.astype(float) - self._lowest)
            >= 2**63
        ):
            raise OverflowError(f"the scores of query {own_id} may not fit 64 bits")
        upper_bounds = np.maximum(query * self._lowest, query * self._highest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms], kind="stable")]
        # Entry i bounds the combined score contribution of the i + 1 lowest-impact terms.
        cumulative_bounds = np.cumsum(upper_bounds[terms])
        is_eligible = self._ids != own_id
        threshold = self._first_threshold(query, terms, is_eligible)
        num_nonessential = int(np.searchsorted(cumulative_bounds, threshold))

        scores = np.zeros(len(self._ids), np.int64)
        for term in terms[num_nonessential:]:
            rows, weights = self._postings[term]
            scores[rows] += query[term] * weights
            self.weights_read += len(rows)
        # A vector with no essential term scores 0 so far and can't reach the threshold on non-essential terms alone.
        rows = np.flatnonzero(is_eligible)
        scores = scores[rows]
        for term, remaining_bound in zip(
            terms[:num_nonessential][::-1],
            cumulative_bounds[:num_nonessential][::-1],
            strict=True,
        ):
            is_competitive = scores >= threshold - remaining_bound
            rows = rows[is_competitive]
            scores = scores[is_competitive] + query[term] * self._weights[term, rows]
            self.weights_read += len(rows)

        rows = rows[scores >= threshold]
        scores = scores[scores >= threshold]
        top_k = np.lexsort((self._ids[rows], -scores))[: self._k]
        return self._ids[rows[top_k]], scores[top_k]

    def _first_threshold(
        self, query: np.ndarray, terms: np.ndarray, is_eligible: np.ndarray
    ) -> int:
        """Return a lower bound on the k-th best score by scoring each term's highest-contributing vectors."""
        rows = np.unique(
            np.where(
                query[terms, None] > 0, self._heaviest[terms], self._lightest[terms]
            )
        )
        rows = rows[is_eligible[rows]]
        if len(rows) < self._k:
            return np.iinfo(np.int64).min
        self.weights_read += len(rows) * len(terms)
        return np.partition(
            query[terms] @ self._weights[np.ix_(terms, rows)], -self._k
        )[-self._k]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard) or k < 1:
        return _HITS_SCHEMA.empty_table()
    num_terms = max(
        pc.max(pc.list_value_length(column)).as_py()
        for column in (block["query"], shard["vector"])
    )
    index = ShardIndex(
        shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], num_terms), k
    )
    queries = zip(
        _to_matrix(block["query"], num_terms), block["query_id"].to_numpy(), strict=True
    )
    ids, scores = zip(
        *(index.search(query, query_id) for query, query_id in queries), strict=True
    )
    query_keys = block.select(["query_id", "query_hash"]).take(
        np.repeat(np.arange(len(block)), list(map(len, ids)))
    )
    return pa.table(
        [*query_keys.columns, np.concatenate(ids), np.concatenate(scores)],
        schema=_HITS_SCHEMA,
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = to_contiguous(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
