"""Nearest neighbours by inner product, with multi-index hashing of learned binary codes.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard and searches it for one block. For each query it retrieves every code within a
Hamming radius and reranks the candidates by exact score. The radius adapts to the query's current
k-th best score: small where neighbours are close and large where they are not, which keeps recall
high on any data.

A query's neighbours are spread across shards, so no single shard can tell how close they are. A
first pass therefore probes only the nearest buckets of every shard. The k-th best score across all
shards is the query's score lower bound (``floor``), which sets the second pass's initial radius.

Input tables have the columns ``vec_id`` and ``embedding``.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from locusflow.llm import arrays
from locusflow.llm.hamming import SUBSTRING_BITS, Encoder, MultiIndex
from locusflow.llm.tasks import make_batch_builder, materialize_to_scratch

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MIN_BLOCK_SIZE = 256
# Maximum bit flips per substring in the first pass, which probes 1 in 478 buckets.
_INITIAL_FLIPS = 2

Vectors = tuple[np.ndarray, np.ndarray]
Queries = tuple[np.ndarray, np.ndarray, np.ndarray]
Hits = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class IndexOptions:
    """Options for building the index.

    Codes are ``n_bits`` long, which must be a multiple of 64. They are learned from at most
    ``sample_rows`` vectors, and the radius is calibrated on that sample to reach the target
    ``recall``. A task holds about ``shard_rows`` vectors and ``block_rows`` queries, at 40 bytes
    per component.
    """

    n_bits: int = 128
    recall: float = 0.97
    sample_rows: int = 8192
    shard_rows: int = 1 << 16
    block_rows: int = 1 << 15
    seed: int = 0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "embedding AS vector"
    ).filter(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(x) < double('infinity'))"
    )


def _to_numpy(table: pa.Table, n_dimensions: int) -> Vectors:
    """Return IDs in ascending order and their zero-padded vectors, dropping duplicate rows."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    vectors = np.zeros((len(table), n_dimensions))
    vectors[np.arange(n_dimensions) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    )
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    is_distinct = arrays.run_start_mask(ids)
    is_distinct[1:] |= (vectors[1:] != vectors[:-1]).any(axis=1)
    return ids[is_distinct], vectors[is_distinct]


def _to_queries(block: pa.Table, n_dimensions: int) -> Queries:
    """Return query IDs, vectors and minimum scores. A null ``floor`` accepts any score."""
    ids, vectors = _to_numpy(block, n_dimensions)
    min_scores = block["floor"].take(pc.index_in(ids, value_set=block["vec_id"]))
    return ids, vectors, min_scores.fill_null(-math.inf).to_numpy()


def _top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        top_mask = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[top_mask], scores[top_mask]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, this rounds identical vectors the same way at any row position.
    return (vectors * query).sum(axis=1)


def _limit_duplicates(shard: Vectors, max_copies: int) -> Vectors:
    """Keep at most ``max_copies`` of each distinct vector, preferring the smallest IDs."""
    ids, vectors = shard
    _, group_ids, counts = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    keep_idx = np.sort(
        np.argsort(group_ids, kind="stable")[arrays.ranges(0, counts) < max_copies]
    )
    return ids[keep_idx], vectors[keep_idx]


def _probe_shard(
    encoder: Encoder, max_flips: int, shard: Vectors, block: Queries, k: int
) -> Hits:
    # Ties go to the smaller ID, so k + 1 copies suffice even if one of them is the query itself.
    ids, vectors = _limit_duplicates(shard, k + 1)
    index = MultiIndex(encoder.encode(vectors))
    norms = np.linalg.norm(vectors, axis=1)
    norm_bounds = np.array([norms.min(), norms.max()])

    def compute_radius(query: np.ndarray, score: float) -> int:
        # Minimum cosine similarity at which a vector in this shard could still reach the score.
        cosine = (score / np.linalg.norm(query) / norm_bounds).min()
        return encoder.radius(-1 if math.isnan(cosine) else cosine)

    def run_query(
        query_id: int, query: np.ndarray, min_score: float, code: np.ndarray
    ) -> Vectors:
        radius = compute_radius(query, min_score)
        top_rows = np.empty(0, np.int64)
        scores = np.empty(0)
        for rows in islice(index.probe(code, lambda: radius), max_flips + 1):
            rows = rows[ids[rows] != query_id]
            exact_scores = _inner_products(vectors.take(rows, axis=0), query)
            top_rows, scores = _top_k(
                np.append(top_rows, rows), np.append(scores, exact_scores), k
            )
            if len(top_rows) == k:
                radius = min(radius, compute_radius(query, scores[-1]))
        return ids[top_rows[scores >= min_score]], scores[scores >= min_score]

    return map(run_query, *block, encoder.encode(block[1]))


def _scan_shard(shard: Vectors, block: Queries, k: int) -> Hits:
    ids, vectors = shard
    for query_id, query, _ in zip(*block):
        candidates = np.flatnonzero(ids != query_id)
        top_rows, scores = _top_k(
            candidates, _inner_products(vectors, query)[candidates], k
        )
        yield ids[top_rows], scores


class _Tiles:
    """Valid vectors and queries, partitioned into one tile per (shard, query block) pair."""

    def __init__(self, vectors: DataFrame, queries: DataFrame, options: IndexOptions):
        self.vectors = _filter_valid_vectors(vectors)
        self.queries = _filter_valid_vectors(queries)
        self.options = options
        size_exprs = "count(*)", "coalesce(max(size(vector)), 0)"
        self.n_vectors, max_vector_dim = self.vectors.selectExpr(*size_exprs).first()
        self.n_queries, max_query_dim = self.queries.selectExpr(*size_exprs).first()
        self.n_dimensions = max(max_vector_dim, max_query_dim)

    def sample(self) -> np.ndarray:
        id_hash = f"xxhash64(vec_id, {self.options.seed})"
        limit = self.options.sample_rows
        subset = self.vectors.filter(
            f"pmod({id_hash}, {max(1, self.n_vectors // limit)}) = 0"
        )
        sample = (
            subset.selectExpr(f"{id_hash} AS vec_id", "vector")
            .orderBy("vec_id")
            .limit(limit)
        )
        return _to_numpy(sample.toArrow(), self.n_dimensions)[1]

    def search(
        self,
        search_shard: Callable[[Vectors, Queries, int], Hits],
        k: int,
        min_scores: DataFrame | None = None,
    ) -> DataFrame:
        """Return each query's hits per shard. ``min_scores`` may set a ``floor`` per ``vec_id``."""
        n_shards = max(1, math.ceil(self.n_vectors / self.options.shard_rows))
        n_cores = self.vectors.sparkSession.sparkContext.defaultParallelism
        n_parallel_blocks = min(n_cores // n_shards, self.n_queries // _MIN_BLOCK_SIZE)
        n_blocks = max(
            1, math.ceil(self.n_queries / self.options.block_rows), n_parallel_blocks
        )

        def group_by_tile(
            df: DataFrame, hash_col: str, n_parts: int, copy_col: str, n_copies: int
        ):
            replicated = df.selectExpr(
                "*",
                f"int(pmod(xxhash64(vec_id), {n_parts})) AS {hash_col}",
                f"explode(sequence(0, {n_copies - 1})) AS {copy_col}",
            )
            n_tasks = min(n_shards * n_blocks, 100 * n_cores)
            return replicated.repartition(n_tasks, "shard", "block").groupBy(
                "shard", "block"
            )

        build_batch = make_batch_builder(_HITS_SCHEMA)
        n_dimensions = self.n_dimensions

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return pa.table(build_batch([[], [], []]))
            queries = _to_queries(block, n_dimensions)
            ids, scores = zip(*search_shard(_to_numpy(shard, n_dimensions), queries, k))
            query_ids = np.repeat(queries[0], [len(hit_ids) for hit_ids in ids])
            return pa.table(
                build_batch([query_ids, np.concatenate(ids), np.concatenate(scores)])
            )

        if min_scores is None:
            queries_df = self.queries.selectExpr("*", "double(NULL) AS floor")
        else:
            queries_df = self.queries.join(min_scores, "vec_id", "left")
        shards = group_by_tile(self.vectors, "shard", n_shards, "block", n_blocks)
        blocks = group_by_tile(queries_df, "block", n_blocks, "shard", n_shards)
        return shards.cogroup(blocks).applyInArrow(search_tile, _HITS_SCHEMA)


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct hits for each query."""
    rank = "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    ranked = hits.selectExpr("query_id", f"{rank} AS rank", "vec_id", "score")
    return ranked.filter(f"rank <= {k}").distinct()


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    options: IndexOptions = IndexOptions(),
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
    Ties go to the smaller ID, and a query never matches its own ID. If there are at most ``k``
    candidates, all are returned.

    A row is ignored if its ID is null, or if its vector is null, empty, all zeros or has a null or
    non-finite component. Shorter vectors are zero-padded, and duplicate rows count once. The
    result is empty if either table has no valid rows.
    """
    if options.n_bits % 64:
        raise ValueError("n_bits must be a multiple of 64")
    tiles = _Tiles(vectors, queries, options)
    sample = tiles.sample()
    if not len(sample):
        sample = np.ones((1, max(1, tiles.n_dimensions)))
    encoder = Encoder.fit(sample, options.n_bits, k, options.recall, options.seed)
    first_pass = tiles.search(partial(_probe_shard, encoder, _INITIAL_FLIPS), k)
    first_pass = materialize_to_scratch(_rank_hits(first_pass, k), "close")
    min_scores = first_pass.filter(f"rank = {k}").selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    second_pass = tiles.search(
        partial(_probe_shard, encoder, SUBSTRING_BITS), k, min_scores
    )
    return _rank_hits(first_pass.drop("rank").unionByName(second_pass), k)


def measure_recall(
    found: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    options: IndexOptions = IndexOptions(),
) -> float:
    """Return the recall@k of ``found``, using a brute-force search as ground truth."""
    exact = _rank_hits(
        _Tiles(vectors, queries, options).search(_scan_shard, k), k
    ).drop("rank")
    matched = exact.join(
        found.select("query_id", "vec_id", "rank"), ["query_id", "vec_id"], "left"
    )
    return matched.selectExpr("coalesce(try_divide(count(rank), count(*)), 1)").first()[
        0
    ]
