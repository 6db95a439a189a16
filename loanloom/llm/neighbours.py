"""Approximate cosine nearest-neighbour search with multi-index hashing (Norouzi et al., 2012).

Vectors are encoded as binary codes using rotations learned by iterative quantization (Gong and
Lazebnik, 2011). Each code is split into m substrings, each indexed in its own hash table. Two codes
within Hamming distance r have a substring that differs in at most r / m bits, so probing the tables
with up to that many bit flips retrieves every code within the radius. Candidates are then reranked
by exact cosine similarity.

Each query expands its radius until any vector closer than its k-th result would have been retrieved
with high probability. Queries with close neighbours stop after a few probes; the rest approach a
full scan of the codes. The index is hash-partitioned into shards and the queries into blocks. The
hash includes the id, which bounds memory per task and distributes duplicate vectors evenly.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm import buffers
from loanloom.llm.corpus import bounded_sample
from loanloom.llm.scratch import stored
from loanloom.llm.shards import spread

SUBSTRINGS = 16
SUBSTRING_BITS = 12
SAMPLE_VECTORS = 8192
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4096
# Search radius margin, in standard deviations above the k-th result's expected Hamming distance.
CERTAINTY = 2.0

_ROTATION_STEPS = 20
# Limit rows per shard for high-dimensional vectors to keep the float64 matrix within 128 MB.
_SHARD_COMPONENTS = 1 << 24
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes vectors as binary codes using one learned projection per bit."""

    directions: np.ndarray
    substring_bits: int

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of substrings."""
        bits = (vectors @ self.directions > 0).reshape(
            len(vectors), -1, self.substring_bits
        )
        return (bits @ (1 << np.arange(self.substring_bits))).astype(np.uint16)


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `rows` (`vec_id`, `embedding`, `code`) with their row count and encoder."""

    rows: DataFrame
    size: int
    coder: BinaryEncoder


def build_index(
    vectors: DataFrame,
    num_substrings: int = SUBSTRINGS,
    substring_bits: int = SUBSTRING_BITS,
    sample_vectors: int = SAMPLE_VECTORS,
) -> VectorIndex:
    """Fit the rotations on at most `sample_vectors` vectors, then encode every vector.

    Rows are dropped if `vec_id` is null, or if `embedding` is null, is all zeros, contains a null
    or non-finite value, or does not have the most common dimension.
    """
    if not 1 <= substring_bits <= 16:
        raise ValueError("substring_bits must lie from 1 to 16")
    dimension = (
        _filter_valid_vectors(vectors).agg(F.mode(F.size("embedding"), True)).first()[0]
        or 1
    )
    vectors = _filter_valid_vectors(vectors).filter(F.size("embedding") == dimension)
    sample = bounded_sample(vectors, "vec_id", sample_vectors).toArrow()["embedding"]
    projections = _fit_projections(
        _to_scaled_matrix(sample, dimension), num_substrings * substring_bits
    )
    encoder = BinaryEncoder(projections, substring_bits)

    @F.arrow_udf("binary")
    def encode_vectors(embeddings: pa.Array) -> pa.Array:
        codes = encoder.substrings(_to_scaled_matrix(embeddings, dimension))
        return buffers.to_binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * num_substrings
        )

    index_df = stored(vectors.withColumn("code", encode_vectors("embedding")))
    return VectorIndex(index_df, index_df.count(), encoder)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    z_score: float = CERTAINTY,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find each query's approximate top `k` neighbours by cosine similarity, excluding its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact `score`; ties go to the smaller id.
    If fewer than `k` other rows exist, all are returned. Queries that fail the index's validation
    produce no rows. Duplicate ids on either side are deduplicated, keeping the highest score.
    """
    encoder = index.coder
    dimension = len(index.coder.directions)
    queries = _filter_valid_vectors(queries).filter(F.size("embedding") == dimension)
    shard_rows = min(shard_rows, _SHARD_COMPONENTS // dimension + 1)
    num_shards = index.size // shard_rows + 1
    num_blocks = queries.count() // block_queries + 1

    def search_tile(rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        hits = []
        if len(rows) and len(query_rows):
            shard = _Shard(rows, dimension, encoder.substring_bits)
            vectors = _to_scaled_matrix(query_rows["embedding"], dimension)
            for query in zip(
                query_rows["vec_id"].to_pylist(), vectors, encoder.substrings(vectors)
            ):
                hits += shard.search(*query, k, z_score)
        columns = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.Table.from_pylist(hits, pa.schema(columns))

    def group_by_tile(rows: DataFrame, shard: Column, block: Column):
        tiled_df = rows.distinct().withColumn("shard", shard).withColumn("block", block)
        return spread(tiled_df, "shard", "block").groupBy("shard", "block")

    hits = (
        group_by_tile(
            index.rows, _hash_bucket(num_shards), _explode_buckets(num_blocks)
        )
        .cogroup(
            group_by_tile(
                queries, _explode_buckets(num_shards), _hash_bucket(num_blocks)
            )
        )
        .applyInArrow(search_tile, _HITS_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class SubstringTables:
    """One hash table for each of the m code substrings, stored in a single pair of arrays.

    Search step t probes table t mod m with every combination of t div m bit flips. By the
    pigeonhole principle, a code missed by all steps up to r has a Hamming distance greater than r.
    """

    def __init__(self, codes: np.ndarray, substring_bits: int):
        self.codes, num_tables = codes, codes.shape[1]
        self.bits = num_tables * substring_bits
        self._table_starts = np.arange(num_tables) << substring_bits
        buckets = (codes + self._table_starts).ravel()
        self._rows = np.argsort(buckets, kind="stable") // num_tables
        self._sizes = np.bincount(buckets, minlength=num_tables << substring_bits)
        self._starts = buffers.lengths_to_offsets(self._sizes)

        table_ids, masks = np.divmod(
            np.arange(num_tables << substring_bits), 1 << substring_bits
        )
        steps = np.bitwise_count(masks).astype(np.int64) * num_tables + table_ids
        probe_order = np.argsort(steps, kind="stable")
        self._probe_tables = table_ids[probe_order]
        self._probe_flips = masks[probe_order]
        self._step_starts = buffers.lengths_to_offsets(np.bincount(steps))

    def probe(self, code: np.ndarray, first_step: int, last_step: int) -> np.ndarray:
        """Return the row indices in the buckets probed by these steps, possibly with duplicates."""
        probes = slice(self._step_starts[first_step], self._step_starts[last_step + 1])
        query_buckets = code + self._table_starts
        buckets = query_buckets[self._probe_tables[probes]] ^ self._probe_flips[probes]
        return self._rows[
            buffers.concat_ranges(self._starts[buckets], self._sizes[buckets])
        ]


class HammingBall:
    """Incremental search for codes within an increasing Hamming `radius` of a query code."""

    def __init__(self, tables: SubstringTables, code: np.ndarray):
        self.radius = -1
        self._tables, self._code = tables, code
        self._is_met = np.zeros(len(tables.codes), bool)
        self._outside = self._distances = np.zeros(0, np.int64)

    def widen(self, radius: int) -> np.ndarray:
        """Expand to `radius` and return the rows within it that were outside the previous one."""
        was_seen = self._is_met.copy()
        self._is_met[self._tables.probe(self._code, self.radius + 1, radius)] = True
        new_rows = np.flatnonzero(self._is_met != was_seen)
        new_dists = np.bitwise_count(self._tables.codes[new_rows] ^ self._code).sum(
            axis=1, dtype=int
        )
        rows = np.append(self._outside, new_rows)
        dists = np.append(self._distances, new_dists)
        self.radius, is_outside = radius, dists > radius
        self._outside, self._distances = rows[is_outside], dists[is_outside]
        return rows[~is_outside]


class _Shard:
    """An in-memory index shard searched by a single task."""

    def __init__(self, rows: pa.Table, dimension: int, substring_bits: int):
        codes, _ = buffers.flatten_bytes(rows["code"].combine_chunks())
        codes = codes.view(np.uint16).reshape(len(rows), -1)
        self._tables = SubstringTables(codes, substring_bits)
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_scaled_matrix(rows["embedding"], dimension)
        self._norms = np.linalg.norm(self._vectors, axis=1)

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        code: np.ndarray,
        k: int,
        z_score: float,
    ) -> list[dict]:
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        ball = HammingBall(self._tables, code)
        num_bits = self._tables.bits
        target_radius = num_bits
        while ball.radius < target_radius:
            rows = ball.widen(min(ball.radius + len(code), target_radius))
            if len(rows := rows[self._ids[rows] != query_id]):
                # Sum row by row so identical vectors get identical scores regardless of position.
                dot_products = (self._vectors[rows] * vector).sum(axis=1)
                cosines = dot_products / (self._norms[rows] * np.linalg.norm(vector))
                ids, scores = _top_k(
                    np.append(ids, self._ids[rows]), np.append(scores, cosines), k
                )
            if len(ids) == k:
                flip_prob = np.arccos(np.clip(scores[-1], -1, 1)) / np.pi
                stddev = np.sqrt(num_bits * flip_prob * (1 - flip_prob))
                target_radius = min(
                    math.ceil(num_bits * flip_prob + z_score * stddev), num_bits
                )
        return [
            {"query_id": query_id, "vec_id": i, "score": s} for i, s in zip(ids, scores)
        ]


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` distinct ids and their scores, in descending score order."""
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.selectExpr("bigint(vec_id)", "embedding")


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Return float64 rows scaled by powers of two, keeping squares in range and cosines exact."""
    matrix = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimension)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _fit_projections(sample: np.ndarray, num_bits: int) -> np.ndarray:
    """Fit projections by iterative quantization (ITQ), starting from random rotations.

    The sample is not centred, so the probability that a bit differs still depends on the angle.
    """
    dimension = sample.shape[1]
    rng = np.random.default_rng(0)
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rotations = []
    for offset in range(0, num_bits, dimension):
        rotation, _ = np.linalg.qr(
            rng.normal(size=(dimension, min(dimension, num_bits - offset)))
        )
        for _ in range(_ROTATION_STEPS):
            target = sample.T @ np.sign(sample @ rotation) + rotation
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vt
        rotations.append(rotation)
    return np.hstack(rotations)
