"""Near-duplicate detection using Euclidean p-stable LSH (Datar et al., 2004) and exact cosine similarity.

Unit vectors with high cosine similarity are close in Euclidean distance. Each hash table quantises
random Gaussian projections, so nearby vectors tend to share a bucket; these candidate pairs are then
verified exactly. Projections per table grow with the dataset to keep random collisions rare, and the
number of tables is chosen to meet the requested false-negative rate at the similarity threshold.

Duplicates skip pairwise comparison. Identical vectors are deduplicated into one node. Vectors within
half the threshold angle of a common centre form a clique, so large clusters of near-duplicates are
counted rather than compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.batches import lengths_to_offsets, slices_by_size
from cartlens.llm.components import spanning_edges, with_component
from cartlens.llm.tiles import find_candidate_members, build_tiles
from cartlens.operators.spreading import prepare_for_skew_join
from cartlens.runtime import checkpoint

# Quantisation width, as a multiple of the distance between vectors at the similarity threshold.
_BUCKET_WIDTH = 4
# Expected number of collisions with unrelated vectors, per vector and hash table.
_RANDOM_COLLISION_TARGET = 0.1
_PROJECTIONS_PER_BATCH = 1 << 21
# Sample size for detecting dense clusters, and the minimum number of sampled vectors per cluster.
_DENSITY_SAMPLE, _DENSE_FROM = 1024, 4


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash tables, each quantising ``projections`` random projections in steps of ``width``."""

    tables: int
    projections: int
    width: float
    seed: int
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def plan(
        cls, num_vectors: int, min_cosine: float, miss_rate: float, seed: int
    ) -> Self:
        """Choose LSH parameters to find pairs at or above ``min_cosine`` among ``num_vectors`` comparable vectors."""
        distance = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = _BUCKET_WIDTH * distance
        p_unrelated = collision_probability(math.sqrt(2), width)
        projections = math.ceil(
            math.log(_RANDOM_COLLISION_TARGET / max(num_vectors, 1))
            / math.log(p_unrelated)
        )
        table_recall = collision_probability(distance, width) ** projections
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-table_recall)),
            projections,
            width,
            seed,
        )

    def cells(
        self, unit_vectors: np.ndarray, tables: slice = slice(None)
    ) -> np.ndarray:
        """Return bucket hashes with one row per unit vector and one column per hash table.

        Vectors and directions are rounded to binary fractions so that their dot products are exact.
        This makes the hashes deterministic across machines and batches.
        """
        directions, shifts, multipliers = (
            param[tables] for param in self._draw(unit_vectors.shape[1])
        )
        projected = np.tensordot(
            np.round(unit_vectors * 2**24) / 2**24, directions, (1, 2)
        )
        return (
            np.floor(projected / self.width + shifts).astype(np.int64) * multipliers
        ).sum(axis=2)

    def _draw(self, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            shape = (self.tables, self.projections)
            directions = (
                np.round(rng.standard_normal((*shape, dimensions)) * 2**12) / 2**12
            )
            self._drawn[dimensions] = (
                directions,
                rng.random(shape),
                rng.integers(2**62, size=shape),
            )
        return self._drawn[dimensions]


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide in one quantised Gaussian projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def embedding_groups(
    df: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
    min_cosine: float = 0.93,
    *,
    miss_rate: float = 0.001,
    chunk_rows: int = 512,
    seed: int = 42,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning each row's key, ``n_links``, ``component_id`` and ``kept``.

    Rows match if they have the same ``within`` value and their double-precision cosine similarity is at
    least ``min_cosine``. There are no false positives. The false-negative rate is ``miss_rate`` at the
    threshold and much lower for more similar pairs. ``n_links`` counts a row's matches, ``component_id``
    is the minimum key in its connected component, and ``kept`` flags the rows with that key.

    A row has no matches if its ``within`` value is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are not compared. Duplicate rows
    match each other. Null keys are ignored when choosing a component ID. Other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1.")
    scope = F.lit(0) if within is None else F.col(within)
    vectors = df.select(
        F.col(key_col).alias("key"),
        scope.alias("scope"),
        F.col(vector_col).alias("vector"),
    )
    nodes = checkpoint(
        vectors.filter(F.isnotnull("scope") & _is_finite_nonzero(F.col("vector")))
        .groupBy("scope", "vector")
        .agg(F.min("key").alias("name"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    hashing = PStableLSH.plan(max_scope_size, min_cosine, miss_rate, seed)
    edges = _build_similarity_edges(nodes, hashing, min_cosine, chunk_rows)

    degrees = edges.groupBy(F.col("a").alias("node")).agg(F.sum("rows").alias("linked"))
    components = with_component(nodes, edges).join(degrees, "node", "left")
    component_id = F.coalesce("component", "key")
    return vectors.join(components, ["scope", "vector"], "left").select(
        F.col("key").alias(key_col),
        (F.zeroifnull("linked") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity.
    return F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )


def _build_similarity_edges(
    nodes: DataFrame, hashing: PStableLSH, min_cosine: float, chunk_rows: int
) -> DataFrame:
    """Build edges ``(a, b)`` spanning each component. Summing ``rows`` by ``a`` gives that node's match count."""
    clique_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    assign = partial(
        _assign_buckets,
        hashing=hashing,
        centres=_find_dense_centres(nodes, clique_cosine),
        cosine=clique_cosine,
    )
    scoped = nodes.select("node", F.xxhash64("scope").alias("scope"), "vector")
    bucketed = checkpoint(
        scoped.mapInArrow(assign, "node long, clique int, buckets array<long>")
    )

    members = bucketed.select(
        "node", "clique", F.posexplode("buckets").alias("table", "bucket")
    )
    candidates = (
        find_candidate_members(members, chunk_rows)
        .join(nodes, "node")
        .withColumn("width", F.size("vector"))
    )
    item = F.struct(
        "node", "copies", F.coalesce("clique", F.lit(-1)).alias("clique"), "vector"
    )
    tiles = build_tiles(candidates, item, ["scope", "width", "table"]).drop("scope")
    verify = partial(_verify_candidates, hashing=hashing, min_cosine=min_cosine)
    verified_edges = tiles.mapInArrow(verify, "a long, b long, rows long")

    clique_nodes = bucketed.filter(F.isnotnull("clique")).join(nodes, "node")
    cliques = clique_nodes.groupBy("scope", "clique").agg(
        F.min("node").alias("b"), F.sum("copies").alias("all")
    )
    clique_edges = clique_nodes.join(
        prepare_for_skew_join(cliques, "clique"), ["scope", "clique"]
    )
    edges = verified_edges.union(
        clique_edges.select("node", "b", F.col("all") - F.col("copies"))
    )
    return checkpoint(edges.groupBy("a", "b").agg(F.sum("rows").alias("rows")))


def _find_dense_centres(nodes: DataFrame, cosine: float) -> dict[int, np.ndarray]:
    """Find the centres of dense clusters, keyed by dimension. They save comparisons without reducing recall."""
    sample = (
        nodes.orderBy(F.xxhash64("vector"))
        .select("vector")
        .limit(_DENSITY_SAMPLE)
        .toArrow()
    )
    centres_by_dim = {}
    for _, unit_vectors in _group_by_dimension(sample["vector"].combine_chunks()):
        adjacency = unit_vectors @ unit_vectors.T >= cosine
        centres = []
        while (
            cluster_mask := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= _DENSE_FROM:
            centres.append(unit_vectors[cluster_mask].mean(axis=0))
            adjacency[cluster_mask] = adjacency[:, cluster_mask] = False
        if centres:
            centres_by_dim[unit_vectors.shape[1]] = _l2_normalize(np.array(centres))
    return centres_by_dim


def _assign_buckets(
    batches: Iterator[pa.RecordBatch],
    hashing: PStableLSH,
    centres: dict[int, np.ndarray],
    cosine: float,
) -> Iterator[pa.RecordBatch]:
    """Assign each node a bucket in every hash table, and a clique ID if it lies in a dense cluster."""
    for batch in batches:
        for row_slice in slices_by_size(
            np.full(len(batch), hashing.tables * hashing.projections),
            _PROJECTIONS_PER_BATCH,
        ):
            for indices, unit_vectors in _group_by_dimension(
                batch["vector"][row_slice]
            ):
                cliques = pa.nulls(len(indices), pa.int32())
                if unit_vectors.shape[1] in centres:
                    similarities = unit_vectors @ centres[unit_vectors.shape[1]].T
                    cliques = pa.array(
                        similarities.argmax(axis=1),
                        pa.int32(),
                        similarities.max(axis=1) < cosine,
                    )
                scopes = batch["scope"][row_slice].to_numpy()[indices, None]
                hashes = (
                    hashing.cells(unit_vectors) + scopes + np.arange(hashing.tables)
                )
                buckets = pa.ListArray.from_arrays(
                    np.arange(len(indices) + 1) * hashing.tables, hashes.ravel()
                )
                nodes = batch["node"][row_slice].take(indices)
                yield pa.record_batch(
                    {"node": nodes, "clique": cliques, "buckets": buckets}
                )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], hashing: PStableLSH, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Verify each tile by exact cosine similarity, counting a pair only in the first table where it collides."""
    for batch in batches:
        *scalar_columns, vectors = batch["items"].flatten().flatten()
        nodes, row_counts, cliques = (column.to_numpy() for column in scalar_columns)
        values = vectors.flatten().to_numpy()
        value_offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
        tile_offsets = lengths_to_offsets(
            batch["items"].value_lengths().to_numpy()
        ).tolist()
        tile_metadata = (
            batch[name].to_pylist() for name in ("table", "diagonal", "split")
        )
        match_counts = np.zeros(len(nodes), np.int64)
        roots = nodes.copy()
        for start, stop, table, diagonal, split in zip(
            tile_offsets, tile_offsets[1:], *tile_metadata
        ):
            unit_vectors = _l2_normalize(
                values[value_offsets[start] : value_offsets[stop]].reshape(
                    stop - start, -1
                )
            )
            right_start = 0 if diagonal else split
            a, b = np.nonzero(
                unit_vectors[:split] @ unit_vectors[right_start:].T >= min_cosine
            )
            a, b = a + start, b + start + right_start
            is_new_pair = (a < b) & ((cliques[a] != cliques[b]) | (cliques[a] < 0))
            a, b = a[is_new_pair], b[is_new_pair]
            for prior_table in range(table):
                if not len(a):
                    break
                hashes = hashing.cells(
                    unit_vectors, slice(prior_table, prior_table + 1)
                )[:, 0]
                is_new_pair = hashes[a - start] != hashes[b - start]
                a, b = a[is_new_pair], b[is_new_pair]
            if len(a):
                np.add.at(
                    match_counts,
                    np.concatenate([a, b]),
                    row_counts[np.concatenate([b, a])],
                )
                member_indices, root_indices = spanning_edges(a, b)
                roots[member_indices] = nodes[root_indices]
        yield pa.record_batch({"a": nodes, "b": roots, "rows": match_counts}).filter(
            pa.array(match_counts > 0)
        )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and L2-normalised matrix."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, _l2_normalize(
            vectors.take(indices).flatten().to_numpy().reshape(-1, dim)
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision, rescaling first to avoid overflow or underflow when squaring."""
    scaled = np.divide(
        vectors, np.abs(vectors).max(axis=1, keepdims=True), dtype=np.float64
    )
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
