"""All-pairs comparison within buckets that may be heavily skewed.

Each bucket's distinct members are hash-partitioned into chunks, and each pair of chunks becomes one
row, a *tile*. Every pair of members is compared in exactly one tile. Tiles are roughly the requested
size and are distributed across tasks, so large buckets need no truncation and pairs are never materialised.

Members may belong to a ``clique`` whose pairs are known to match. If a bucket contains a single
clique, its members are compared only with non-members, so the cost is not quadratic in the clique size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.spreading import prepare_for_skew_join


def find_candidate_members(members: DataFrame, chunk_rows: int) -> DataFrame:
    """Return the members (``bucket``, ``node``, nullable ``clique``) that need at least one comparison.

    Adds each member's ``chunk`` and ``partner_chunks``; it is compared with chunks 0 to ``partner_chunks - 1``.
    """
    clique_size = F.when(
        F.min("clique") == F.max("clique"), F.count("clique")
    ).otherwise(0)
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.ceil((F.count("*") - clique_size) / chunk_rows).alias("loose"),
        F.ceil(clique_size / chunk_rows).alias("settled"),
    )
    non_clique_size = F.col("loose")
    clique_size = F.col("settled")
    node_hash = F.xxhash64("node")
    bucket_stats = bucket_stats.filter((F.col("members") > 1) & (non_clique_size > 0))
    in_clique = F.isnotnull("clique") & (clique_size > 0)
    return members.join(prepare_for_skew_join(bucket_stats, "bucket"), "bucket").select(
        *members.columns,
        F.when(in_clique, non_clique_size + F.pmod(node_hash, clique_size))
        .otherwise(F.pmod(node_hash, non_clique_size))
        .alias("chunk"),
        F.when(in_clique, non_clique_size)
        .otherwise(non_clique_size + clique_size)
        .alias("partner_chunks"),
    )


def build_tiles(
    candidates: DataFrame, item: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect ``item`` for each ``node`` from ``find_candidate_members`` into tiles, grouped by ``group_cols``.

    In a ``diagonal`` tile, callers should compare all ``items`` pairwise. In any other tile, they
    should compare the first ``split`` items with the rest.
    """
    chunk = F.col("chunk")
    other_chunk = F.col("other")
    return (
        candidates.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("partner_chunks") - 1))
        )
        .groupBy(
            "bucket",
            *group_cols,
            F.least(chunk, other_chunk).alias("low"),
            F.greatest(chunk, other_chunk).alias("high"),
        )
        .agg(
            F.collect_list(F.when(chunk <= other_chunk, item)).alias("left"),
            F.collect_list(F.when(chunk > other_chunk, item)).alias("right"),
        )
        .select(
            *group_cols,
            (F.col("low") == F.col("high")).alias("diagonal"),
            F.size("left").alias("split"),
            F.concat("left", "right").alias("items"),
        )
    )
