from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlens.llm.components import spanning_edges, with_component
from cartlens.llm.tiles import find_candidate_members, build_tiles
from tests.llm.graphs import reference_connected_components
from tests.support import assert_rows_equal, table


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=40))
def test_spanning_edges_preserve_components(edges):
    a, b = spanning_edges(*np.array(edges, int).reshape(-1, 2).T)
    assert len(a) < 20 and reference_connected_components(
        20, zip(a, b)
    ) == reference_connected_components(20, edges)


def test_finds_components_of_chain_star_and_isolated_nodes(spark):
    edges = [
        *pairwise(range(120)),
        *((leaf, 150) for leaf in range(121, 200)),
        (5, 4),
        (203, 203),
    ]
    nodes = table(
        spark, "node long, name long", *((node, node or None) for node in range(205))
    )
    actual = with_component(nodes, table(spark, "a long, b long", *edges)).select(
        "node", "component"
    )
    assert_rows_equal(
        actual,
        [
            (node, root or 1)
            for node, root in enumerate(reference_connected_components(205, edges))
        ],
    )


def test_bounded_tiles_cover_each_non_clique_pair_once(spark):
    buckets = {
        1: dict.fromkeys(range(90)),
        2: {**dict.fromkeys(range(80), 7), 80: None, 81: None},
        3: dict.fromkeys(range(50), 7),
        4: {0: 7, 1: 7, 2: 8},
        5: {0: None},
    }
    rows = [
        (bucket, node, clique)
        for bucket, nodes in buckets.items()
        for node, clique in nodes.items()
    ]
    candidates = find_candidate_members(
        table(spark, "bucket long, node long, clique int", *rows), 10
    )
    pair_counts = Counter()
    for tile in build_tiles(
        candidates.withColumn("home", F.col("bucket")), F.col("node"), ["home"]
    ).collect():
        items = tile["items"]
        assert len(items) <= 40
        pairs = (
            combinations(items, 2)
            if tile.diagonal
            else product(items[: tile.split], items[tile.split :])
        )
        pair_counts.update((tile.home, *sorted(pair)) for pair in pairs)
    expected = [
        (bucket, a, b)
        for bucket in (1, 2, 4)
        for a, b in combinations(buckets[bucket], 2)
    ]
    assert pair_counts == Counter(
        (bucket, a, b) for bucket, a, b in expected if bucket != 2 or b >= 80
    )
