import random
from collections import defaultdict
from itertools import pairwise

from pulseloom.operators.components import connected_components
from pulseloom.session import default_settings
from tests.support.compare import collect_sorted_rows


def collect_components(spark, edges: list[tuple]) -> list[list[int]]:
    nodes_by_component = defaultdict(list)
    labels_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    for node, component in collect_sorted_rows(labels_df):
        nodes_by_component[component].append(node)
    return sorted(nodes_by_component.values())


def test_long_chains_and_stars_are_connected_across_arrow_batches(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-(2**61), 2**61), 3000)
    chain = nodes[:2000]
    star = nodes[2000:2900]
    pair_nodes = nodes[2900:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [*pairwise(chain), *[(star[0], leaf) for leaf in star], *pairs, *pairs]
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert collect_components(spark, edges) == sorted(
            map(sorted, [chain, star, *pairs])
        )


def test_self_loops_are_ignored(spark):
    assert collect_components(spark, [(1, 1)]) == []
