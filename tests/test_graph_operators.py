"""Test the graph operators on edge-case and worst-case topologies."""

import math
import random
from itertools import combinations, pairwise, product

import pytest

from tests import graph_model
from tests.metering import capture_metrics
from tests.support import assert_rows_equal, collect_rows
from watchmill.operators.graph.communities import detect_communities, optimize_labels
from watchmill.operators.graph.components import connected_components
from watchmill.operators.graph.cycles import strongly_connected_components
from watchmill.operators.graph.edges import symmetrize_edges, to_simple_edges
from watchmill.operators.graph.paths import nearest_origins, find_reachable_sinks
from watchmill.operators.graph.rank import page_rank
from watchmill.operators.graph.triangles import find_triangles
from watchmill.sources import scratch
from watchmill.sources.filesystem import SharedPath
from watchmill.sources.scratch import materialize


def create_edges_df(spark, arcs):
    return materialize(spark.createDataFrame(list(arcs), "src bigint, dst bigint"))


def create_nodes_df(spark, nodes):
    return spark.createDataFrame([(node,) for node in nodes], "node bigint")


def tangle() -> list[tuple[int, int]]:
    """Return a graph with random edges, a hub, chained cycles, isolated pairs, duplicates and min/max bigint IDs."""
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(90)] + [
        (node, 7) for node in range(100, 130)
    ]
    for start in (200, 203, 206):
        edges += [
            (start, start + 1),
            (start + 1, start + 2),
            (start + 2, start),
            (start + 2, start + 3),
        ]
    edges += [
        (300, 301),
        (302, 303),
        (303, 302),
        (-(2**63), 2**63 - 1),
        (2**63 - 1, -(2**63)),
        (129, 200),
        *edges[:5],
    ]
    return [(source, target) for source, target in edges if source != target]


def make_shuffled_chain(length: int) -> list[tuple[int, int]]:
    return list(pairwise(random.Random(5).sample(range(length), length)))


def make_sparse_graph(seed: int) -> list[tuple[int, int]]:
    """Return long, occasionally intersecting paths with short branches, bidirectional edges and cycles of varying length."""
    rng, edges = random.Random(seed), []
    for length in (2, 3, 4, 7, 8, 16, 25, 40, 60):
        path = rng.sample(range(500), length)
        edges += [
            *pairwise(path),
            *rng.choice([[], [(path[-1], path[0])], pairwise(path[::-1])]),
        ]
        edges += [
            (node, rng.randrange(500, 520))[:: rng.choice([1, -1])]
            for node in path[::5]
        ]
    return edges


@pytest.fixture
def writes(monkeypatch):
    """Record the paths of intermediate tables as they are written. Each operator iteration writes two."""
    paths = []
    original_write = scratch.write_and_reopen

    def write_spy(df, path, *options):
        paths.append(path)
        return original_write(df, path, *options)

    monkeypatch.setattr(scratch, "write_and_reopen", write_spy)
    return paths


parametrize_graphs = pytest.mark.parametrize(
    "arcs", [tangle(), make_sparse_graph(1)], ids=["tangle", "sparse"]
)


@parametrize_graphs
def test_connected_components(spark, arcs):
    assert_rows_equal(
        connected_components(create_edges_df(spark, arcs)), graph_model.components(arcs)
    )


@parametrize_graphs
def test_nearest_origins(spark, arcs):
    origins = {3, 11, 40, 300, 999, 2**63 - 1, arcs[-30][0]}
    actual_df = nearest_origins(
        symmetrize_edges(create_edges_df(spark, arcs)), create_nodes_df(spark, origins)
    )
    assert_rows_equal(actual_df, graph_model.find_nearest_origins(arcs, origins))


@parametrize_graphs
def test_strongly_connected_components(spark, arcs):
    assert_rows_equal(
        strongly_connected_components(create_edges_df(spark, arcs)),
        graph_model.find_cycle_components(arcs),
    )


@parametrize_graphs
def test_finds_sinks_through_cycles_and_branches(spark, arcs):
    assert_rows_equal(
        find_reachable_sinks(create_edges_df(spark, arcs)), graph_model.sinks(arcs)
    )


CHAIN_EDGES = make_shuffled_chain(1500)
FIRST = CHAIN_EDGES[0][0]
LAST = CHAIN_EDGES[-1][1]
CYCLE_EDGES = [*CHAIN_EDGES, (LAST, FIRST)]
SINGLE_COMPONENT_ROWS = [(node, 0, 1500) for node in range(1500)]


def bfs_from_first_node(arcs):
    return nearest_origins(
        symmetrize_edges(arcs), create_nodes_df(arcs.sparkSession, [FIRST])
    )


@pytest.mark.parametrize(
    ("operator", "arcs", "expected", "searches"),
    [
        (connected_components, CHAIN_EDGES, SINGLE_COMPONENT_ROWS, 1),
        (
            find_reachable_sinks,
            CHAIN_EDGES,
            [(node, LAST, 1499 - index) for index, (node, _) in enumerate(CHAIN_EDGES)],
            1,
        ),
        (
            bfs_from_first_node,
            CHAIN_EDGES,
            graph_model.find_nearest_origins(CHAIN_EDGES, [FIRST]),
            1,
        ),
        (
            bfs_from_first_node,
            CYCLE_EDGES,
            graph_model.find_nearest_origins(CYCLE_EDGES, [FIRST]),
            1,
        ),
        (strongly_connected_components, CHAIN_EDGES, [], 2),
        (strongly_connected_components, CYCLE_EDGES, SINGLE_COMPONENT_ROWS, 2),
    ],
    ids=[
        "components",
        "sinks",
        "distance-chain",
        "distance-ring",
        "cycles-chain",
        "cycles-ring",
    ],
)
def test_long_chains_and_cycles_converge_in_log_n_iterations(
    spark, writes, operator, arcs, expected, searches
):
    assert_rows_equal(operator(create_edges_df(spark, arcs)), expected)
    assert len(writes) / 2 / searches <= math.log2(1500) + 4


# Consecutive layers are fully connected, so no edge can be shortcut and a traversal needs one iteration per layer.
LAYERED_EDGES = [
    edge
    for layers in pairwise(range(start, start + 8) for start in range(0, 160, 8))
    for edge in product(*layers)
]
FUNNEL_EDGES = [*LAYERED_EDGES, *[(node, 160) for node in range(152, 160)]]


def bfs_from_node_zero(arcs):
    return nearest_origins(
        symmetrize_edges(arcs), create_nodes_df(arcs.sparkSession, [0])
    )


@pytest.mark.parametrize(
    ("operator", "expected", "directions"),
    [
        (bfs_from_node_zero, graph_model.find_nearest_origins(FUNNEL_EDGES, [0]), 2),
        (find_reachable_sinks, graph_model.sinks(FUNNEL_EDGES), 1),
    ],
    ids=["distance", "sinks"],
)
def test_only_compaction_rewrites_inactive_edges_and_it_deletes_old_tables(
    spark, writes, operator, expected, directions
):
    edges_df = create_edges_df(spark, FUNNEL_EDGES)
    with capture_metrics(spark) as metrics:
        assert_rows_equal(operator(edges_df), expected)
    # Allow for three compactions, plus the reversed edges that the sink search writes first.
    assert metrics.rows_written <= 4 * directions * len(FUNNEL_EDGES) + len(expected)
    remaining_paths = [path for path in writes[1:] if SharedPath(spark, path).exists()]
    assert len(writes) > 20 and spark.read.parquet(*remaining_paths).count() <= 2 * len(
        FUNNEL_EDGES
    ) + len(expected)


def test_trimming_dense_layers_upstream_of_cycle_rewrites_edges_only_on_compaction(
    spark,
):
    edges = [*FUNNEL_EDGES, (160, 161), (161, 160)]
    edges_df = create_edges_df(spark, edges)
    with capture_metrics(spark) as metrics:
        assert_rows_equal(
            strongly_connected_components(edges_df),
            graph_model.find_cycle_components(edges),
        )
    assert metrics.rows_written <= 4 * len(edges)


def test_chain_is_contracted_after_branches_are_pruned(spark, writes):
    chain_edges = make_shuffled_chain(300)
    edges = [
        *chain_edges,
        *[
            edge
            for node in range(300)
            for edge in pairwise((node, node + 1000, node + 2000))
        ],
    ]
    assert_rows_equal(
        bfs_from_node_zero(create_edges_df(spark, edges)),
        graph_model.find_nearest_origins(edges, [0]),
    )
    assert len(writes) / 2 <= math.log2(300) + 7


@pytest.mark.parametrize("iterations", [0, 5])
def test_page_rank(spark, iterations):
    nodes = {999, *graph_model.build_undirected_adjacency(tangle())}
    scores_df = page_rank(
        create_nodes_df(spark, nodes), create_edges_df(spark, tangle()), iterations
    )
    assert_rows_equal(
        scores_df, graph_model.page_rank(nodes, tangle(), iterations).items()
    )


def test_each_triangle_is_found_once(spark):
    adjacency = graph_model.build_undirected_adjacency(tangle())
    expected = [
        ([a, b, c],)
        for a in adjacency
        for b, c in combinations(sorted(adjacency[a]), 2)
        if a < b and c in adjacency[b]
    ]
    assert_rows_equal(
        find_triangles(to_simple_edges(create_edges_df(spark, tangle()))).selectExpr(
            "sort_array(array(a, b, c))"
        ),
        expected,
    )


def test_cliques_form_separate_communities_despite_bridges_and_hub(spark):
    cliques = [range(start, start + 5) for start in range(0, 200, 5)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(left[-1], right[0]) for left, right in pairwise(cliques)] + [
        (node, 999) for node in range(200)
    ]
    actual_df = (
        detect_communities(create_edges_df(spark, edges))
        .filter("node != 999")
        .drop("size")
    )
    assert_rows_equal(
        actual_df, [(node, clique[0]) for clique in cliques for node in clique]
    )


def test_labels_converge_where_synchronous_updates_would_oscillate(spark, writes):
    edges = (
        [(left, right) for left in range(4) for right in range(4, 8)]
        + [(10, 11)]
        + tangle()[:90]
    )
    edges_df = materialize(
        symmetrize_edges(to_simple_edges(create_edges_df(spark, edges))).selectExpr(
            "*", "500000L AS weight"
        )
    )
    converged_df = optimize_labels(
        edges_df,
        edges_df.selectExpr("src AS node", "src AS label").distinct(),
        price=10_000,
    )
    assert converged_df.select("label").distinct().count() < converged_df.count() / 2
    writes.clear()
    assert_rows_equal(
        optimize_labels(edges_df, converged_df, price=10_000),
        collect_rows(converged_df),
    )
    assert len(writes) == 1


def test_leaf_nodes_exit_hub_community_in_parallel(spark):
    edges_df = materialize(
        symmetrize_edges(
            create_edges_df(spark, product([0], range(1, 200)))
        ).selectExpr("*", "5000L AS weight")
    )
    labels_df = materialize(
        spark.range(200).selectExpr("id AS node", "if(id = 1, id, 0) AS label")
    )
    with capture_metrics(spark) as metrics:
        converged_df = optimize_labels(edges_df, labels_df, price=10_000)
    assert (
        converged_df.count() == 200
        and converged_df.groupBy("label").count().filter("count > 21").isEmpty()
    )
    assert metrics.rows_written <= 10 * 200
