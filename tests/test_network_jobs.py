"""Test the full-graph jobs against brute-force results. Nodes are (id, type) tuples to match the jobs' sort order."""

import re
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from tests import graph_model
from tests.feed_model import get_feed_model
from tests.store_model import normalize_name, full_name, listed
from tests.support import assert_rows_equal, collect_rows, write_tables
from watchmill import open_tables
from watchmill.network import build_subject_graph
from watchmill.plans import discovery, neighbourhoods, network_analysis


def expected_nodes(data_dir: str) -> set:
    return {subject[::-1] for subject in get_feed_model(data_dir).stored}


def expected_edges(data_dir: str, predicate=lambda link: True) -> set:
    nodes = expected_nodes(data_dir)
    links = filter(predicate, get_feed_model(data_dir).table("associations"))
    edges = {
        ((link.source_id, link.source_type), (link.target_id, link.target_type))
        for link in links
    }
    return {
        (source, target)
        for source, target in edges
        if source != target and {source, target} <= nodes
    }


def is_ownership(link) -> bool:
    return (
        link.relationship_code == 20
        and not link.is_former
        and link.source_type == "ENTITY"
    )


@pytest.mark.parametrize(
    "largest_id", [2**59 - 1, 2**63 - 1], ids=["computed", "ranked"]
)
@pytest.mark.parametrize("include_dangling", [False, True])
def test_node_ids_preserve_order_and_round_trip(
    spark, tmp_path, largest_id, include_dangling
):
    ids = [-largest_id, -1, 0, 1, largest_id]
    stored_nodes = [
        (subject_id, subject_type)
        for subject_id in ids
        for subject_type in ("ENTITY", "PERSON")
    ]
    endpoints = sorted([*stored_nodes, (-1, "VESSEL"), (1, "person"), (7, "PERSON")])
    columns = ("source_id", "source_type", "target_id", "target_type")
    data_dir = write_tables(
        tmp_path,
        persons=[dict(person_id=subject_id) for subject_id in ids],
        entities=[dict(entity_id=subject_id) for subject_id in ids],
        associations=[
            dict(zip(columns, source + target))
            for source, target in pairwise(endpoints)
        ],
    )
    graph = build_subject_graph(open_tables(spark, data_dir), include_dangling)
    nodes = endpoints if include_dangling else stored_nodes
    assert [
        (row.subject_id, row.subject_type)
        for row in graph.nodes.orderBy("node").collect()
    ] == nodes
    edges_df = graph.named(graph.arcs(), source="src", target="dst").select(*columns)
    assert_rows_equal(
        edges_df,
        [
            source + target
            for source, target in pairwise(endpoints)
            if source in nodes and target in nodes
        ],
    )


def test_network_components(spark, data_dir):
    components = graph_model.components(
        expected_edges(data_dir), expected_nodes(data_dir)
    )
    expected = [
        (*node[::-1], *min_node[::-1], size) for node, min_node, size in components
    ]
    assert_rows_equal(network_analysis.network_components(spark, data_dir), expected)


def test_sanction_distance(spark, data_dir):
    origins = [subject[::-1] for subject in listed(data_dir)]
    distances = graph_model.find_nearest_origins(
        expected_edges(data_dir, lambda link: not link.is_former), origins
    )
    expected = [(*node[::-1], hops, *origin[::-1]) for node, origin, hops in distances]
    assert_rows_equal(network_analysis.sanction_distance(spark, data_dir), expected)


def test_ultimate_owners(spark, data_dir):
    reachable_sinks = graph_model.sinks(expected_edges(data_dir, is_ownership))
    expected = [
        (node[0], *owner[::-1], hops, owner[::-1] in listed(data_dir))
        for node, owner, hops in reachable_sinks
    ]
    assert_rows_equal(network_analysis.ultimate_owners(spark, data_dir), expected)


def test_entities_owned_by_sanctioned_subjects(spark, data_dir):
    owners_by_entity = graph_model.build_adjacency(
        expected_edges(data_dir, is_ownership)
    )
    expected = []
    for entity in owners_by_entity:
        owner_distances = graph_model.bfs_distances(owners_by_entity, entity).items()
        hops, owner = min(
            (
                (hops, node)
                for node, hops in owner_distances
                if node[::-1] in listed(data_dir)
            ),
            default=(0, None),
        )
        if hops:
            expected.append((entity[0], *owner[::-1], hops))
    assert_rows_equal(network_analysis.owned_by_sanctioned(spark, data_dir), expected)


def test_ownership_cycles(spark, data_dir):
    expected = [
        (node[0], min_node[0], size)
        for node, min_node, size in graph_model.find_cycle_components(
            expected_edges(data_dir, is_ownership)
        )
    ]
    assert_rows_equal(network_analysis.ownership_cycles(spark, data_dir), expected)


def test_network_rank(spark, data_dir):
    scores = {
        (row.subject_id, row.subject_type): row.score
        for row in collect_rows(network_analysis.network_rank(spark, data_dir))
    }
    assert scores == pytest.approx(
        graph_model.page_rank(expected_nodes(data_dir), expected_edges(data_dir)),
        rel=1e-11,
    )


def test_duplicate_person_clusters(spark, data_dir):
    model = get_feed_model(data_dir)
    birth_dates = defaultdict(set)
    ids_by_match_key = defaultdict(set)

    def filter_to_stored_persons(rows):
        return [
            row
            for row in rows
            if row.subject_type == "PERSON"
            and ("PERSON", row.subject_id) in model.stored
        ]

    for fact in filter_to_stored_persons(model.facts("date")):
        if fact.date_type_id == 1:
            birth_dates[fact.subject_id].add(
                (fact.date_day, normalize_name(fact.date_month), fact.date_year)
            )
    for name in filter_to_stored_persons(model.table("subject_names")):
        for birth_date in birth_dates[name.subject_id] if name.is_primary else ():
            ids_by_match_key[normalize_name(full_name(name)), *birth_date].add(
                name.subject_id
            )
    for fact in filter_to_stored_persons(model.facts("document")):
        if re.search(
            "[1-9]",
            document_number := re.sub(
                "[^A-Za-z0-9]", "", fact.document_number or ""
            ).lower(),
        ):
            ids_by_match_key[fact.document_type, document_number].add(fact.subject_id)
    match_edges = [
        edge
        for key, person_ids in ids_by_match_key.items()
        if None not in key
        for edge in pairwise(person_ids)
    ]
    assert_rows_equal(
        discovery.duplicate_person_clusters(spark, data_dir),
        graph_model.components(match_edges),
    )


def test_each_edge_case_subject_belongs_to_one_connected_community(spark, odd_dir):
    rows = collect_rows(discovery.network_communities(spark, odd_dir))
    community_by_node = {
        (row.subject_id, row.subject_type): (row.community_id, row.community_type)
        for row in rows
    }
    internal_edges = [
        (source, target)
        for source, target in expected_edges(odd_dir)
        if community_by_node[source] == community_by_node[target]
    ]
    actual = [
        (node, community_by_node[node], row.community_size)
        for node, row in zip(community_by_node, rows, strict=True)
    ]
    assert sorted(actual) == sorted(
        graph_model.components(internal_edges, expected_nodes(odd_dir))
    )


def test_communities_are_connected_and_small_with_high_modularity(spark, samples):
    data_dir = str(samples / "sf0.01")
    rows = collect_rows(discovery.network_communities(spark, data_dir))
    community_by_node = {
        (row.subject_id, row.subject_type): (row.community_id, row.community_type)
        for row in rows
    }
    edges = {tuple(sorted(edge)) for edge in expected_edges(data_dir)}
    internal_edges = [
        (left, right)
        for left, right in edges
        if community_by_node[left] == community_by_node[right]
    ]
    assert sorted(
        graph_model.components(internal_edges, expected_nodes(data_dir))
    ) == sorted(
        (node, community_by_node[node], row.community_size)
        for node, row in zip(community_by_node, rows, strict=True)
    )
    assert max(row.community_size for row in rows) < len(rows) / 20
    volumes = Counter(community_by_node[node] for edge in edges for node in edge)
    modularity = len(internal_edges) / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )
    assert modularity > 0.45


@pytest.mark.parametrize("min_score", [0.5, 0.9])
def test_suggests_all_unlinked_pairs_meeting_min_score(spark, data_dir, min_score):
    model = get_feed_model(data_dir)
    edges = expected_edges(data_dir)
    nodes_by_feature = defaultdict(set)
    for node, neighbours in graph_model.build_undirected_adjacency(edges).items():
        nodes_by_feature["associate", node] = neighbours
    for fact in model.facts("address"):
        address = (
            fact.country_code,
            normalize_name(fact.city),
            normalize_name(fact.address_line),
        )
        nodes_by_feature["address", *address].add((fact.subject_id, fact.subject_type))
    for fact in model.facts("source"):
        nodes_by_feature["source", fact.info_source_id].add(
            (fact.subject_id, fact.subject_type)
        )
    features_by_node = defaultdict(set)
    for feature in [feature for feature in nodes_by_feature if None not in feature]:
        nodes_by_feature[feature] &= (
            expected_nodes(data_dir)
            if feature[0] != "associate"
            else nodes_by_feature[feature]
        )
        for node in nodes_by_feature[feature]:
            features_by_node[node].add(feature)

    expected = {}
    for left, right in combinations(sorted(features_by_node), 2):
        if (
            len(shared_features := features_by_node[left] & features_by_node[right])
            >= 2
            and not {(left, right), (right, left)} & edges
        ):
            if (
                score := sum(
                    Fraction(1, len(nodes_by_feature[feature]) - 1)
                    for feature in shared_features
                )
            ) >= Fraction(str(min_score)):
                type_counts = Counter(feature[0] for feature in shared_features)
                expected[
                    *left[::-1],
                    *right[::-1],
                    type_counts["associate"],
                    type_counts["address"],
                    type_counts["source"],
                ] = float(score)
    rows = discovery.suggest_missing_links(
        spark, data_dir, min_score=min_score
    ).collect()
    assert len(rows) == len(expected)
    assert {row[:-1]: row.score for row in rows} == pytest.approx(expected)


def test_batch_networks_match_single_network_lookup(spark, odd_dir):
    tables = open_tables(spark, odd_dir)
    batch_df = neighbourhoods.sanctioned_networks(
        spark, odd_dir, as_of=date(2024, 2, 1), depth=3, limit=150
    )
    person_id = batch_df.filter("depth = 3").first().person_id
    single_df = neighbourhoods.get_network(
        tables, person_id, "person", depth=3, limit=150
    )
    assert_rows_equal(
        batch_df.filter(f"person_id = {person_id}").drop("person_id", "row_no"),
        collect_rows(single_df),
    )


@pytest.mark.parametrize(
    ("start_id", "start_type"), [(None, "PERSON"), (1, ""), (1, None)]
)
def test_get_network_requires_start_id_and_type(spark, odd_dir, start_id, start_type):
    with pytest.raises(ValueError, match="start"):
        neighbourhoods.get_network(open_tables(spark, odd_dir), start_id, start_type)
