"""Graph analytics over the full network of stored subjects, with no limit on path length."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchmill.network import SubjectGraph, build_subject_graph
from watchmill.operators.graph.components import connected_components
from watchmill.operators.graph.cycles import strongly_connected_components
from watchmill.operators.graph.edges import (
    join_endpoint_attributes,
    symmetrize_edges,
    reverse_arcs,
    to_simple_edges,
)
from watchmill.operators.graph.paths import nearest_origins, find_reachable_sinks
from watchmill.operators.graph.rank import page_rank
from watchmill.schema import SUBJECT_KEY
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Tables, open_tables
from watchmill.views import (
    OWNED_BY_CODE,
    DEFAULT_REPORT_DATE,
    rename_subject_key,
    with_sanctioned_flag,
    get_active_sanctions,
)

_CURRENT_LINK_FILTER = "is_former IS NOT TRUE"
_OWNERSHIP_FILTER = f"relationship_code = {OWNED_BY_CODE} AND source_type = 'ENTITY' AND {_CURRENT_LINK_FILTER}"


def _get_sanctioned_nodes(
    graph: SubjectGraph, tables: Tables, as_of: date
) -> DataFrame:
    return graph.numbered(get_active_sanctions(tables, as_of)).select("node").distinct()


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every subject with the smallest member and the size of its connected component."""
    graph = build_subject_graph(open_tables(spark, data_dir))
    return graph.grouped(connected_components(materialize(graph.arcs())), "component")


def sanction_distance(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the nearest sanctioned subject and hop count for every subject connected to one by current links."""
    tables = open_tables(spark, data_dir)
    graph = build_subject_graph(tables)
    edges = symmetrize_edges(
        materialize(to_simple_edges(graph.arcs(_CURRENT_LINK_FILTER)))
    )
    distances = graph.named(
        nearest_origins(edges, _get_sanctioned_nodes(graph, tables, as_of)),
        subject="node",
        nearest="origin",
    )
    return distances.select(*SUBJECT_KEY, "hops", "nearest_type", "nearest_id")


def ultimate_owners(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return each entity's ultimate owners and whether they are sanctioned."""
    tables = open_tables(spark, data_dir)
    graph = build_subject_graph(tables)
    entity_owners = graph.named(
        find_reachable_sinks(graph.arcs(_OWNERSHIP_FILTER)), entity="src", subject="dst"
    )
    return rename_subject_key(
        with_sanctioned_flag(entity_owners, tables, as_of, "owner_listed"), "owner"
    ).select("entity_id", "owner_type", "owner_id", "hops", "owner_listed")


def owned_by_sanctioned(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return unsanctioned entities that have a direct or indirect sanctioned owner, with the nearest such owner.

    Sanctions often extend to entities that their target owns. This also finds sanctioned owners in the
    middle of an ownership chain or inside a cycle, which checking only ultimate owners would miss.
    """
    tables = open_tables(spark, data_dir)
    graph = build_subject_graph(tables)
    owner_to_entity_arcs = materialize(
        reverse_arcs(graph.arcs(_OWNERSHIP_FILTER)).distinct()
    )
    owned_entities = nearest_origins(
        owner_to_entity_arcs, _get_sanctioned_nodes(graph, tables, as_of)
    ).filter("hops > 0")
    return graph.named(owned_entities, entity="node", owner="origin").select(
        "entity_id", "owner_type", "owner_id", "hops"
    )


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities that directly or indirectly own one another, labelled by strongly connected component."""
    tables = open_tables(spark, data_dir)
    links = tables["associations"].filter(
        f"{_OWNERSHIP_FILTER} AND target_type = 'ENTITY' AND source_id != target_id"
    )
    arcs = links.selectExpr("source_id AS src", "target_id AS dst").distinct()
    components = strongly_connected_components(
        materialize(
            join_endpoint_attributes(
                arcs, tables["entities"].selectExpr("entity_id AS node")
            )
        )
    )
    return components.selectExpr(
        "node AS entity_id", "component AS ring_id", "size AS ring_size"
    )


def network_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score every subject's influence using PageRank on the directed link graph."""
    graph = build_subject_graph(open_tables(spark, data_dir))
    scores = page_rank(graph.nodes, graph.arcs(), iterations, damping)
    return graph.named(scores, subject="node").select(*SUBJECT_KEY, "score")
