"""Depth-limited traversal of the links around a subject.

Depth 1 contains the associations whose source or target is the start subject. Each further depth
contains the outgoing links of the previous depth's targets and the incoming links of its sources. An
association is listed once per depth at which it is reached. Its source and target need not be stored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchmill.network import build_subject_graph
from watchmill.operators.frames import values_to_df, union_all
from watchmill.operators.graph.reach import count_two_hop_arcs
from watchmill.operators.joins import semi_join, salted_join
from watchmill.operators.merge import deduplicate_by_key
from watchmill.operators.ordering import page, page_per_group
from watchmill.schema import ENTITY, PERSON, SOURCE_KEY, SUBJECT_KEY, TARGET_KEY
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Tables, open_tables
from watchmill.views import (
    DEFAULT_REPORT_DATE,
    rename_subject_key,
    decode,
    get_sanctioned_subjects,
    filter_by_subject_type,
    get_min_subject_id,
    subjects,
)

NETWORK_LIMIT = 1000

_LINK_COLUMNS = [
    "association_id",
    "source_id",
    "source_type",
    "target_id",
    "target_type",
    "relationship_code",
]
_DETAIL_COLUMNS = ["detail_id", "notes", "confidence_level", "verification_status"]
_SORT_COLUMNS = ["relationship_name", "association_id"]
_START_KEY = ["start_type", "start_id"]
# An *endpoint* is a subject plus a direction: it identifies either its outgoing or its incoming links.
_ENDPOINT_KEY = [*SUBJECT_KEY, "is_exit"]


def _explode_endpoints(links: DataFrame, onward: bool = False) -> DataFrame:
    """Return two rows per link: one for each of its endpoints or, with ``onward``, for each endpoint to expand next."""
    use_source = F.col("is_exit") != onward
    subject_columns = {
        name: F.when(use_source, F.col(source)).otherwise(F.col(target))
        for name, source, target in zip(SUBJECT_KEY, SOURCE_KEY, TARGET_KEY)
    }
    return links.withColumn("is_exit", F.explode(F.lit([True, False]))).withColumns(
        subject_columns
    )


def get_network(
    tables: Tables,
    start_id: int,
    start_type: str = PERSON,
    *,
    depth: int = 2,
    limit: int | None = NETWORK_LIMIT,
    include_details: bool = False,
) -> DataFrame:
    """Return the first ``limit`` links in a subject's network by depth and relationship name, or all if None.

    ``include_details`` adds each link's latest analyst note. In an organized store with link
    indexes, only the key ranges containing the visited subjects are read.
    """
    if start_id is None or not start_type:
        raise ValueError("A network needs the id and the type of its start")
    _validate_depth(depth)

    def is_start(side: str) -> Column:
        return F.col(f"{side}_id").eqNullSafe(start_id) & F.col(
            f"{side}_type"
        ).eqNullSafe(start_type.upper())

    def get_start_links(side: str) -> DataFrame:
        return tables.near(
            "associations", values_to_df(tables.spark, f"{side}_id", [start_id])
        ).filter(is_start(side))

    direct_links = get_start_links("source").unionByName(
        get_start_links("target").filter(~is_start("source"))
    )
    levels = [direct_links.select(*_LINK_COLUMNS, "is_former")]
    while len(levels) < depth:
        # Materialize the frontier so Spark can broadcast it when small and avoid shuffling the associations.
        levels.append(
            _get_incident_links(
                tables,
                materialize(
                    _explode_endpoints(levels[-1], onward=True)
                    .select(*_ENDPOINT_KEY)
                    .distinct()
                ),
            )
        )

    links = union_all(
        level.withColumn("depth", F.lit(level_depth))
        for level_depth, level in enumerate(levels, 1)
    )
    links = decode(links, tables["code_lists"], relationship_name="relationship_code")
    if limit is not None:
        links = page(links, ["depth", *_SORT_COLUMNS], limit)
    links = links.select("depth", *_LINK_COLUMNS, "relationship_name", "is_former")
    return _with_latest_details(links, tables) if include_details else links


def _validate_depth(depth: int) -> None:
    if depth < 1:
        raise ValueError(f"depth must be at least 1, got {depth}")


def _get_incident_links(tables: Tables, endpoints: DataFrame) -> DataFrame:
    """Return the links incident to any of the given distinct endpoints, without duplicates."""
    source_keys = rename_subject_key(endpoints.filter("is_exit"), "source").select(
        *SOURCE_KEY
    )
    target_keys = rename_subject_key(endpoints.filter("NOT is_exit"), "target").select(
        *TARGET_KEY
    )
    outgoing = tables.near("associations", source_keys).join(
        source_keys, SOURCE_KEY, "left_semi"
    )
    incoming = (
        tables.near("associations", target_keys)
        .join(target_keys, TARGET_KEY, "left_semi")
        .join(source_keys, SOURCE_KEY, "left_anti")
    )
    return outgoing.unionByName(incoming).select(*_LINK_COLUMNS, "is_former")


def _with_latest_details(links: DataFrame, tables: Tables) -> DataFrame:
    links = materialize(links)
    details = tables.fetch(
        "association_details", links.select("association_id")
    ).select("association_id", *_DETAIL_COLUMNS)
    latest_details = deduplicate_by_key(
        details, ["association_id"], ["detail_id"], nulls_match=True
    )
    return links.join(latest_details, "association_id", "left").select(
        *links.columns, *_DETAIL_COLUMNS
    )


def get_networks(
    tables: Tables,
    start_subjects: DataFrame,
    *,
    depth: int = 2,
    limit: int = NETWORK_LIMIT,
) -> DataFrame:
    """Batch version of ``get_network`` for ``start_subjects``, keyed by ``start_type``, ``start_id`` and ``row_no``."""
    _validate_depth(depth)
    links = decode(
        tables["associations"].select(*_LINK_COLUMNS),
        tables["code_lists"],
        relationship_name="relationship_code",
    )
    # The endpoints reached from each start subject. ``taken`` counts its rows from previous depths.
    frontier = start_subjects.selectExpr(
        "subject_type AS start_type",
        "subject_id AS start_id",
        *SUBJECT_KEY,
        "explode(array(true, false)) AS is_exit",
        "0 AS taken",
    )
    levels = []
    for _ in range(depth - 1):
        level = _take_links_within_limit(links, frontier, limit, links.columns)
        level = materialize(
            level.withColumn(
                "taken", F.max("row_no").over(Window.partitionBy(*_START_KEY))
            )
        )
        frontier = _explode_endpoints(
            level.filter(F.col("taken") < limit), onward=True
        ).select(*_START_KEY, *_ENDPOINT_KEY, "taken")
        levels.append(level)
    levels.append(_take_links_within_limit(links, frontier, limit, _SORT_COLUMNS))
    return union_all(
        level.select(
            *_START_KEY,
            "row_no",
            F.lit(level_depth).alias("depth"),
            "association_id",
            "relationship_name",
        )
        for level_depth, level in enumerate(levels, 1)
    )


def _take_links_within_limit(
    links: DataFrame, frontier: DataFrame, limit: int, columns: list[str]
) -> DataFrame:
    """Return each start subject's frontier links that still fit within ``limit``, with their ``row_no``.

    A link outside the top ``limit`` of its endpoint cannot be in the top ``limit`` of any start subject
    that reaches that endpoint. Each endpoint is therefore truncated to ``limit`` links before the join,
    which keeps the result exact and avoids replicating all links of a hub node to each of its neighbours.
    """
    frontier = materialize(frontier.distinct())
    top_per_endpoint = page_per_group(
        semi_join(_explode_endpoints(links), frontier, _ENDPOINT_KEY),
        _ENDPOINT_KEY,
        _SORT_COLUMNS,
        limit,
    )
    cumulative_row_no = F.col("taken") + F.col("row_no")
    candidate_links = salted_join(frontier, top_per_endpoint, _ENDPOINT_KEY).filter(
        cumulative_row_no <= limit
    )
    top_per_start = page_per_group(
        candidate_links.select(*_START_KEY, "taken", *columns).distinct(),
        _START_KEY,
        _SORT_COLUMNS,
        limit,
    )
    return top_per_start.filter(cumulative_row_no <= limit).withColumn(
        "row_no", cumulative_row_no
    )


def _get_network_with_default_start(
    tables: Tables, start_id: int | None, start_type: str, **options
) -> DataFrame:
    """Call ``get_network``, defaulting to the lowest stored id of ``start_type``. Return no rows if there is none."""
    if start_id is None and start_type:
        start_id = get_min_subject_id(tables, start_type.upper())
        if start_id is None:
            return get_network(tables, 0, start_type, **options).limit(0)
    return get_network(tables, start_id, start_type, **options)


def association_network(
    spark: SparkSession,
    data_dir: str,
    *,
    start_id: int | None = None,
    start_type: str = PERSON,
    depth: int = 2,
    limit: int | None = NETWORK_LIMIT,
) -> DataFrame:
    """Return the network of one subject, by default the stored person with the lowest id."""
    return _get_network_with_default_start(
        open_tables(spark, data_dir), start_id, start_type, depth=depth, limit=limit
    )


def association_network_details(
    spark: SparkSession,
    data_dir: str,
    *,
    start_id: int | None = None,
    start_type: str = ENTITY,
    depth: int = 3,
    limit: int | None = None,
) -> DataFrame:
    """Return a network with each link's latest note. Defaults to the lowest entity id, depth 3 and no row limit."""
    tables = open_tables(spark, data_dir)
    return _get_network_with_default_start(
        tables, start_id, start_type, depth=depth, limit=limit, include_details=True
    )


def sanctioned_networks(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_REPORT_DATE,
    depth: int = 2,
    limit: int = NETWORK_LIMIT,
) -> DataFrame:
    """Return the network of every person with an active sanction on ``as_of``."""
    tables = open_tables(spark, data_dir)
    networks = get_networks(
        tables,
        filter_by_subject_type(get_sanctioned_subjects(tables, as_of), PERSON),
        depth=depth,
        limit=limit,
    )
    return networks.drop("start_type").withColumnRenamed("start_id", "person_id")


def network_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links at depths 1 and 2 of each stored subject's network without enumerating them."""
    tables = open_tables(spark, data_dir)
    graph = build_subject_graph(tables, include_dangling=True)
    counts = graph.named(
        count_two_hop_arcs(graph.arcs(self_links=True)), subject="node"
    ).selectExpr(
        *SUBJECT_KEY,
        "outs AS out_links",
        "ins AS in_links",
        "outs + ins - loops AS depth1_links",
        "beyond AS depth2_links",
    )
    return subjects(tables).join(counts, SUBJECT_KEY, "left").fillna(0)
