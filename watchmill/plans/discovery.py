"""Entity resolution, community detection and link prediction over the stored subjects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.functions.names import full_name
from watchmill.functions.text import normalize_name
from watchmill.network import build_subject_graph
from watchmill.operators.frames import union_all, union_labelled
from watchmill.operators.graph.communities import detect_communities
from watchmill.operators.graph.components import connected_components
from watchmill.operators.graph.edges import symmetrize_edges, to_simple_edges
from watchmill.operators.joins import skew_aware_join, salted_join
from watchmill.operators.overlap import find_overlapping_pairs
from watchmill.schema import (
    BIRTH_DATE_TYPE,
    PERSON,
    SOURCE_KEY,
    SUBJECT_KEY,
    TARGET_KEY,
)
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Tables, open_tables
from watchmill.views import ADDRESS_COLUMNS, addresses, facts, filter_by_subject_type


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored persons that are likely duplicates.

    Two persons match if they share a primary name and a birth date, or an identity document. Matches are
    transitive. Returns each member of a cluster of two or more, with the cluster's lowest id and size.
    """
    attributes = materialize(_get_identity_attributes(open_tables(spark, data_dir)))

    def select_attribute(kind: str) -> DataFrame:
        return attributes.filter(F.col("kind") == kind).select(
            "node", F.col("mark").alias(kind)
        )

    document_edges = _build_star_edges(select_attribute("document"), ["document"])
    name_and_birth_edges = _match_by_name_and_birth_date(
        select_attribute("name"), select_attribute("birth")
    )
    clusters = connected_components(
        materialize(union_all([document_edges, name_and_birth_edges]))
    )
    return clusters.selectExpr(
        "node AS person_id", "component AS cluster_id", "size AS cluster_size"
    )


def _get_identity_attributes(tables: Tables) -> DataFrame:
    """Return each stored person's distinct primary names, birth dates and documents as string match keys."""
    normalized_number = F.upper(F.regexp_replace("document_number", "[^A-Za-z0-9]", ""))
    birth_dates = facts(tables, "date").filter(F.col("date_type_id") == BIRTH_DATE_TYPE)
    birth_dates = birth_dates.withColumn("month", normalize_name(F.col("date_month")))
    documents = (
        facts(tables, "document")
        .withColumn("number", normalized_number)
        .filter("number RLIKE '[1-9]'")
    )
    attributes = {
        "name": tables["subject_names"]
        .filter("is_primary")
        .select(*SUBJECT_KEY, F.lower(full_name()).alias("mark")),
        "birth": birth_dates.selectExpr(
            *SUBJECT_KEY, "date_year || ' ' || date_day || ' ' || month AS mark"
        ),
        "document": documents.selectExpr(
            *SUBJECT_KEY, "number || ' ' || document_type AS mark"
        ),
    }
    person_attributes = filter_by_subject_type(
        union_labelled("kind", attributes), PERSON
    ).selectExpr("subject_id AS node", "kind", "mark")
    return (
        person_attributes.join(
            tables["persons"].selectExpr("person_id AS node"), "node", "left_semi"
        )
        .dropna()
        .distinct()
    )


def _build_star_edges(members: DataFrame, keys: list[str]) -> DataFrame:
    """Build edges from each group member to the group's lowest node id, giving the same connectivity as all pairs."""
    groups = (
        members.groupBy(*keys)
        .agg(F.min("node").alias("dst"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        skew_aware_join(members, groups, keys, "inner")
        .selectExpr("node AS src", "dst")
        .filter("src != dst")
    )


def _match_by_name_and_birth_date(
    names: DataFrame, birth_dates: DataFrame
) -> DataFrame:
    """Return edges between persons who share both a name and a birth date.

    The cross product of names and dates would be too large for a person with many of each. For each name, the
    person with the most dates (the anchor) is excluded, and the others' dates are semi-joined to the anchor's.
    """
    names_with_date_counts = skew_aware_join(
        names, birth_dates.groupBy("node").count(), ["node"], "inner"
    )
    anchors = names_with_date_counts.groupBy("name").agg(
        F.max(F.struct("count", "node"))["node"].alias("anchor")
    )
    non_anchors = skew_aware_join(names, anchors, ["name"], "inner").filter(
        "node != anchor"
    )
    name_birth_pairs = materialize(
        salted_join(materialize(non_anchors), birth_dates, ["node"])
    )
    anchor_matches = name_birth_pairs.join(
        birth_dates.toDF("anchor", "birth"), ["anchor", "birth"], "left_semi"
    )
    return union_all(
        [
            _build_star_edges(name_birth_pairs, ["name", "birth"]),
            anchor_matches.selectExpr("node AS src", "anchor AS dst"),
        ]
    )


def network_communities(
    spark: SparkSession, data_dir: str, *, resolution: float = 0.01
) -> DataFrame:
    """Assign each subject to a community, such as a family and its companies.

    Each community is connected and identified by its lowest member id; unassigned subjects form
    singleton communities. A higher ``resolution`` gives smaller, denser communities.
    """
    graph = build_subject_graph(open_tables(spark, data_dir))
    return graph.grouped(
        detect_communities(materialize(to_simple_edges(graph.arcs())), resolution),
        "community",
    )


def suggest_missing_links(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 0.5,
    min_shared_features: int = 2,
) -> DataFrame:
    """Return unlinked pairs of stored subjects that share associates, addresses or sources.

    Each shared feature adds 1 / (n - 1) to ``score``, where n subjects have that feature. A home address
    therefore has a high weight, while a letterbox office or national gazette has almost none. Each pair
    that meets ``min_score`` and ``min_shared_features`` is returned once, with the lower id as source.
    """
    tables = open_tables(spark, data_dir)
    graph = build_subject_graph(tables)
    edges = materialize(to_simple_edges(graph.arcs()))
    citations = graph.numbered(
        facts(tables, "source").filter("info_source_id IS NOT NULL")
    )
    features = {
        "associates": symmetrize_edges(edges).toDF("node", "clue"),
        "addresses": graph.numbered(addresses(tables)).select(
            "node", F.xxhash64(*ADDRESS_COLUMNS).alias("clue")
        ),
        "sources": citations.selectExpr("node", "info_source_id AS clue").distinct(),
    }
    count_columns = [f"shared_{kind}" for kind in features]
    pairs = (
        find_overlapping_pairs(materialize(union_labelled("kind", features)), min_score)
        .groupBy("src", "dst", "score")
        .agg(
            *[
                F.expr(f"sum(if(kind = '{kind}', shared, 0)) AS shared_{kind}")
                for kind in features
            ]
        )
        .filter(F.expr(" + ".join(count_columns)) >= min_shared_features)
        .join(edges, ["src", "dst"], "left_anti")
    )
    return graph.named(pairs, source="src", target="dst").select(
        *SOURCE_KEY, *TARGET_KEY, *count_columns, "score"
    )
