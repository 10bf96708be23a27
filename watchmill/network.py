"""A graph of the stored subjects and their associations, using numeric node ids.

Node ids let the graph operators shuffle and compare one bigint instead of a type and an id. They
preserve the sort order of their subjects: by subject id, then by type.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.operators.joins import skew_aware_join
from watchmill.schema import SOURCE_KEY, SUBJECT_KEY, TARGET_KEY
from watchmill.sources.scratch import materialize
from watchmill.sources.store import Tables
from watchmill.views import rename_subject_key, subjects

# Dangling links can have arbitrary endpoint types. Up to this many types can be packed with an id into a bigint.
_MAX_PACKED_TYPES = 16
_MAX_PACKED_ID = 2**63 // _MAX_PACKED_TYPES - 1


class SubjectGraph(ABC):
    """Maps between subject keys and node ids. ``nodes`` holds each subject with its ``node`` id."""

    def __init__(self, links: DataFrame, nodes: DataFrame):
        self._links = links
        self.nodes = nodes

    @abstractmethod
    def _encode(self, rows: DataFrame, prefix: str, column: str) -> DataFrame:
        """Keep the rows whose ``<prefix>_type`` and ``<prefix>_id`` match a node, and add its id as ``column``."""

    @abstractmethod
    def _decode(self, rows: DataFrame, prefix: str, column: str) -> DataFrame:
        """Add ``<prefix>_type`` and ``<prefix>_id`` for the node id in ``column``."""

    def arcs(
        self, condition: Column | str = "true", self_links: bool = False
    ) -> DataFrame:
        """Return ``src`` and ``dst`` of the associations between nodes that match ``condition``, including duplicates."""
        links = self._encode(
            self._encode(self._links.filter(condition), "source", "src"),
            "target",
            "dst",
        )
        return (links if self_links else links.filter("src != dst")).select(
            "src", "dst"
        )

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Replace the subject key with its ``node`` id, dropping rows whose subject is not in the graph."""
        return self._encode(rows, "subject", "node").drop(*SUBJECT_KEY)

    def named(self, rows: DataFrame, **columns: str) -> DataFrame:
        """Decode node ids to subject keys: ``owner="dst"`` replaces ``dst`` with ``owner_type`` and ``owner_id``."""
        for prefix, column in columns.items():
            rows = self._decode(rows, prefix, column).drop(column)
        return rows

    def grouped(self, components: DataFrame, prefix: str) -> DataFrame:
        """Return every subject with its component's ``<prefix>_type``, ``_id`` and ``_size``, defaulting to a singleton."""
        members = self.nodes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        size = F.coalesce("size", F.lit(1)).alias(f"{prefix}_size")
        return self.named(members, **{prefix: "component"}).select(
            *SUBJECT_KEY, f"{prefix}_type", f"{prefix}_id", size
        )


def build_subject_graph(tables: Tables, include_dangling: bool = False) -> SubjectGraph:
    """Build the graph of stored subjects. ``include_dangling`` adds nodes for link endpoints that are not stored."""
    links = tables["associations"]
    subject_keys = subjects(tables)
    if include_dangling:
        subject_keys = subject_keys.union(links.select(*SOURCE_KEY)).union(
            links.select(*TARGET_KEY)
        )
    ids_in_range = F.bool_and(
        F.col("subject_id").between(-_MAX_PACKED_ID, _MAX_PACKED_ID)
    )
    packable_by_type = dict(
        subject_keys.groupBy("subject_type")
        .agg(ids_in_range)
        .take(_MAX_PACKED_TYPES + 1)
    )
    if include_dangling:
        subject_keys = subject_keys.distinct()
    if 0 < len(packable_by_type) <= _MAX_PACKED_TYPES and all(
        packable_by_type.values()
    ):
        return _PackedGraph(
            links, subject_keys, sorted(packable_by_type), has_all_ends=include_dangling
        )
    return _RankedGraph(links, subject_keys)


class _PackedGraph(SubjectGraph):
    """Packs the subject id and type into the node id, so converting between them needs no lookup join."""

    def __init__(
        self,
        links: DataFrame,
        subject_keys: DataFrame,
        types: list[str],
        has_all_ends: bool,
    ):
        self._types = types
        self._has_all_ends = has_all_ends
        super().__init__(
            links, subject_keys.withColumn("node", self._number("subject"))
        )

    def _number(self, prefix: str) -> Column:
        type_index = F.coalesce(
            *[
                F.when(F.col(f"{prefix}_type") == type_name, i)
                for i, type_name in enumerate(self._types)
            ]
        )
        subject_id = F.col(f"{prefix}_id")
        return (
            F.when(subject_id.between(-_MAX_PACKED_ID, _MAX_PACKED_ID), subject_id)
            * len(self._types)
            + type_index
        )

    def _encode(self, rows: DataFrame, prefix: str, column: str) -> DataFrame:
        rows = rows.withColumn(column, self._number(prefix))
        if self._has_all_ends and prefix != "subject":
            return rows
        return rows.join(
            self.nodes.select(F.col("node").alias(column)), column, "left_semi"
        )

    def _decode(self, rows: DataFrame, prefix: str, column: str) -> DataFrame:
        type_index = F.pmod(column, len(self._types))
        subject_id = F.call_function(
            "div", F.col(column) - type_index, F.lit(len(self._types))
        )
        return rows.withColumns(
            {
                f"{prefix}_type": F.get(F.lit(self._types), type_index.cast("int")),
                f"{prefix}_id": subject_id,
            }
        )


class _RankedGraph(SubjectGraph):
    """Assigns node ids with a distributed sort, for subject keys that cannot be packed into a bigint."""

    def __init__(self, links: DataFrame, subject_keys: DataFrame):
        sorted_keys = subject_keys.orderBy("subject_id", "subject_type")
        super().__init__(
            links,
            materialize(
                sorted_keys.withColumn("node", F.monotonically_increasing_id())
            ),
        )

    def _encode(self, rows: DataFrame, prefix: str, column: str) -> DataFrame:
        return rows.join(
            rename_subject_key(self.nodes, prefix).withColumnRenamed("node", column),
            [f"{prefix}_type", f"{prefix}_id"],
        )

    def _decode(self, rows: DataFrame, prefix: str, column: str) -> DataFrame:
        return skew_aware_join(
            rows,
            rename_subject_key(self.nodes, prefix).withColumnRenamed("node", column),
            [column],
            "inner",
        )
