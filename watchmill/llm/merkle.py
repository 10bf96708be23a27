"""Build a Merkle manifest of a dataset: one root hash, plus an inclusion proof for each row.

Digests are lowercase hex SHA-256, and a parent is the digest of its children's concatenated hex
strings. Tree nodes are grouped into aligned *blocks*, each storing a level as a single string.
Digests have a fixed width, so a parent hashes a fixed substring, and a node's siblings are the
substrings on either side of it. The block roots form the nodes of the next tier.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.operators.ordering import with_group_row_number
from watchmill.sources.scratch import materialize

_HEX_DIGITS = 64


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: ``fan_out`` children per parent and ``block_levels`` levels per block.

    ``block_levels`` only affects the query plan, not the result.
    """

    fan_out: int = 8
    block_levels: int = 3

    def __post_init__(self):
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "A tree needs a fan-out of at least 2 and blocks of at least one level"
            )

    @property
    def block_size(self) -> int:
        return self.fan_out**self.block_levels


def compute_leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Hash a row, encoding each field as "-" if null and as "<UTF-8 byte length>:<text>" otherwise."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(val).cast("string"), F.lit(":"), val), F.lit("-")
        )
        for val in values
    ]
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[Column | str],
    group_col: str = "lang",
    id_col: str = "doc_id",
    carry: Sequence[Column] = (),
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf``, named ``carry`` columns, ``subroot``, ``root`` and ``proof``.

    Leaves are sorted by id within each group. Every ``fan_out`` consecutive nodes are hashed into a
    parent, including a trailing single node, until only the group's subroot remains. The subroots,
    sorted by group, are combined the same way into the root. A proof lists the ``left`` and ``right``
    siblings at each level, from the leaf up to the root.

    Only digests are shuffled, so a very long text only adds hashing cost. No task holds more than one
    block of one group, and proofs are joined to whole blocks after the last shuffle of the leaves.

    Null groups and ids sort first. Ties on id are broken by leaf digest, and each duplicate row gets
    its own leaf. Null and empty fields hash differently. Empty input returns no rows.
    """
    member = F.struct(
        F.col(id_col).alias("doc_id"), compute_leaf_digest(fields).alias("leaf"), *carry
    )
    # Wrap the group in a struct to get a null-safe join key.
    leaves = materialize(
        docs.select(
            F.struct(F.col(group_col).alias("name")).alias("tree"),
            member.alias("member"),
        )
    )
    leaves = leaves.selectExpr(
        "*", "member.doc_id AS position", "member.leaf AS digest"
    )
    group_tiers = _build_tiers(leaves, shape)

    subroots = group_tiers[-1].selectExpr(
        "0 AS tree", "tree AS member", "tree AS position", "top AS digest"
    )
    top_tiers = _build_tiers(subroots, shape)

    empty_proof = F.array().cast("array<struct<left: string, right: string>>")
    root = top_tiers[-1].select(
        "tree", "block", F.col("top").alias("root"), empty_proof.alias("proof")
    )
    group_proofs = _propagate_proofs(root, top_tiers, shape)
    group_proofs = group_proofs.selectExpr(
        "member AS tree", "0L AS block", "digest AS subroot", "root", "proof"
    )
    return _propagate_proofs(group_proofs, group_tiers, shape).select(
        "member.*", "subroot", "root", "proof"
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def serialize_proof(proof: Column) -> Column:
    """Concatenate a proof's sibling digests into one string, level by level and left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
    )


def verify_dataset(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[Column | str],
    id_col: str = "doc_id",
) -> DataFrame:
    """Verify a copy of a dataset against its manifest, trusting only ``root``.

    Returns every ``doc_id`` in either input, including null, with a ``status``: 'missing' if it is only
    in the manifest, 'added' if it is only in the copy, 'verified' if its leaves and their counts match
    and all its proofs are valid, and 'altered' otherwise.
    """
    is_proof_valid = (
        compute_root_from_proof(F.col("leaf"), F.col("proof"))
        .eqNullSafe(root)
        .cast("int")
    )
    expected = manifest.select("doc_id", "leaf", F.lit(1), is_proof_valid, F.lit(0))
    actual = docs.select(
        F.col(id_col), compute_leaf_digest(fields), F.lit(0), F.lit(0), F.lit(1)
    )
    count_cols = ["listed", "proven", "found"]
    combined = expected.union(actual).toDF("doc_id", "leaf", *count_cols)
    leaf_counts = combined.groupBy("doc_id", "leaf").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    status = (
        F.when(F.sum("found") == 0, "missing")
        .when(F.sum("listed") == 0, "added")
        .when(F.bool_and(F.expr("found = listed AND proven = listed")), "verified")
        .otherwise("altered")
    )
    return leaf_counts.groupBy("doc_id").agg(status.alias("status"))


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build tiers of blocks bottom-up until each ``tree`` is a single block whose ``top`` is its root."""
    nodes = with_group_row_number(nodes, ["tree"], ["position", "digest"])
    nodes = nodes.selectExpr(
        "tree", "row_no - 1 AS place", "row_count AS width", "digest", "member"
    )
    tiers = []
    while True:
        tiers.append(materialize(_build_blocks(nodes, shape)))
        width_expr = f"(width - 1) div {shape.block_size} + 1 AS width"
        nodes = tiers[-1].selectExpr(
            "tree", "block AS place", width_expr, "top AS digest", "block AS member"
        )
        if nodes.filter("width > 1").isEmpty():
            return tiers


def _build_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Group nodes into blocks and compute each block's root digest, ``top``.

    ``place`` is a node's index among the ``width`` nodes that its tree has in this tier.
    """
    blocks = (
        nodes.groupBy(
            "tree", "width", F.expr(f"place div {shape.block_size}").alias("block")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", "member"))).alias(
                "nodes"
            )
        )
        .selectExpr(
            "tree",
            "width",
            "block",
            "nodes.member AS members",
            "array_join(nodes.digest, '') AS top",
        )
    )
    stride = shape.fan_out * _HEX_DIGITS
    for height in range(shape.block_levels):
        # Store levels as binary so that substring does not have to scan from the start.
        level = F.col(f"level{height}")
        starts = F.sequence(F.lit(1), F.length(level), F.lit(stride))
        parents = F.array_join(
            F.transform(
                starts, lambda start: F.sha2(F.substring(level, start, stride), 256)
            ),
            "",
        )
        blocks = blocks.withColumn(f"level{height}", F.col("top").cast("binary"))
        blocks = blocks.withColumn(
            "top",
            F.when(_has_multiple_nodes(height, shape), parents).otherwise(F.col("top")),
        )
    return blocks


def _has_multiple_nodes(height: int, shape: TreeShape) -> Column:
    """Check whether the whole tree has more than one node ``height`` levels above the block's lowest level."""
    return F.col("width") > shape.fan_out**height


def _propagate_proofs(
    parent_proofs: DataFrame, tiers: list[DataFrame], shape: TreeShape
) -> DataFrame:
    """Return each node of the lowest tier with its ``member``, ``digest`` and the columns of ``parent_proofs``.

    ``parent_proofs`` has one row for the top block of each tree. Each tier, from the top down,
    prepends its siblings to ``proof``.
    """
    for blocks in reversed(tiers):
        nodes = F.transform(
            "members", lambda member, index: _build_node(member, index, shape)
        )
        exploded = blocks.join(parent_proofs, ["tree", "block"]).select(
            *parent_proofs.columns, F.inline(nodes)
        )
        exploded = exploded.withColumn("proof", F.concat("steps", "proof"))
        parent_proofs = exploded.withColumn("block", F.col("member")).select(
            *parent_proofs.columns
        )
    return exploded


def _build_node(member: Column, index: Column, shape: TreeShape) -> Column:
    """Build the struct for a node in a block's lowest level, with its proof ``steps`` up to the block root."""

    def slice_digests(height: int, start: Column, count: Column) -> Column:
        return F.substring(
            f"level{height}", start * _HEX_DIGITS + 1, count * _HEX_DIGITS
        ).cast("string")

    def build_step(height: int) -> Column:
        pos = F.floor(index / shape.fan_out**height).cast("int")
        num_left = pos % shape.fan_out
        left = slice_digests(height, pos - num_left, num_left)
        right = slice_digests(height, pos + 1, shape.fan_out - 1 - num_left)
        return F.when(
            _has_multiple_nodes(height, shape),
            F.struct(left.alias("left"), right.alias("right")),
        )

    steps = F.array_compact(F.array(*map(build_step, range(shape.block_levels))))
    return F.struct(
        member.alias("member"),
        slice_digests(0, index, F.lit(1)).alias("digest"),
        steps.alias("steps"),
    )
