"""Pointer jumping on arcs, which propagates values along a chain of length n in log n iterations.

Traversals alternate two steps: each node propagates its state along its arcs, then the arcs are
rewritten by ``shortcut_arcs``. Once a node with a single incoming arc has propagated its state, further
updates can only come from its predecessor, so its successors can link directly to that predecessor.
On a bidirectional chain this is parallel cyclic reduction (Hockney and Jesshope, 1981).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.operators.joins import semi_join, skew_aware_join


def shortcut_arcs(
    arcs: DataFrame, fixed_arcs: DataFrame | None = None, keep_cycles: bool = False
) -> DataFrame:
    """Replace each arc's source with its sole predecessor, summing ``hops``. ``is_new`` flags rewritten arcs.

    An arc is dropped if its source has no incoming arcs and unchanged if it has several, so the arc count
    never grows. Unless ``keep_cycles`` is set, an incoming arc from the arc's own destination is ignored,
    since a node cannot update itself. ``fixed_arcs`` only count as incoming arcs and are not rewritten.
    """
    incoming_arcs = (
        arcs
        if fixed_arcs is None
        else arcs.unionByName(
            semi_join(fixed_arcs, arcs.selectExpr("src AS dst"), ["dst"])
        )
    )
    min_max_exprs = [
        F.expr(f"struct({agg}(src) AS src, {agg}_by(hops, src) AS hops)")
        for agg in ("min", "max")
    ]
    predecessors = (
        incoming_arcs.groupBy("dst")
        .agg(F.count("*"), *min_max_exprs)
        .toDF("src", "ways", "first", "last")
    )
    sole_predecessor = F.when(F.col("ways") == 1, F.col("first"))
    if not keep_cycles:
        for reverse_col, other_col in (("first", "last"), ("last", "first")):
            sole_predecessor = sole_predecessor.when(
                F.expr(f"ways = 2 AND {reverse_col}.src = dst"), F.col(other_col)
            )

    # The hop count can only overflow on a path that cycles indefinitely.
    rewritten_arcs = skew_aware_join(arcs, predecessors, ["src"], "inner").select(
        F.coalesce(sole_predecessor["src"], "src").alias("src"),
        "dst",
        F.try_add("hops", F.zeroifnull(sole_predecessor["hops"])).alias("hops"),
        sole_predecessor.isNotNull().alias("is_new"),
    )
    valid_arcs = rewritten_arcs.filter("hops IS NOT NULL").filter(
        F.lit(keep_cycles) | (F.col("src") != F.col("dst"))
    )
    shortest_is_new = F.min_by(
        F.col("is_new"), F.col("hops").cast("bigint") * 2 + F.col("is_new").cast("int")
    )
    return valid_arcs.groupBy("src", "dst").agg(
        F.min("hops").alias("hops"), shortest_is_new.alias("is_new")
    )
