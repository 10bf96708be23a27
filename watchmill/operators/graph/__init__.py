"""Graph algorithms on DataFrames of arcs (directed edges) whose endpoints ``src`` and ``dst`` are bigint node ids.

Each iteration is a few joins and an aggregation, so a hub node is split or pre-aggregated like any hot key.
Its result is materialized, so query plans stay short and executor loss recomputes at most one iteration.
"""
