"""Incremental sync of deliveries that preserves the rows of unchanged names and facts.

Each subject has a sequence of *states*: state 0 is the stored data, and each file with an accepted record
adds the next. Duplicate items are numbered within a state, and the n-th duplicate in one state matches the
n-th in the next. A run of consecutive matches is the lifecycle of one row: it is inserted where the run
starts and deleted where it ends. This allows any number of files to be applied in a single pass.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchmill.feed.subjects import ALL_COLUMNS, read_subjects
from watchmill.loading import merges
from watchmill.loading.delivery import Delivery
from watchmill.loading.progress import Report, log_progress
from watchmill.operators.frames import run_in_parallel, union_all
from watchmill.operators.joins import order_keys_ids_first, skew_aware_join
from watchmill.operators.ordering import with_group_row_number
from watchmill.schema import FACT_FIELDS, PERIOD_COLUMNS, SUBJECT_KEY, TABLES, row_id
from watchmill.sources.scratch import materialize, scratch_scope
from watchmill.sources.store import Draft, Store

ADDED, REMOVED = "added", "removed"
CHANGE_LOG_TABLES = {"subject_names": "name_changes", "subject_facts": "fact_changes"}

_STORED, _KEPT = "stored", "kept"
_STATE_COLUMNS = ["state", "file_id", "next_file_id"]
_ITEM_KEY = [*order_keys_ids_first(SUBJECT_KEY), "section", "item"]
# Skew threshold: the items of a subject id are compared in a single task unless their count exceeds this.
_CROWD = 10_000


def sync_profiles(
    draft: Draft, records: DataFrame, report: Report = log_progress
) -> DataFrame:
    """Apply the Person and Entity records of one or more files in ``file_id`` order and commit the draft.

    A subject's last accepted record in a file defines its names and facts. Only those that differ from
    the previous state are removed or added, and each change is logged in ``CHANGE_LOG_TABLES`` with its id,
    values and file. Replaying the logs file by file keeps a replica of the two tables up to date.
    Roots and sources are upserted, and invalid records quarantined, as in any load.

    Returns the rows appended to ``profile_changes``: how many items each file ``kept``, ``added`` and
    ``removed`` in each subject ``section`` that it changed.
    """
    store = draft.store
    delivery = Delivery(draft, report=report)
    with scratch_scope(store.spark):
        validated = delivery.judge_subjects(
            read_subjects(records, ALL_COLUMNS), store["code_lists"]
        )
        (sources, winners), states, _ = run_in_parallel(
            store.spark,
            lambda: delivery.sources_and_winners(validated),
            lambda: materialize(_build_subject_states(validated)),
            lambda: delivery.quarantine(records, validated),
        )
        incoming = validated.join(
            states.select("row_key", "state", "next_file_id"), "row_key"
        )
        initial_states = states.filter("state = 1").selectExpr(
            *SUBJECT_KEY, "0 AS state", "file_id AS next_file_id"
        )
        apply_changes = partial(_apply_changes, draft, loaded_at=delivery.loaded_at)
        *change_counts, _ = run_in_parallel(
            store.spark,
            lambda: apply_changes(
                "subject_names", _build_name_items(store, initial_states, incoming)
            ),
            lambda: apply_changes(
                "subject_facts",
                _build_fact_items(store, initial_states, incoming, sources),
            ),
            lambda: delivery.write_roots_and_sources(validated, sources, winners),
        )
        draft.write(append={"profile_changes": union_all(change_counts)})
    draft.commit()
    return draft.written["profile_changes"]


def _build_subject_states(validated: DataFrame) -> DataFrame:
    """Return the last accepted record per subject and file, with its ``state`` and the subject's ``next_file_id``."""
    accepted = validated.filter("is_accepted")
    latest = accepted.groupBy(*SUBJECT_KEY, "file_id").agg(
        F.max_by("row_key", "record_id").alias("row_key")
    )
    # Each window partition has at most one row per file.
    window = Window.partitionBy(*SUBJECT_KEY).orderBy("file_id")
    return latest.withColumns(
        {
            "state": F.row_number().over(window),
            "next_file_id": F.lead("file_id").over(window),
        }
    )


def _read_stored_rows(store: Store, table: str, initial_states: DataFrame) -> DataFrame:
    return store.near(table, initial_states.select("subject_id")).join(
        initial_states, order_keys_ids_first(SUBJECT_KEY)
    )


def _build_name_items(
    store: Store, initial_states: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the names of all states, with the compared fields serialized as JSON in ``item``."""
    names = union_all(
        [
            _read_stored_rows(store, "subject_names", initial_states),
            incoming.select(*SUBJECT_KEY, *_STATE_COLUMNS, F.inline("names")),
        ]
    )
    fields = [
        name
        for name in TABLES["subject_names"].names
        if name not in ("name_id", *SUBJECT_KEY, "created_at")
    ]
    return names.withColumns(
        {"section": F.lit("name"), "item": F.to_json(F.struct(*fields))}
    )


def _build_fact_items(
    store: Store, initial_states: DataFrame, incoming: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the facts of all states. Citations are compared by source name, and sanctions without ``PERIOD_COLUMNS``."""
    stored = materialize(_read_stored_rows(store, "subject_facts", initial_states))
    is_citation = F.col("fact_kind") == "source"
    cited_sources = store.near(
        "information_sources", stored.filter(is_citation).select("info_source_id")
    )
    new_citations = skew_aware_join(
        merges.extract_citations(incoming, *_STATE_COLUMNS),
        merges.get_source_ids(sources),
        ["source_name"],
        "inner",
    )
    facts = union_all(
        [
            stored.filter(~is_citation),
            stored.filter(is_citation).join(
                cited_sources.select("info_source_id", "source_name"),
                "info_source_id",
                "left",
            ),
            merges.extract_non_source_facts(incoming, *_STATE_COLUMNS),
            new_citations.withColumn("fact_kind", F.lit("source")),
        ]
    )

    def build_comparison_key(kind: str) -> Column:
        fields = [
            name
            for name in FACT_FIELDS[kind].names
            if kind != "sanction" or name not in PERIOD_COLUMNS
        ]
        return F.when(
            F.col("fact_kind") == kind,
            F.to_json(F.struct(*[f"{kind}_fact.{name}" for name in fields])),
        )

    # Every incoming source has a name, so the empty string used for a dangling citation never matches one.
    item = F.coalesce(*map(build_comparison_key, FACT_FIELDS), "source_name", F.lit(""))
    return facts.withColumns({"section": F.col("fact_kind"), "item": item})


def _apply_changes(
    draft: Draft, table: str, items: DataFrame, loaded_at: Column
) -> DataFrame:
    """Apply and log the inserts and deletes derived from ``items``, and return the change counts."""
    items = materialize(
        _with_lifecycle(items, row_id(table)).drop("item"), partition_by=["step"]
    )
    added = merges.prepare_child_rows(
        draft, table, items.filter(F.col("step") == ADDED), loaded_at
    )
    to_delete = items.filter((F.col("step") == _STORED) & F.isnotnull("dropped_by"))
    removed = union_all([to_delete, added.filter("dropped_by IS NOT NULL")])
    log_entries = [
        added.withColumn("change_kind", F.lit(ADDED)),
        removed.withColumns(
            {"change_kind": F.lit(REMOVED), "file_id": F.col("dropped_by")}
        ),
    ]
    change_log = CHANGE_LOG_TABLES[table]
    to_insert = added.filter("dropped_by IS NULL").select(*TABLES[table].names)
    run_in_parallel(
        draft.spark,
        lambda: draft.swap(table, to_delete, to_insert),
        lambda: draft.write(
            append={
                change_log: union_all(log_entries).select(*TABLES[change_log].names)
            }
        ),
    )
    return _count_changes(items)


def _with_lifecycle(items: DataFrame, key: str) -> DataFrame:
    """Add each item's lifecycle columns: ``step`` (stored, added or kept), ``is_dropped`` and ``dropped_by``.

    ``is_dropped`` marks items missing from the subject's next state, and ``dropped_by`` is the file that
    eventually removes the row, if any. Among stored duplicates, those with the lowest ``key`` are retained.
    """
    group_keys = [*_ITEM_KEY, "state"]

    def track_by_subject(df: DataFrame) -> DataFrame:
        row_no = F.row_number().over(Window.partitionBy(*group_keys).orderBy(key))
        return _track_numbered_items(
            df.repartition("subject_id").withColumn("row_no", row_no)
        )

    hot_keys = materialize(
        items.groupBy("subject_id").count().filter(F.col("count") > _CROWD)
    )
    if hot_keys.isEmpty():
        return track_by_subject(items)
    regular, skewed = (
        items.join(hot_keys, "subject_id", how) for how in ("left_anti", "left_semi")
    )
    return union_all(
        [
            track_by_subject(regular),
            _track_numbered_items(
                with_group_row_number(skewed, group_keys, [key]).drop("row_count")
            ),
        ]
    )


def _track_numbered_items(numbered: DataFrame) -> DataFrame:
    """Add the ``_with_lifecycle`` columns to items whose duplicates are already numbered by ``row_no``."""
    # Each window partition has at most one row per state.
    window = Window.partitionBy(*_ITEM_KEY, "row_no").orderBy("state")
    state = F.col("state")
    is_run_start = ~F.lag(state).over(window).eqNullSafe(state - 1)
    is_run_end = ~F.lead(state).over(window).eqNullSafe(state + 1)
    step = F.when(state == 0, _STORED).when(is_run_start, ADDED).otherwise(_KEPT)
    flagged = numbered.withColumns(
        {"step": step, "is_dropped": is_run_end & F.isnotnull("next_file_id")}
    )
    dropped_by_sql = "if(is_dropped, next_file_id, NULL)"
    next_dropped_by = F.expr(f"lead({dropped_by_sql}) IGNORE NULLS").over(window)
    return flagged.withColumn(
        "dropped_by", F.coalesce(F.expr(dropped_by_sql), next_dropped_by)
    ).drop("row_no")


def _count_changes(items: DataFrame) -> DataFrame:
    section_key = [*SUBJECT_KEY, "section"]
    step_flags = [(F.col("step") == step).alias(step) for step in (_KEPT, ADDED)]
    present = items.filter(F.col("step") != _STORED).select(
        "file_id", *section_key, *step_flags
    )
    dropped = items.filter("is_dropped").selectExpr(
        "next_file_id AS file_id", *section_key, "true AS removed"
    )
    counts = [F.count_if(name).alias(name) for name in ("kept", "added", "removed")]
    return (
        union_all([present, dropped])
        .groupBy("file_id", *section_key)
        .agg(*counts)
        .filter("added + removed > 0")
    )
