"""Tests that store versions are committed atomically."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_rows_equal, collect_rows
from watchmill import Store, open_tables
from watchmill.loading.resumable import ResumableLoader
from watchmill.operators.frames import run_in_parallel
from watchmill.sources.filesystem import SharedPath
from watchmill.sources.scratch import materialize, scratch_scope


def persons(spark, *ids):
    return spark.createDataFrame([(key,) for key in ids], "person_id bigint")


def read_stored_ids(spark, root) -> list[int]:
    return sorted(row.person_id for row in Store(spark, str(root))["persons"].collect())


def test_draft_is_not_visible_until_committed(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish({"persons": persons(spark, 1)})
    earlier_snapshot = open_tables(spark, str(tmp_path))
    draft = store.draft()
    draft.write(append={"persons": persons(spark, 2)})
    assert read_stored_ids(spark, tmp_path) == [1]
    draft.commit()
    assert read_stored_ids(spark, tmp_path) == [1, 2]
    assert earlier_snapshot["persons"].count() == 1


def test_failed_table_write_aborts_entire_publish(spark, tmp_path):
    failing_df = spark.range(1).selectExpr(
        "raise_error('made-up failure') AS entity_id"
    )
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        Store(spark, str(tmp_path)).publish(
            {"persons": persons(spark, 1), "entities": failing_df}
        )
    assert read_stored_ids(spark, tmp_path) == []


def test_second_concurrent_writer_fails_with_commit_conflict(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.publish({"persons": persons(spark, 1)})
    with pytest.raises(FileExistsError):
        second_writer.publish({"persons": persons(spark, 2)})
    assert read_stored_ids(spark, tmp_path) == [1]


def test_seeded_store_preserves_unmodified_tables(spark, odd_dir, tmp_path):
    seed = open_tables(spark, odd_dir)
    Store(spark, str(tmp_path), seed=seed).publish({"persons": persons(spark, 1)})
    assert_rows_equal(
        open_tables(spark, str(tmp_path))["entities"], collect_rows(seed["entities"])
    )
    assert seed["persons"].count() > 1


def test_input_tables_can_be_read_from_store_directory(spark, tmp_path):
    Store(spark, str(tmp_path)).publish({"persons": persons(spark, 1)})
    spark.range(3).toDF("request_id").write.parquet(
        str(tmp_path / "search_requests.parquet")
    )
    tables = open_tables(spark, str(tmp_path))
    assert (tables["persons"].count(), tables["search_requests"].count()) == (1, 3)


def test_upserts_and_appends_across_multiple_versions(spark, tmp_path):
    store, expected = Store(spark, str(tmp_path)), {}
    for batch, ids in enumerate([(1, 2, 3), (2, 4), (3, 4), (5,), (2, 5)]):
        draft = store.draft()
        draft.write(
            upsert={
                "persons": persons(spark, *ids).selectExpr(
                    "person_id", f"'{batch}' AS profile_notes"
                )
            },
            append={"entities": persons(spark, batch).toDF("entity_id")},
        )
        draft.commit()
        expected |= dict.fromkeys(ids, str(batch))
        assert_rows_equal(
            Store(spark, str(tmp_path))["persons"].select("person_id", "profile_notes"),
            expected.items(),
        )
    assert_rows_equal(
        store["entities"].select("entity_id"), [(batch,) for batch in range(5)]
    )
    assert Store(spark, str(tmp_path)).version == 5


def test_deleted_row_stays_deleted_until_id_is_reinserted(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish({"persons": persons(spark, 1, 2, 3, 4)})
    for key in (1, 2, 3):
        draft = store.draft()
        draft.swap("persons", persons(spark, key))
        draft.commit()
    assert read_stored_ids(spark, tmp_path) == [4]
    store.publish(append={"persons": persons(spark, 2)})
    assert read_stored_ids(spark, tmp_path) == [2, 4]


def test_load_result_is_independent_of_commit_batch_size(spark, odd_dir):
    tables = open_tables(spark, odd_dir)
    single_commit_store = Store(spark)
    multi_commit_store = Store(spark)
    assert (
        ResumableLoader(
            single_commit_store, tables.feed, tables["code_lists"], files_per_commit=100
        ).run()
        == 1
    )
    assert (
        ResumableLoader(
            multi_commit_store, tables.feed, tables["code_lists"], files_per_commit=3
        ).run()
        == 3
    )
    for table in ("load_ledger", "persons", "entities", "rejected_records"):
        assert_rows_equal(
            multi_commit_store[table].drop("last_updated"),
            collect_rows(single_commit_store[table]),
        )


def test_intermediate_tables_are_written_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(spark.range(3)),
            *run_in_parallel(spark, lambda: materialize(spark.range(3))),
        ]
        files = [
            SharedPath(spark, file) for df in scoped_dfs for file in df.inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3
