"""Tests for the merge, ordering and join operators, including their behavior under data skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.metering import capture_metrics
from tests.support import assert_rows_equal, collect_rows
from watchmill.operators import joins
from watchmill.operators.joins import (
    skew_aware_join,
    salted_join,
    split_by_bloom_filter,
)
from watchmill.operators.merge import (
    deduplicate_by_key,
    upsert,
    with_sequential_ids,
    drop_key_conflicts,
)
from watchmill.operators.ordering import (
    with_global_row_number,
    with_group_row_number,
    page,
    page_per_group,
)


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key int, place int, text string"
    )


@pytest.fixture
def skewed(spark):
    """20,000 rows, half of them with key 0."""
    return spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 500) AS key", "string(hash(id)) AS text"
    )


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_deduplicate_combines_first_and_last_values_and_keeps_null_keys_distinct(table):
    df = table(
        (1, 1, "a"), (1, 2, None), (None, 3, "b"), (None, 3, "b"), (None, 4, "c")
    )
    assert_rows_equal(
        deduplicate_by_key(df, ["key"], ["place"]),
        [(1, 2, None), (None, 3, "b"), (None, 4, "c")],
    )
    merged_df = deduplicate_by_key(
        df, ["key"], ["place"], from_first=["text"], nulls_match=True
    )
    assert_rows_equal(merged_df.select(*df.columns), [(1, 2, "a"), (None, 4, "b")])


def test_upsert_respects_refresh_columns_and_nulls_overwrite(table):
    target_df = table((1, 1, "a"), (1, 2, "b"), (None, 3, "c"))
    source_df = table((1, 9, None), (None, 8, "x"))
    null_key_rows = [(None, 3, "c", "kept"), (None, 8, "x", "inserted")]
    assert_rows_equal(
        upsert(target_df, source_df, ["key"], refresh=["text"]),
        [(1, 1, None, "updated"), (1, 2, None, "updated"), *null_key_rows],
    )
    assert_rows_equal(
        upsert(target_df, source_df, ["key"], nulls_overwrite=False),
        [(1, 9, "a", "updated"), (1, 9, "b", "updated"), *null_key_rows],
    )


def test_conflicting_rows_are_skipped(table):
    incoming_df = table(
        (1, 1, "stored"),
        (2, 2, "first"),
        (2, 3, "second"),
        (None, 4, "a"),
        (None, 5, "b"),
    )
    result_df = drop_key_conflicts(
        incoming_df, table((1, 0, None), (None, 0, None)), ["key"], ["place"]
    )
    assert_rows_equal(result_df.select("text"), [("first",), ("a",), ("b",)])


def test_sequential_ids_continue_after_existing_ids_without_gaps(skewed):
    ids = [
        row.place for row in with_sequential_ids(skewed, "place", after=70).collect()
    ]
    assert sorted(ids) == list(range(71, 20_071))


def test_pagination_sorts_nulls_last(table):
    df = table((1, 1, None), (1, 2, "b"), (1, 3, "a"), (2, 4, "c"))
    assert_rows_equal(
        page(df, ["text"], 2, offset=2).select("row_no", "place"), [(1, 4), (2, 1)]
    )
    assert_rows_equal(
        page_per_group(df, ["key"], ["text"], 5, offset=1).select("row_no", "place"),
        [(1, 2), (2, 1)],
    )


def test_group_limit_is_applied_before_shuffle(skewed, capsys):
    assert ", 1000, Partial" in get_final_plan(
        page_per_group(skewed, ["key"], ["text"], 1000), capsys
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_group_row_number_matches_window_functions_across_partitions(
    skewed, settings, keys
):
    settings(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = skewed.withColumn("value", F.nullif(F.col("id") % 7, F.lit(0)))
    window = Window.partitionBy(*keys).orderBy("text", "id")
    window_columns = {
        "row_no": F.row_number().over(window),
        "row_count": F.count("*").over(Window.partitionBy(*keys)),
        "previous": F.lag("value").over(window),
        "next": F.lead("value").over(window),
    }
    assert_rows_equal(
        with_group_row_number(df, keys, ["text", "id"], carry="value"),
        collect_rows(df.withColumns(window_columns)),
    )


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_global_row_number_has_no_gaps(skewed, settings, partitions):
    settings(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    expected_df = skewed.withColumn(
        "row_no", F.row_number().over(Window.orderBy("key", "id"))
    )
    assert_rows_equal(
        with_global_row_number(skewed, ["key", "id"]), collect_rows(expected_df)
    )


def test_global_row_number_handles_empty_partitions(spark):
    sparse_df = spark.range(0, 80, 1, 8).filter("id div 10 IN (2, 3, 6)")
    assert_rows_equal(
        with_global_row_number(sparse_df),
        [(row.id, row_no) for row_no, row in enumerate(sparse_df.collect(), 1)],
    )
    assert with_global_row_number(sparse_df.filter("id < 0"), ["id"]).collect() == []


def test_skew_aware_join_splits_hot_key_when_joining_own_aggregate(
    skewed, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    assert "skew=true" in get_final_plan(
        skew_aware_join(skewed, skewed.groupBy("key").count(), ["key"]), capsys
    )


def test_salted_join_spreads_high_fanout_key_across_partitions(spark, skewed):
    right_df = spark.range(30).selectExpr("greatest(id - 20, 0) AS key", "id AS other")
    joined_df = salted_join(skewed, right_df, ["key"])
    assert_rows_equal(joined_df, collect_rows(skewed.join(right_df, "key")))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_bloom_filter_splits_wide_rows_without_shuffling_them(spark, skewed, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with capture_metrics(spark) as metrics:
        splits = split_by_bloom_filter(
            skewed, spark.range(0, 20_000, 100).selectExpr("int(id) AS id")
        )
        candidate_ids, unmatched_ids = (
            [row.id for row in df.collect()] for df in splits
        )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert set(range(0, 20_000, 100)) <= set(candidate_ids) and len(candidate_ids) < 210
    assert metrics.bytes_shuffled < 20_000


def test_saturated_bloom_filter_has_false_positives_but_no_false_negatives(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_ADDRESS_BITS", 1)
    assert [df.count() for df in split_by_bloom_filter(skewed, spark.range(5000))] == [
        20_000,
        0,
    ]


def test_bloom_filter_handles_null_keys_column_name_collisions_and_empty_key_set(table):
    df = table((None, 1, "a"), (None, 1, "a"), (2, 2, None), (3, 3, "c")).toDF(
        "word", "place", "bits"
    )
    keys_df = df.select("word", "bits")
    assert_rows_equal(
        split_by_bloom_filter(df, keys_df.filter("word IS NULL OR word = 2"))[1],
        [(3, 3, "c")],
    )
    assert [
        split_df.count() for split_df in split_by_bloom_filter(df, keys_df.limit(0))
    ] == [0, 4]


@pytest.mark.parametrize("nulls_match", [False, True])
def test_bloom_filtered_upsert_avoids_shuffling_most_target_rows(
    spark, settings, nulls_match
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    target_df = spark.range(10_000).selectExpr("nullif(id, 0) AS key", "'old' AS value")
    source_df = spark.range(9_950, 10_050).selectExpr(
        "nullif(id, 9950) AS key", "'new' AS value"
    )
    with capture_metrics(spark) as metrics:
        merged_df = upsert(
            target_df, source_df, ["key"], nulls_match=nulls_match, sifted=True
        )
        num_updated = 49 + nulls_match
        expected = [
            ("kept", "old", 10_000 - num_updated),
            ("updated", "new", num_updated),
            ("inserted", "new", 100 - num_updated),
        ]
        assert_rows_equal(merged_df.groupBy("outcome", "value").count(), expected)
    assert metrics.rows_shuffled < 1000
