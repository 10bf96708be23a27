"""Test that updates and lookups on range-partitioned tables touch only a few partitions."""

import random
from bisect import bisect_right
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.metering import capture_metrics
from tests.support import assert_rows_equal, collect_rows
from watchmill import Store, open_tables
from watchmill.plans.cases import build_case_files
from watchmill.plans.lookups import get_profile_rows
from watchmill.plans.neighbourhoods import get_network
from watchmill.plans.search import find
from watchmill.schema import CORE_TABLES
from watchmill.sources import key_ranges
from watchmill.sources.key_ranges import target_rows_per_range
from watchmill.views import facts, build_subject_keys

LINK_SCHEMA = (
    "association_id bigint, source_id bigint, target_id bigint, relationship_code int"
)
# Synthetic update for one existing person.
PERSON_XML_TEMPLATE = """<Person id="{}">
    <NameDetails><Name><NameValue><Surname>Quuxley</Surname></NameValue></Name></NameDetails>
    <SourceDescription><Source name="A new gazette"/></SourceDescription></Person>"""


def count_total_rows(store: Store) -> int:
    return sum(map(store.row_count, CORE_TABLES))


@pytest.fixture(scope="module")
def quiet_person(large_store) -> int:
    """Return the ID of a person with one incoming link, one outgoing link and no high-degree neighbours."""
    links_df = large_store["associations"]
    endpoints_df = links_df.selectExpr(
        "stack(2, source_id, target_id, 1, target_id, source_id, 0) AS (id, other, leaves)"
    )
    degrees_df = endpoints_df.groupBy(F.col("id").alias("other")).count()
    is_low_degree = F.expr("count(*) = 2 AND sum(leaves) = 1 AND max(count) < 6")
    candidates_df = (
        endpoints_df.join(degrees_df, "other")
        .groupBy("id")
        .agg(is_low_degree.alias("ok"))
    )
    return (
        large_store["persons"]
        .join(candidates_df.filter("ok"), F.expr("id = person_id"))
        .agg(F.min("id"))
        .first()[0]
    )


def test_table_and_index_match_dict_model_after_random_changes(spark):
    rng, store, expected = random.Random(3), Store(spark), {}
    endpoint_ids = [None, -(2**63), -5, 2**63 - 1, *range(1, 900)]
    store.organize(indexes=["associations_by_target"])
    for step, batch_size in enumerate([3000, 1, 5, 2500, 2, 0]):
        deletes = [
            expected.pop(key)
            for key in rng.sample(sorted(expected), min(batch_size, len(expected)) // 2)
        ]
        inserts = [
            (
                10_000 * step + n,
                rng.choice(endpoint_ids),
                rng.choice([5, rng.choice(endpoint_ids)]),
                step,
            )
            for n in range(batch_size)
        ]
        draft = store.draft()
        draft.swap(
            "associations",
            spark.createDataFrame(deletes, LINK_SCHEMA),
            spark.createDataFrame(inserts, LINK_SCHEMA),
        )
        draft.commit()
        expected |= {link[0]: link for link in inserts}
        for table_name in ("associations", "associations_by_target"):
            links_df = store[table_name].select(
                "association_id", "source_id", "target_id", "relationship_code"
            )
            assert_rows_equal(links_df, expected.values())
            partitions = sorted(
                store.catalog[table_name].folders, key=lambda partition: partition.low
            )
            assert all(left.high < right.low for left, right in pairwise(partitions))
            assert max(
                partition.rows for partition in partitions
            ) < 3 * target_rows_per_range(len(expected))
            assert store.row_count(table_name) == len(expected)

    lookup_keys = [None, -(2**63), 5, 77, 899, 2**63 - 1, 10**6]
    for key_index, key_column in ((1, "source_id"), (2, "target_id")):
        actual_df = Store(spark, store.root).fetch(
            "associations",
            spark.createDataFrame(zip(lookup_keys), f"{key_column} bigint"),
        )
        expected_ids = [
            link[:1] for link in expected.values() if link[key_index] in lookup_keys[1:]
        ]
        assert_rows_equal(actual_df.select("association_id"), expected_ids)


def test_appending_adjacent_keys_does_not_rewrite_hot_key_partition(spark):
    store = Store(spark)
    names_df = spark.range(9000).selectExpr(
        "id AS name_id", "if(id % 2 = 0, 4000, id) AS subject_id"
    )
    store.publish({"subject_names": names_df})
    (hot_partition,) = [
        partition
        for partition in store.catalog["subject_names"].folders
        if partition.low == partition.high == [4000]
    ]
    store.publish(
        append={
            "subject_names": spark.range(3999, 4002, 2).selectExpr(
                "-id AS name_id", "id AS subject_id"
            )
        }
    )
    assert (
        hot_partition.rows == 4500
        and hot_partition in store.catalog["subject_names"].folders
    )
    assert store["subject_names"].count() == 9002


def test_log_table_compacts_only_small_partitions(spark):
    store = Store(spark)
    store.publish(
        append={
            "ingested_records": spark.range(5000).selectExpr(
                "0 AS file_id", "id AS record_id"
            )
        }
    )
    large_partition = store.catalog["ingested_records"].folders[0]
    for batch in range(1, 20):
        store.publish(
            append={
                "ingested_records": spark.range(3).selectExpr(
                    f"{batch} AS file_id", "id AS record_id"
                )
            }
        )
    partitions = store.catalog["ingested_records"].folders
    assert partitions[0] == large_partition and len(partitions) < 9
    assert (
        store["ingested_records"].distinct().count()
        == store.row_count("ingested_records")
        == 5000 + 19 * 3
    )


def test_single_profile_lookup_scans_few_rows(
    spark, samples, large_store, quiet_person
):
    keys_df = build_subject_keys(large_store, [quiet_person])
    with capture_metrics(spark) as metrics:
        rows = collect_rows(get_profile_rows(large_store, keys_df))
    assert rows and metrics.rows_read < 0.1 * count_total_rows(large_store)
    assert_rows_equal(
        get_profile_rows(open_tables(spark, str(samples / "sf0.1")), keys_df), rows
    )


def test_small_network_lookup_scans_few_rows(spark, samples, large_store, quiet_person):
    with capture_metrics(spark) as metrics:
        rows = collect_rows(get_network(large_store, quiet_person))
    assert len(rows) > 1 and metrics.rows_read < 0.15 * large_store.row_count(
        "associations"
    )
    assert_rows_equal(
        get_network(open_tables(spark, str(samples / "sf0.1")), quiet_person), rows
    )


def test_small_case_file_scans_few_rows_and_has_all_columns(
    spark, samples, large_store, quiet_person
):
    with capture_metrics(spark) as metrics:
        case_files = build_case_files(
            large_store, build_subject_keys(large_store, [quiet_person])
        )
        rows_by_table = {table: collect_rows(df) for table, df in case_files.items()}
    assert metrics.rows_read < 0.15 * count_total_rows(large_store)
    assert len(rows_by_table["associations"]) == 2

    source_tables = open_tables(spark, str(samples / "sf0.1"))
    for table, df in build_case_files(
        source_tables, build_subject_keys(source_tables, [quiet_person, 1], [5])
    ).items():
        assert df.columns[2:] == CORE_TABLES[table].names
        assert_rows_equal(
            df.filter(F.col("case_id") == quiet_person), rows_by_table[table]
        )


def test_fact_kind_filter_skips_pages_of_other_kinds(spark, samples, large_store):
    with capture_metrics(spark) as metrics:
        rows = collect_rows(facts(large_store, "sanction"))
    assert metrics.rows_read < 0.35 * large_store.row_count("subject_facts")
    assert_rows_equal(
        facts(open_tables(spark, str(samples / "sf0.1")), "sanction"), rows
    )


def test_bloom_filters_prune_point_lookup_by_id(spark, large_store):
    association_id = (
        large_store["associations"]
        .agg(F.percentile_approx("association_id", 0.5))
        .first()[0]
    )
    with capture_metrics(spark) as metrics:
        assert (
            len(
                find(
                    large_store["associations"], {"association_id": association_id}
                ).collect()
            )
            == 1
        )
    assert metrics.rows_read < 0.2 * large_store.row_count("associations")


@pytest.mark.parametrize("width", [1, 2])
def test_range_assignment_avoids_interpreted_higher_order_functions(
    spark, capsys, width
):
    keys = [
        list(key) for key in product([-(2**63), -1, 0, 1, 7, 2**63 - 1], repeat=width)
    ]
    bounds = sorted([*keys[::3], keys[3], *[[*key, 0] for key in keys[1::2]]])
    keys_df = spark.createDataFrame(keys, ["one", "other"][:width])
    assigned_df = key_ranges._assign_key_range(
        keys_df, keys_df.schema, keys_df.columns, bounds
    )
    assert_rows_equal(assigned_df, [(*key, bisect_right(bounds, key)) for key in keys])
    assigned_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
