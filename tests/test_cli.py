"""Test the CLI against a synthetic feed."""

import pytest

from tests import stream_model
from tests.support import assert_rows_equal
from watchmill import Store
from watchmill.cli import main
from watchmill.plans import jobs

FEED_XML = """<Feed>
  <ReferenceName code="7" name="Freeze"/>
  <Person id="1">
    <SanctionsReferences><Reference ToMonth="Jun" ToYear="2020">7</Reference></SanctionsReferences>
  </Person>
</Feed>"""

pytestmark = pytest.mark.usefixtures("spark")


def test_loads_and_queries_file(spark, tmp_path, capsys):
    (tmp_path / "feed.xml").write_text(FEED_XML)
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "load",
                str(tmp_path / "feed.xml"),
                "--store",
                store_dir,
                "--repeated-names",
                "skip-name",
            ]
        )
        == 0
    )
    assert "Processed 2 records" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "sanctions_in_force",
                store_dir,
                "--set",
                "as_of=2020-05-31",
                "--out",
                output_dir,
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("subject_id", "reference_codes"),
        [(1, [7])],
    )


def test_syncs_files_into_indexed_store(spark, tmp_path, capsys):
    name_xml = "<NameDetails><Name><NameValue><EntityName>Altis</EntityName></NameValue></Name></NameDetails>"
    (tmp_path / "feed.xml").write_text(
        f'<Feed><Entity id="1">{name_xml}</Entity></Feed>'
    )
    store_dir = str(tmp_path / "store")
    assert main(["index", "--store", store_dir]) == 0
    assert main(["sync", str(tmp_path / "feed.xml"), "--store", store_dir]) == 0
    assert (
        main(["run", "search_entity_names", store_dir, "--set", 'terms=["lti"]']) == 0
    )
    assert "Altis" in capsys.readouterr().out
    assert_rows_equal(
        Store(spark, store_dir)["name_changes"].select(
            "file_id", "change_kind", "name_id"
        ),
        [(1, "added", 1)],
    )


@pytest.mark.parametrize(
    ("command", "problem"), [("load", "not_found"), ("load-newest", "no full file")]
)
def test_invalid_input_returns_exit_code_1(tmp_path, capsys, command, problem):
    assert main([command, str(tmp_path), "--store", str(tmp_path / "store")]) == 1
    assert problem in capsys.readouterr().err


def test_stream_processes_available_records(spark, odd_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    store_dir = str(tmp_path / "store")
    spark.read.parquet(f"{odd_dir}/feed_records.parquet").write.parquet(landing_dir)
    assert main(["stream", "daily-volume", landing_dir, "--store", store_dir]) == 0
    assert_rows_equal(
        Store(spark, store_dir)["daily_volume"], stream_model.daily_volume(odd_dir)
    )


def test_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    output = capsys.readouterr().out
    assert all(f"{name}(" in output for name in jobs())
