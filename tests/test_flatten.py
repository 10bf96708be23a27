"""Test the flattening jobs against the row-by-row reference model."""

import pytest

from tests.feed_model import get_feed_model, date_from_parts
from tests.support import AttrDict, assert_rows_equal, write_tables
from watchmill.plans import flatten


def expected_flattened_rows(
    data_dir: str, section: str, record_tag: str | None = None
) -> list[AttrDict]:
    return [
        AttrDict(subject, **item, ordinal=ordinal)
        for subject in get_feed_model(data_dir).subjects
        if subject.subject_id is not None and record_tag in (None, subject.record_tag)
        for ordinal, item in enumerate(subject.get(section, []), 1)
    ]


@pytest.mark.parametrize(
    ("job", "part", "tag"),
    [
        (flatten.flatten_person_names, "names", "Person"),
        (flatten.flatten_roles, "role", None),
        (flatten.flatten_sanctions, "sanction", None),
        (flatten.flatten_documents, "document", None),
        (flatten.flatten_vessels, "vessel", None),
    ],
)
def test_flattens_simple_sections(spark, data_dir, job, part, tag):
    assert_rows_equal(
        job(spark, data_dir), expected_flattened_rows(data_dir, part, tag)
    )


def test_entity_names_flag_repeated_name_types(spark, data_dir):
    expected = expected_flattened_rows(data_dir, "names", "Entity")
    for row in expected:
        previous_types = [name.name_type for name in row.names[: row.ordinal - 1]]
        row["repeats_type"] = (
            row.name_type is not None and row.name_type in previous_types
        )
    assert_rows_equal(flatten.flatten_entity_names(spark, data_dir), expected)


def test_descriptions_are_decoded_by_level(spark, data_dir):
    model = get_feed_model(data_dir)
    expected = expected_flattened_rows(data_dir, "description")
    for row in expected:
        for level in ("description1", "description2", "description3"):
            row[f"{level}_text"] = model.entry_name(level, row[f"{level}_id"])
    assert_rows_equal(flatten.flatten_descriptions(spark, data_dir), expected)


def test_full_date_requires_day_month_and_year(spark, data_dir):
    expected = [
        AttrDict(
            row,
            full_date=row.date_day
            and date_from_parts(row.date_day, row.date_month, row.date_year),
        )
        for row in expected_flattened_rows(data_dir, "date")
    ]
    assert_rows_equal(flatten.flatten_dates(spark, data_dir), expected)


def test_places_union_addresses_company_details_and_birth_places(spark, data_dir):
    expected = [
        AttrDict(row, origin="Address")
        for row in expected_flattened_rows(data_dir, "address")
    ]
    expected += [
        AttrDict(row, origin="CompanyDetails")
        for row in expected_flattened_rows(data_dir, "company")
    ]
    expected += [
        AttrDict(row, origin="Place", city=row.place_name)
        for row in expected_flattened_rows(data_dir, "birth_place")
    ]
    for row in expected:
        row["country_name"] = get_feed_model(data_dir).entry_name(
            "country", row.country_code
        )
    assert_rows_equal(flatten.flatten_places(spark, data_dir), expected)


def test_images_without_url_are_dropped_without_renumbering(spark, data_dir):
    assert_rows_equal(
        flatten.flatten_images(spark, data_dir),
        [row for row in expected_flattened_rows(data_dir, "image") if row.url],
    )


def test_xml_element_and_attribute_names_are_case_sensitive(spark, tmp_path):
    xml = '<Person id="1"><Images><image URL="a"/><Image url="b"/><Image URL="c"/></Images></Person>'
    data_dir = write_tables(
        tmp_path,
        feed_records=[dict(record_id=1, file_id=1, record_tag="Person", raw_xml=xml)],
    )
    assert_rows_equal(
        flatten.flatten_images(spark, data_dir).select("ordinal", "url"), [(2, "c")]
    )
