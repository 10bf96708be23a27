"""Declarative mappings from the feed's XML records to columns.

The XML schemas, parsing expressions and validation checks are all derived from these declarations.
Length limits and code lists are looked up by column name in ``watchmill.schema``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column

from watchmill.functions.dates import parse_date
from watchmill.functions.text import clean, flag, parse_leading_int, parse_leading_long
from watchmill.functions.xml import TEXT_FIELD


@dataclass(frozen=True)
class XmlField:
    """A column read from an "@attribute", from ``TEXT_FIELD`` or from the first child with a given name."""

    name: str
    source: str
    read: Callable[[Column], Column] = clean
    required: bool = False
    default: str | None = None
    only_in: str | None = None

    @property
    def is_attribute(self) -> bool:
        return self.source.startswith("@")


@dataclass(frozen=True)
class PathStep:
    """One level of nesting: the first child with a given name, or all of them if ``repeats`` is set."""

    element: str
    repeats: bool
    values: tuple[XmlField, ...] = ()


@dataclass(frozen=True)
class ArrayGroup:
    """An array column with one struct per innermost element, containing the fields along its path."""

    name: str
    path: tuple[PathStep, ...]
    only_in: str | None = None

    @property
    def values(self) -> list[XmlField]:
        return [field for step in self.path for field in step.values]


@dataclass(frozen=True)
class Layout:
    """The columns to extract from records whose tag is in ``tags``."""

    tags: tuple[str, ...]
    values: tuple[XmlField, ...]
    groups: tuple[ArrayGroup, ...] = ()

    def narrowed(self, *names: str) -> "Layout":
        """Return a copy of the layout with only the named top-level columns."""
        return replace(
            self,
            values=tuple(field for field in self.values if field.name in names),
            groups=tuple(group for group in self.groups if group.name in names),
        )

    def filtered(self, predicate: Callable[[XmlField], bool]) -> "Layout":
        """Return a copy with only the fields matching ``predicate``, at any depth, dropping empty groups."""

        def filter_fields(node: Layout | PathStep) -> tuple[XmlField, ...]:
            return tuple(filter(predicate, node.values))

        groups = [
            replace(
                group,
                path=tuple(
                    replace(step, values=filter_fields(step)) for step in group.path
                ),
            )
            for group in self.groups
        ]
        return replace(
            self,
            values=filter_fields(self),
            groups=tuple(group for group in groups if group.values),
        )


def _first(element: str) -> PathStep:
    return PathStep(element, repeats=False)


def _repeated_step(element: str, *fields: XmlField) -> PathStep:
    return PathStep(element, repeats=True, values=fields)


def _group(name: str, *path: PathStep, only_in: str | None = None) -> ArrayGroup:
    return ArrayGroup(name, path, only_in)


def _merge_layouts_by_tag(**fields_by_tag: list[XmlField]) -> Layout:
    """Merge per-tag field lists into one layout. A column is null for tags that do not define it."""
    fields = [
        replace(field, only_in=tag)
        for tag, tag_fields in fields_by_tag.items()
        for field in tag_fields
    ]
    return Layout(tuple(fields_by_tag), tuple(fields))


def _is_primary(name_type: Column) -> Column:
    return clean(name_type).eqNullSafe("Primary")


_PERIOD_FIELDS = (
    XmlField("start_day", "@SinceDay", parse_leading_int),
    XmlField("start_month", "@SinceMonth"),
    XmlField("start_year", "@SinceYear", parse_leading_int),
    XmlField("end_day", "@ToDay", parse_leading_int),
    XmlField("end_month", "@ToMonth"),
    XmlField("end_year", "@ToYear", parse_leading_int),
)
_ADDRESS_FIELDS = (
    XmlField("address_line", "AddressLine"),
    XmlField("city", "AddressCity"),
    XmlField("country_code", "AddressCountry"),
    XmlField("url", "URL"),
)

SUBJECT_LAYOUT = Layout(
    tags=("Person", "Entity"),
    values=(
        XmlField("subject_id", "@id", parse_leading_long),
        XmlField("record_action", "@action"),
        XmlField("record_date", "@date", parse_date),
        XmlField("gender", "Gender", default="U", only_in="Person"),
        XmlField("active_status", "ActiveStatus", default="ACTIVE"),
        XmlField("deceased", "Deceased", flag, only_in="Person"),
        XmlField("entity_type", "EntityType", default="ORGANIZATION", only_in="Entity"),
        XmlField("profile_notes", "ProfileNotes"),
    ),
    groups=(
        _group(
            "names",
            _first("NameDetails"),
            _repeated_step(
                "Name",
                XmlField("name_type", "@NameType"),
                XmlField("name_type_id", "@NameTypeID", parse_leading_int),
                XmlField("is_primary", "@NameType", _is_primary),
            ),
            _repeated_step(
                "NameValue",
                XmlField("title_honorific", "TitleHonorific", only_in="Person"),
                XmlField("maiden_name", "MaidenName", only_in="Person"),
                XmlField("first_name", "FirstName", only_in="Person"),
                XmlField("middle_name", "MiddleName", only_in="Person"),
                XmlField("surname", "Surname", only_in="Person"),
                XmlField("suffix", "Suffix"),
                XmlField("single_string_name", "SingleStringName", only_in="Person"),
                XmlField("entity_name", "EntityName", only_in="Entity"),
                XmlField("original_script_name", "OriginalScriptName"),
            ),
        ),
        _group(
            "descriptions",
            _first("Descriptions"),
            _repeated_step(
                "Description",
                *[
                    XmlField(
                        f"description{n}_id", f"@Description{n}", parse_leading_int
                    )
                    for n in (1, 2, 3)
                ],
            ),
        ),
        _group(
            "roles",
            _first("RoleDetail"),
            _repeated_step(
                "Roles",
                XmlField("role_type", "@RoleType"),
                XmlField("role_type_id", "@RoleTypeID", parse_leading_int),
            ),
            _repeated_step(
                "OccTitle",
                XmlField("occupation_code", "@OccCat", parse_leading_int),
                XmlField("title", TEXT_FIELD),
                *_PERIOD_FIELDS,
            ),
            only_in="Person",
        ),
        _group(
            "dates",
            _first("DateDetails"),
            _repeated_step(
                "Date",
                XmlField("date_type", "@DateType"),
                XmlField("date_type_id", "@DateTypeID", parse_leading_int),
            ),
            _repeated_step(
                "DateValue",
                XmlField("date_day", "@Day", parse_leading_int),
                XmlField("date_month", "@Month"),
                XmlField("date_year", "@Year", parse_leading_int),
                XmlField("notes", "@Dnotes"),
            ),
        ),
        _group(
            "birth_places",
            _first("BirthPlace"),
            _repeated_step(
                "Place",
                XmlField("place_name", "@name"),
                XmlField("country_code", "@country"),
            ),
            only_in="Person",
        ),
        _group(
            "sanctions",
            _first("SanctionsReferences"),
            _repeated_step(
                "Reference",
                XmlField(
                    "reference_code", TEXT_FIELD, parse_leading_int, required=True
                ),
                *_PERIOD_FIELDS,
            ),
        ),
        _group(
            "company_details",
            _repeated_step("CompanyDetails", *_ADDRESS_FIELDS),
            only_in="Entity",
        ),
        _group("addresses", _repeated_step("Address", *_ADDRESS_FIELDS)),
        _group(
            "documents",
            _first("IDNumberTypes"),
            _repeated_step("ID", XmlField("document_type", "@IDType")),
            _repeated_step(
                "IDValue",
                XmlField("document_number", TEXT_FIELD),
                XmlField("notes", "@IDnotes"),
            ),
            only_in="Person",
        ),
        _group(
            "images",
            _first("Images"),
            _repeated_step(
                "Image",
                XmlField("url", "@URL", required=True),
                XmlField("is_primary", "@IsPrimary", flag),
            ),
        ),
        _group(
            "vessels",
            _repeated_step(
                "VesselDetails",
                XmlField("call_sign", "VesselCallSign"),
                XmlField("vessel_type", "VesselType"),
                XmlField("tonnage", "VesselTonnage"),
                XmlField("grt", "VesselGRT"),
                XmlField("vessel_owner", "VesselOwner"),
                XmlField("vessel_flag", "VesselFlag"),
            ),
            only_in="Entity",
        ),
        _group(
            "sources",
            _first("SourceDescription"),
            _repeated_step(
                "Source",
                XmlField("source_name", "@name", required=True),
                XmlField("source_description", "@description"),
                XmlField("source_url", "@url"),
            ),
        ),
    ),
)

LINK_LAYOUT = Layout(
    tags=("PublicFigure", "SpecialEntity"),
    values=(XmlField("source_id", "@id", parse_leading_long),),
    groups=(
        _group(
            "associates",
            _repeated_step(
                "Associate",
                XmlField("target_id", "@id", parse_leading_long),
                XmlField("relationship_code", "@code", parse_leading_int),
                XmlField("is_former", "@ex", flag),
                *_PERIOD_FIELDS,
            ),
        ),
    ),
)


def _number(attribute: str) -> XmlField:
    return XmlField("number", attribute, parse_leading_int, required=True)


def _parent(attribute: str) -> XmlField:
    return XmlField("parent_code", attribute, parse_leading_int)


_NAME_FIELD = XmlField("entry_name", "@name", required=True)
_DESCRIPTION_FIELD = XmlField("description", TEXT_FIELD, required=True)
_RECORD_TYPE_FIELD = XmlField("record_type", "@RecordType", required=True)

CODE_LIST_LAYOUT = _merge_layouts_by_tag(
    CountryName=[
        XmlField("country_code", "@code", required=True),
        _NAME_FIELD,
        XmlField("is_territory", "@IsTerritory", flag),
        XmlField("profile_url", "@ProfileURL"),
    ],
    Occupation=[_number("@code"), _NAME_FIELD],
    Relationship=[_number("@code"), _NAME_FIELD],
    RoleType=[_number("@Id"), _NAME_FIELD],
    ReferenceName=[
        _number("@code"),
        _NAME_FIELD,
        XmlField("list_status", "@status"),
        _parent("@Description2Id"),
    ],
    Description1Name=[
        _number("@Description1Id"),
        _DESCRIPTION_FIELD,
        XmlField("record_type", "@RecordType"),
    ],
    Description2Name=[
        _number("@Description2Id"),
        _DESCRIPTION_FIELD,
        _parent("@Description1Id"),
    ],
    Description3Name=[
        _number("@Description3Id"),
        _DESCRIPTION_FIELD,
        _parent("@Description2Id"),
    ],
    DateType=[_number("@Id"), _NAME_FIELD, _RECORD_TYPE_FIELD],
    NameType=[
        _number("@NameTypeID"),
        XmlField("entry_name", TEXT_FIELD, required=True),
        _RECORD_TYPE_FIELD,
    ],
)

# Maps each XML tag to the code list it populates.
LIST_NAMES_BY_TAG = {
    "CountryName": "country",
    "Occupation": "occupation",
    "Relationship": "relationship",
    "RoleType": "role_type",
    "ReferenceName": "sanctions_reference",
    "Description1Name": "description1",
    "Description2Name": "description2",
    "Description3Name": "description3",
    "DateType": "date_type",
    "NameType": "name_type",
}

# Layout for the simple feed format, which uses lowercase tags.
SIMPLE_LAYOUT = _merge_layouts_by_tag(
    person=[
        XmlField("person_id", "@id", parse_leading_long, required=True),
        XmlField("first_name", "firstName"),
        XmlField("main_name", "lastName"),
        XmlField("event_date", "dateOfBirth", parse_date),
    ],
    entity=[
        XmlField("entity_id", "@id", parse_leading_long, required=True),
        XmlField("main_name", "name"),
        XmlField("notes", "description"),
    ],
    association=[
        XmlField("person_id", "personId", parse_leading_long, required=True),
        XmlField("entity_id", "entityId", parse_leading_long, required=True),
        XmlField("link_type", "type"),
        XmlField("event_date", "startDate", parse_date),
    ],
)
