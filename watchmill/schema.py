"""Table schemas, keys and column constraints for the watch list.

A *subject* is a person or an entity, identified by its type and id. Its names are stored in ``subject_names``.
All its other child rows are stored in ``subject_facts``, which has one column per fact kind.
Tables are read with these schemas, so columns missing from older files are null.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PERSON = "PERSON"
ENTITY = "ENTITY"

SUBJECT_KEY = ["subject_type", "subject_id"]
SOURCE_KEY = ["source_type", "source_id"]
TARGET_KEY = ["target_type", "target_id"]
FEED_ORDER = ["file_id", "record_id"]
LINK_ORDER = [*FEED_ORDER, "ordinal"]

# Root table and id column for each subject type.
ROOT_TABLES = {PERSON: ("persons", "person_id"), ENTITY: ("entities", "entity_id")}
# Maps each dated link table to the subject type that owns its links.
DATED_LINK_OWNER_TYPES = {"public_figure_links": PERSON, "special_entity_links": ENTITY}
DATED_LINK_KEY = ["owner_id", "associate_id", "associate_type", "relationship_code"]

# The ``subject_names`` columns that make up a name, by subject type.
NAME_PARTS = {
    PERSON: [
        "title_honorific",
        "maiden_name",
        "first_name",
        "middle_name",
        "surname",
        "suffix",
        "single_string_name",
        "original_script_name",
    ],
    ENTITY: ["entity_name", "suffix", "original_script_name"],
}
# Fact kinds that apply to only one subject type.
TYPE_SPECIFIC_FACT_KINDS = {
    "role": PERSON,
    "birth_place": PERSON,
    "document": PERSON,
    "vessel": ENTITY,
}

DESCRIPTION_LISTS = ["description1", "description2", "description3"]
# Maps each code list to the list that its parent_code references.
PARENT_LISTS = {
    "description2": "description1",
    "description3": "description2",
    "sanctions_reference": "description2",
}
# Code lists numbered separately for persons and entities, with codes such as "Person:3".
TYPED_LISTS = ("name_type", "date_type")
# The date type id for a person's date of birth.
BIRTH_DATE_TYPE = 1

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
FLAG = BooleanType()
DATE, TIME = DateType(), TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_PERIOD_FIELDS = dict(
    start_day=INT,
    start_month=TEXT,
    start_year=INT,
    end_day=INT,
    end_month=TEXT,
    end_year=INT,
)
PERIOD_COLUMNS = list(_PERIOD_FIELDS)

# Fields of each "<kind>_fact" struct column. The tenth kind, "source", uses the scalar column info_source_id.
FACT_FIELDS = {
    "description": _struct(
        description1_id=INT, description2_id=INT, description3_id=INT
    ),
    "role": _struct(
        role_type=TEXT,
        role_type_id=INT,
        occupation_code=INT,
        title=TEXT,
        **_PERIOD_FIELDS,
    ),
    "date": _struct(
        date_type=TEXT,
        date_type_id=INT,
        date_day=INT,
        date_month=TEXT,
        date_year=INT,
        notes=TEXT,
    ),
    "birth_place": _struct(place_name=TEXT, country_code=TEXT),
    "sanction": _struct(
        reference_code=INT, start_date=DATE, end_date=DATE, **_PERIOD_FIELDS
    ),
    "address": _struct(address_line=TEXT, city=TEXT, country_code=TEXT, url=TEXT),
    "document": _struct(document_type=TEXT, document_number=TEXT, notes=TEXT),
    "image": _struct(url=TEXT, is_primary=FLAG),
    "vessel": _struct(
        call_sign=TEXT,
        vessel_type=TEXT,
        tonnage=TEXT,
        grt=TEXT,
        vessel_owner=TEXT,
        vessel_flag=TEXT,
    ),
}
# Maps each fact kind to its plural name, in profile order.
FACT_LISTS = {
    "description": "descriptions",
    "role": "roles",
    "date": "dates",
    "birth_place": "birth_places",
    "sanction": "sanctions",
    "address": "addresses",
    "document": "documents",
    "vessel": "vessels",
    "image": "images",
    "source": "sources",
}
FACT_KINDS = list(FACT_LISTS)

_RAW_RECORDS_SCHEMA = _struct(
    record_id=LONG, file_id=LONG, received_at=TIME, record_tag=TEXT, raw_xml=TEXT
)

# Tables supplied by upstream systems: the drop folder listing, raw XML records and user search requests.
INPUT_TABLES = {
    "feed_files": _struct(
        file_id=LONG, file_name=TEXT, modified_at=TIME, size_bytes=LONG
    ),
    "feed_records": _RAW_RECORDS_SCHEMA,
    "feed_lists": _RAW_RECORDS_SCHEMA,
    "search_requests": _struct(
        request_id=LONG,
        requested_at=TIME,
        subject_type=TEXT,
        name_text=TEXT,
        birth_year=INT,
        country_code=TEXT,
        candidate_id=LONG,
        is_match=FLAG,
    ),
}

_DATED_LINKS_SCHEMA = _struct(
    link_id=LONG,
    owner_id=LONG,
    associate_id=LONG,
    associate_type=TEXT,
    relationship_code=INT,
    is_former=FLAG,
    start_date=DATE,
    end_date=DATE,
    **_PERIOD_FIELDS,
    created_at=TIME,
)

# The core watch list tables.
CORE_TABLES = {
    "code_lists": _struct(
        list_name=TEXT,
        code=TEXT,
        entry_name=TEXT,
        record_type=TEXT,
        parent_code=INT,
        list_status=TEXT,
        is_territory=FLAG,
        profile_url=TEXT,
    ),
    "persons": _struct(
        person_id=LONG,
        record_action=TEXT,
        record_date=DATE,
        gender=TEXT,
        active_status=TEXT,
        deceased=FLAG,
        profile_notes=TEXT,
        last_updated=TIME,
    ),
    "entities": _struct(
        entity_id=LONG,
        record_action=TEXT,
        record_date=DATE,
        active_status=TEXT,
        entity_type=TEXT,
        profile_notes=TEXT,
        last_updated=TIME,
    ),
    "subject_names": _struct(
        name_id=LONG,
        subject_id=LONG,
        subject_type=TEXT,
        name_type=TEXT,
        name_type_id=INT,
        title_honorific=TEXT,
        maiden_name=TEXT,
        first_name=TEXT,
        middle_name=TEXT,
        surname=TEXT,
        suffix=TEXT,
        single_string_name=TEXT,
        entity_name=TEXT,
        original_script_name=TEXT,
        is_primary=FLAG,
        created_at=TIME,
    ),
    "subject_facts": _struct(
        fact_id=LONG,
        subject_id=LONG,
        subject_type=TEXT,
        fact_kind=TEXT,
        **{f"{kind}_fact": fields for kind, fields in FACT_FIELDS.items()},
        info_source_id=LONG,
        created_at=TIME,
    ),
    "information_sources": _struct(
        info_source_id=LONG,
        source_name=TEXT,
        source_description=TEXT,
        source_url=TEXT,
        created_at=TIME,
    ),
    "associations": _struct(
        association_id=LONG,
        source_id=LONG,
        source_type=TEXT,
        target_id=LONG,
        target_type=TEXT,
        relationship_code=INT,
        is_former=FLAG,
        start_date=DATE,
        end_date=DATE,
        last_updated=TIME,
    ),
    "association_details": _struct(
        detail_id=LONG,
        association_id=LONG,
        **_PERIOD_FIELDS,
        notes=TEXT,
        source_text=TEXT,
        confidence_level=INT,
        verification_status=TEXT,
        created_at=TIME,
        start_date=DATE,
        end_date=DATE,
    ),
    **dict.fromkeys(DATED_LINK_OWNER_TYPES, _DATED_LINKS_SCHEMA),
}

# Live tables that jobs derive from the core tables.
_DERIVED_TABLES = {
    "checked_details": CORE_TABLES["association_details"],
    "subject_origins": _struct(
        subject_id=LONG, subject_type=TEXT, file_id=LONG, record_id=LONG
    ),
}
_LIVE_TABLES = CORE_TABLES | _DERIVED_TABLES

# Tables from which a repair may delete rows.
REPAIRED_TABLES = [
    name for name in _LIVE_TABLES if name not in ("code_lists", "persons", "entities")
]


def _extend_schema(table: str, **fields: DataType) -> StructType:
    return StructType([*_LIVE_TABLES[table], *_struct(**fields)])


# Tables populated only by loads; they are empty in a new store.
LOAD_TABLES = {
    **_DERIVED_TABLES,
    "flagged_details": _extend_schema("association_details", reject_reason=TEXT),
    "rejected_details": _extend_schema("association_details", reject_reason=TEXT),
    **{
        f"removed_{table}": _extend_schema(table, outcome=TEXT, kept_id=LONG)
        for table in REPAIRED_TABLES
    },
    "name_changes": _extend_schema("subject_names", file_id=LONG, change_kind=TEXT),
    "fact_changes": _extend_schema(
        "subject_facts", source_name=TEXT, file_id=LONG, change_kind=TEXT
    ),
    "profile_changes": _struct(
        file_id=LONG,
        subject_type=TEXT,
        subject_id=LONG,
        section=TEXT,
        kept=LONG,
        added=LONG,
        removed=LONG,
    ),
    "load_counts": _struct(
        table_name=TEXT,
        rows_before=LONG,
        rows_removed=LONG,
        rows_added=LONG,
        rows_after=LONG,
    ),
    "rejected_records": _struct(
        file_id=LONG,
        record_id=LONG,
        record_tag=TEXT,
        subject_id=LONG,
        reasons=ArrayType(TEXT),
        raw_xml=TEXT,
    ),
    "rejected_links": _struct(
        file_id=LONG,
        record_id=LONG,
        ordinal=INT,
        record_tag=TEXT,
        source_id=LONG,
        target_id=LONG,
        relationship_code=INT,
        reason=TEXT,
    ),
    "load_ledger": _struct(
        file_id=LONG, inserted=LONG, updated=LONG, rejected=LONG, subjects_after=LONG
    ),
}

# Tables maintained by the streaming jobs.
STREAM_TABLES = {
    "seen_files": _struct(
        file_id=LONG,
        file_name=TEXT,
        modified_at=TIME,
        size_bytes=LONG,
        path=TEXT,
        verdict=TEXT,
    ),
    "subject_deliveries": _struct(
        subject_type=TEXT,
        subject_id=LONG,
        file_id=LONG,
        record_id=LONG,
        delivery_count=LONG,
    ),
    "ingested_records": _struct(file_id=LONG, record_id=LONG),
    "measured_records": _struct(
        file_id=LONG,
        record_id=LONG,
        received_day=DATE,
        record_tag=TEXT,
        is_sound=FLAG,
        xml_bytes=LONG,
    ),
    "subject_arrivals": _struct(subject_type=TEXT, subject_id=LONG, available_at=TIME),
    "held_links": _struct(
        file_id=LONG,
        record_id=LONG,
        ordinal=INT,
        source_type=TEXT,
        source_id=LONG,
        target_id=LONG,
        received_at=TIME,
        released_at=TIME,
    ),
    "delivered_sanctions": _struct(
        subject_type=TEXT,
        subject_id=LONG,
        file_id=LONG,
        record_id=LONG,
        codes=ArrayType(INT),
    ),
    "sanction_changes": _struct(
        record_id=LONG,
        reference_code=INT,
        subject_type=TEXT,
        subject_id=LONG,
        change_kind=TEXT,
    ),
    "daily_volume": _struct(
        received_day=DATE,
        record_tag=TEXT,
        record_count=LONG,
        repeat_count=LONG,
        malformed_count=LONG,
        xml_bytes=LONG,
    ),
    "screening_alerts": _struct(
        request_id=LONG,
        subject_id=LONG,
        subject_type=TEXT,
        name_id=LONG,
        requested_at=TIME,
    ),
}

STORE_TABLES = CORE_TABLES | LOAD_TABLES | STREAM_TABLES
TABLES = INPUT_TABLES | STORE_TABLES

# Keys that should be unique. A key containing a null never violates uniqueness.
NATURAL_KEYS = {
    "subject_names": [*SUBJECT_KEY, "name_type", "is_primary"],
    "subject_facts": [*SUBJECT_KEY, "info_source_id"],
    "information_sources": ["source_name"],
    "associations": [*SOURCE_KEY, *TARGET_KEY, "relationship_code"],
}

# Column and fact field names, grouped by maximum string length in code points.
_COLUMNS_BY_LIMIT = {
    10: "gender",
    20: "start_month end_month date_month country_code verification_status",
    50: "record_action active_status entity_type name_type date_type role_type document_type "
    "call_sign tonnage grt vessel_flag record_type list_status",
    100: "title_honorific suffix vessel_type",
    255: "maiden_name first_name middle_name surname entity_name source_name entry_name "
    "city place_name document_number vessel_owner",
}
MAX_TEXT_LENGTHS = {
    column: limit
    for limit, columns in _COLUMNS_BY_LIMIT.items()
    for column in columns.split()
}

# Minimum and maximum confidence level for an association detail.
CONFIDENCE_RANGE = (1, 5)

# Maps each coded column or fact field to the code list that it references.
CODED_COLUMNS = {
    "name_type_id": "name_type",
    "description1_id": "description1",
    "description2_id": "description2",
    "description3_id": "description3",
    "role_type_id": "role_type",
    "occupation_code": "occupation",
    "date_type_id": "date_type",
    "country_code": "country",
    "reference_code": "sanctions_reference",
    "relationship_code": "relationship",
}


def get_fact_kinds(subject_type: str) -> list[str]:
    """Return the fact kinds that apply to ``subject_type``."""
    return [
        kind
        for kind in FACT_KINDS
        if TYPE_SPECIFIC_FACT_KINDS.get(kind, subject_type) == subject_type
    ]


def row_id(table: str) -> str:
    """Return the name of the column that identifies a row of ``table``."""
    return TABLES[table].names[0]
