"""Row-by-row reference parser for the feed, built on ElementTree and used to verify the Spark jobs."""

import functools
import re
from datetime import date
from xml.etree import ElementTree

from tests.support import AttrDict, read_table

MONTH_NAMES = "january february march april may june july august september october november december".split()
SUBJECT_TAGS = {"Person": "PERSON", "Entity": "ENTITY"}
LINK_TAGS = {"PublicFigure": "PERSON", "SpecialEntity": "ENTITY"}
# XML tag -> (list name, code attribute, parent code attribute).
LIST_TAGS = {
    "CountryName": ("country", "code", None),
    "Occupation": ("occupation", "code", None),
    "Relationship": ("relationship", "code", None),
    "RoleType": ("role_type", "Id", None),
    "ReferenceName": ("sanctions_reference", "code", "Description2Id"),
    "Description1Name": ("description1", "Description1Id", None),
    "Description2Name": ("description2", "Description2Id", "Description1Id"),
    "Description3Name": ("description3", "Description3Id", "Description2Id"),
    "DateType": ("date_type", "Id", None),
    "NameType": ("name_type", "NameTypeID", None),
}


def clean(text: str | None) -> str | None:
    return re.sub(r"[ \t\r\n]+", " ", text or "").strip(" ") or None


def strip(text: str | None) -> str | None:
    return (text or "").strip(" \t\r\n") or None


def parse_int(text: str | None, bits: int = 32) -> int | None:
    digits = re.match(r"[+-]?[0-9]+", text or "")
    number = int(digits[0]) if digits else 0
    return number if number and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None


def lenient_date(day: int | None, month: int | None, year: int | None) -> date | None:
    if not year or month is None:
        return None
    year, month = divmod((year + 1900 * (1 <= year <= 99)) * 12 + month - 1, 12)
    cycles, year = divmod(year - 1, 400)
    ordinal = (
        date(year + 1, month + 1, 1).toordinal() + cycles * 146097 + (day or 1) - 1
    )
    return date.fromordinal(ordinal) if 1 <= ordinal <= date.max.toordinal() else None


def date_from_parts(
    day: int | None, month: str | None, year: int | None
) -> date | None:
    if month is None:
        return None
    month_numbers = {name[:3]: number for number, name in enumerate(MONTH_NAMES, 1)}
    return lenient_date(
        day,
        (
            int(month)
            if re.fullmatch("[0-9]+", month)
            else month_numbers.get(month.lower(), 1)
        ),
        year,
    )


def parse_date(text: str | None) -> date | None:
    try:
        if parts := re.fullmatch(r"(\d\d)-([a-z]{3})-(\d{4})", (text or "").lower()):
            return date(
                int(parts[3]),
                [name[:3] for name in MONTH_NAMES].index(parts[2]) + 1,
                int(parts[1]),
            )
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def period_dates(parts: dict) -> dict:
    return {
        f"{bound}_date": date_from_parts(
            parts[f"{bound}_day"], parts[f"{bound}_month"], parts[f"{bound}_year"]
        )
        for bound in ("start", "end")
    }


class Node:
    """XML element wrapper whose accessors record validation errors in ``faults``."""

    def __init__(
        self, element: ElementTree.Element, faults: set[str], codes: set = frozenset()
    ):
        self.element = element
        self.faults = faults
        self.codes = codes

    def each(self, tag: str, parent_tag: str | None = None) -> list["Node"]:
        parent = self.element.find(parent_tag) if parent_tag else self.element
        return (
            []
            if parent is None
            else [Node(child, self.faults, self.codes) for child in parent.findall(tag)]
        )

    def text(
        self, path: str = ".", max_length: int | None = None, required: bool = False
    ) -> str | None:
        if path.startswith("@"):
            value = clean(self.element.get(path[1:]))
        else:
            child = self.element.find(path)
            value = (
                None
                if child is None
                else clean(
                    (child.text or "") + "".join(inner.tail or "" for inner in child)
                )
            )
        if max_length and len(value or "") > max_length:
            self.faults.add("too_long")
        return self.require(value) if required else value

    def require(self, value):
        if value is None:
            self.faults.add("missing_value")
        return value

    def number(self, path: str, bits: int = 32) -> int | None:
        return parse_int(self.text(path), bits)

    def code(self, path: str, list_name: str, prefix: str = "") -> int | str | None:
        value = self.text(path, 20) if list_name == "country" else self.number(path)
        if value is not None and (list_name, f"{prefix}{value}") not in self.codes:
            self.faults.add("unknown_code")
        return value

    def period(self) -> dict:
        parts = {}
        for bound, prefix in (("start", "@Since"), ("end", "@To")):
            parts[f"{bound}_day"], parts[f"{bound}_year"] = self.number(
                f"{prefix}Day"
            ), self.number(f"{prefix}Year")
            parts[f"{bound}_month"] = self.text(f"{prefix}Month", 20)
        return parts | period_dates(parts)


def _parse_name(parent: Node, node: Node, tag: str) -> AttrDict:
    name = AttrDict(
        name_type=parent.text("@NameType", 50),
        name_type_id=parent.code("@NameTypeID", "name_type", f"{tag}:"),
    )
    name.update(is_primary=name.name_type == "Primary", suffix=node.text("Suffix", 100))
    name.update(original_script_name=node.text("OriginalScriptName"))
    if tag == "Entity":
        return AttrDict(name, entity_name=node.text("EntityName", 255))
    name.update(
        title_honorific=node.text("TitleHonorific", 100),
        maiden_name=node.text("MaidenName", 255),
    )
    name.update(
        first_name=node.text("FirstName", 255), middle_name=node.text("MiddleName", 255)
    )
    return AttrDict(
        name,
        surname=node.text("Surname", 255),
        single_string_name=node.text("SingleStringName"),
    )


def _parse_address(node: Node) -> AttrDict:
    address = AttrDict(
        address_line=node.text("AddressLine"),
        city=node.text("AddressCity", 255),
        url=node.text("URL"),
    )
    return AttrDict(address, country_code=node.code("AddressCountry", "country"))


def _parse_common_fields(root: Node, tag: str) -> dict:
    return dict(
        subject_id=root.number("@id", 64),
        record_action=root.text("@action", 50),
        record_date=parse_date(root.text("@date")),
        active_status=root.text("ActiveStatus", 50) or "ACTIVE",
        profile_notes=root.text("ProfileNotes"),
        names=[
            _parse_name(parent, node, tag)
            for parent in root.each("Name", "NameDetails")
            for node in parent.each("NameValue")
        ],
        description=[
            AttrDict(
                {
                    f"description{n}_id": node.code(
                        f"@Description{n}", f"description{n}"
                    )
                    for n in (1, 2, 3)
                }
            )
            for node in root.each("Description", "Descriptions")
        ],
        date=[
            AttrDict(
                date_type=parent.text("@DateType", 50),
                date_type_id=parent.code("@DateTypeID", "date_type", f"{tag}:"),
                date_day=node.number("@Day"),
                date_month=node.text("@Month", 20),
                date_year=node.number("@Year"),
                notes=node.text("@Dnotes"),
            )
            for parent in root.each("Date", "DateDetails")
            for node in parent.each("DateValue")
        ],
        sanction=[
            AttrDict(
                node.period(),
                reference_code=node.require(node.code(".", "sanctions_reference")),
            )
            for node in root.each("Reference", "SanctionsReferences")
        ],
        address=[_parse_address(node) for node in root.each("Address")],
        image=[
            AttrDict(
                url=node.text("@URL", required=True),
                is_primary=node.text("@IsPrimary") == "true",
            )
            for node in root.each("Image", "Images")
        ],
        source=[
            AttrDict(
                source_name=node.text("@name", 255, required=True),
                source_description=node.text("@description"),
                source_url=node.text("@url"),
            )
            for node in root.each("Source", "SourceDescription")
        ],
    )


def _parse_person_fields(root: Node) -> dict:
    return dict(
        gender=root.text("Gender", 10) or "U",
        deceased=root.text("Deceased") == "true",
        role=[
            AttrDict(
                node.period(),
                role_type=parent.text("@RoleType", 50),
                role_type_id=parent.code("@RoleTypeID", "role_type"),
                occupation_code=node.code("@OccCat", "occupation"),
                title=node.text(),
            )
            for parent in root.each("Roles", "RoleDetail")
            for node in parent.each("OccTitle")
        ],
        birth_place=[
            AttrDict(
                place_name=node.text("@name", 255),
                country_code=node.code("@country", "country"),
            )
            for node in root.each("Place", "BirthPlace")
        ],
        document=[
            AttrDict(
                document_type=parent.text("@IDType", 50),
                document_number=node.text(".", 255),
                notes=node.text("@IDnotes"),
            )
            for parent in root.each("ID", "IDNumberTypes")
            for node in parent.each("IDValue")
        ],
    )


def _parse_entity_fields(root: Node) -> dict:
    vessel_fields = dict(
        call_sign=("CallSign", 50),
        vessel_type=("Type", 100),
        tonnage=("Tonnage", 50),
        grt=("GRT", 50),
    )
    vessel_fields |= dict(vessel_owner=("Owner", 255), vessel_flag=("Flag", 50))
    return dict(
        entity_type=root.text("EntityType", 50) or "ORGANIZATION",
        company=[_parse_address(node) for node in root.each("CompanyDetails")],
        vessel=[
            AttrDict(
                {
                    name: node.text(f"Vessel{tag}", max_length)
                    for name, (tag, max_length) in vessel_fields.items()
                }
            )
            for node in root.each("VesselDetails")
        ],
    )


def parse_subject(record: AttrDict, codes: set) -> AttrDict:
    subject = AttrDict(
        record, subject_type=SUBJECT_TAGS[record.record_tag], faults=set()
    )
    if record.root is None:
        return AttrDict(subject, faults={"malformed"})
    root = Node(record.root, subject.faults, codes)
    subject.update(_parse_common_fields(root, record.record_tag))
    subject.update(
        _parse_person_fields(root)
        if record.record_tag == "Person"
        else _parse_entity_fields(root)
    )
    if subject.subject_id is None:
        subject.faults.add("missing_id")
    return AttrDict(subject, person_id=subject.subject_id, entity_id=subject.subject_id)


def parse_list_entry(record: AttrDict) -> AttrDict:
    list_name, code_attr, parent_attr = LIST_TAGS[record.record_tag]
    entry = AttrDict(record, list_name=list_name, faults=set())
    if record.root is None:
        return AttrDict(entry, faults={"malformed"})
    node = Node(record.root, entry.faults)
    is_description = list_name.startswith("description")
    is_typed = list_name in ("name_type", "date_type")
    entry["code"] = str(
        node.require(
            node.text("@code", 20)
            if list_name == "country"
            else node.number(f"@{code_attr}")
        )
    )
    name_path = "." if is_description or list_name == "name_type" else "@name"
    entry["entry_name"] = node.text(
        name_path, None if is_description else 255, required=True
    )
    entry["parent_code"] = parent_attr and node.number(f"@{parent_attr}")
    if is_typed or list_name == "description1":
        entry["record_type"] = node.text("@RecordType", 50, required=is_typed)
    if is_typed:
        entry["code"] = f"{entry.record_type}:{entry.code}"
    if list_name == "country":
        entry.update(
            is_territory=node.text("@IsTerritory") == "true",
            profile_url=node.text("@ProfileURL"),
        )
    if list_name == "sanctions_reference":
        entry["list_status"] = node.text("@status", 50)
    return entry


def subject_key(row: AttrDict) -> tuple:
    return row.subject_type, row.subject_id


class FeedModel:
    """In-memory reference model of a data directory's tables and the feed parsed from them."""

    def __init__(self, folder: str):
        self.table = functools.cache(functools.partial(read_table, folder))
        self.records, self.list_records = self._records("feed_records"), self._records(
            "feed_lists"
        )
        self.entries = [
            parse_list_entry(record)
            for record in self.list_records
            if record.record_tag in LIST_TAGS
        ]
        self.entry_names = {
            (row.list_name, row.code): row.entry_name
            for row in self.table("code_lists")
        }
        self.stored = {("PERSON", row.person_id): row for row in self.table("persons")}
        self.stored |= {
            ("ENTITY", row.entity_id): row for row in self.table("entities")
        }
        self.subjects = self.read_subjects(self.records, set(self.entry_names))
        self.accepted = [subject for subject in self.subjects if not subject.faults]
        self.last = {subject_key(subject): subject for subject in self.accepted}
        self.links = self.read_links(
            self.records, {*self.stored, *self.last}, set(self.entry_names)
        )

    def _records(self, table_name: str) -> list[AttrDict]:
        records = []
        for _, row in sorted(
            {
                (row.file_id, row.record_id): row for row in self.table(table_name)
            }.items()
        ):
            try:
                records.append(
                    AttrDict(row, root=ElementTree.fromstring(row.raw_xml or ""))
                )
            except ElementTree.ParseError:
                records.append(AttrDict(row, root=None))
        return records

    def facts(self, kind: str) -> list[AttrDict]:
        rows = [row for row in self.table("subject_facts") if row.fact_kind == kind]
        return [AttrDict(row, **row.get(f"{kind}_fact") or {}) for row in rows]

    def entry_name(self, list_name: str, code) -> str | None:
        return self.entry_names.get((list_name, str(code)))

    @staticmethod
    def read_subjects(records: list[AttrDict], codes: set) -> list[AttrDict]:
        return [
            parse_subject(record, codes)
            for record in records
            if record.record_tag in SUBJECT_TAGS
        ]

    @staticmethod
    def read_links(records: list[AttrDict], known: set, codes: set) -> list[AttrDict]:
        links = []
        for record in (record for record in records if record.record_tag in LINK_TAGS):
            if record.root is None:
                links.append(AttrDict(record, ordinal=0, reason="malformed"))
                continue
            root = Node(record.root, set())
            for ordinal, node in enumerate(root.each("Associate"), 1):
                link = AttrDict(
                    record,
                    ordinal=ordinal,
                    is_former=node.text("@ex") == "true",
                    **node.period(),
                )
                link.update(
                    source_type=LINK_TAGS[record.record_tag],
                    source_id=root.number("@id", 64),
                )
                link.update(
                    target_id=node.number("@id", 64),
                    relationship_code=node.number("@code"),
                )
                link["target_type"] = (
                    "PERSON" if ("PERSON", link.target_id) in known else "ENTITY"
                )
                if link.source_id is None or link.target_id is None:
                    link["reason"] = "missing_id"
                elif (link.source_type, link.source_id) not in known:
                    link["reason"] = "unknown_source"
                elif (link.target_type, link.target_id) not in known:
                    link["reason"] = "unknown_target"
                elif (
                    link.relationship_code
                    and ("relationship", str(link.relationship_code)) not in codes
                ):
                    link["reason"] = "unknown_code"
                links.append(link)
        return links


get_feed_model = functools.cache(FeedModel)


def link_key(link: AttrDict) -> tuple:
    """Return the link's conflict key. A link with a null relationship code never conflicts with another."""
    code = object() if link.relationship_code is None else link.relationship_code
    return link.source_type, link.source_id, link.target_type, link.target_id, code


def count_facts(subjects) -> dict[str, int]:
    """Return the number of facts of each kind stored for the given subjects."""
    kinds = "description role date birth_place sanction address document image vessel".split()
    counts = {
        kind: sum(len(subject.get(kind, [])) for subject in subjects) for kind in kinds
    }
    counts["address"] += sum(len(subject.company or []) for subject in subjects)
    counts["source"] = sum(
        len({source.source_name for source in subject.source}) for subject in subjects
    )
    return counts
