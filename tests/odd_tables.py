"""Generate small tables of edge-case rows. All names, documents and malformed XML are synthetic test data.

Values are sampled from short lists of edge cases, so duplicate, orphaned and colliding keys are common.
"""

import random
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

PERSON_IDS = [-7, *range(1, 26), 2**62 + 1, 2**63 - 1]
ENTITY_IDS = [-(2**63), *range(20, 41), 2**63 - 1]
SUBJECT_TYPE_VALUES = ["PERSON"] * 9 + ["ENTITY"] * 9 + ["person", "VESSEL"]
FIRST_NAMES = [
    "Mara",
    "MARA",
    " Anton ",
    "Émile",
    "Kalin",
    "𠀋a",
    "Мара",
    "",
    "\t",
    None,
]
SURNAMES = [
    "Dorsen",
    "dorsen ",
    "Dorson",
    "van  Dijk",
    "Kilmsen",
    "50%_\\",
    "Дорсен",
    "",
    None,
]
COMPANY_NAMES = [
    "Altis Mining",
    "altis  mining",
    "Altis Minings",
    "Élan Trading Company",
    "Élan Trading Companyy",
    "AB",
    " ",
    None,
]
MONTHS = [
    "Feb",
    "feb",
    "FEBRUARY",
    "02",
    "2",
    "13",
    "00",
    " Dec ",
    "XXX",
    "12abc",
    "9" * 15,
    "",
    None,
]
DAYS = [1, 15, 31, 0, -3, 400, 2**31 - 1, None]
YEARS = [
    1970,
    1970,
    2021,
    2024,
    2025,
    2030,
    87,
    100,
    9999,
    10000,
    0,
    -5,
    2**31 - 1,
    None,
]
DATES = [
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 2, 29),
    date(2024, 3, 2),
    date(2024, 12, 31),
    None,
    None,
]
DATES += [date(2025, 2, 28), date(2025, 3, 1), date(2025, 3, 2), date.max]
COUNTRIES = ["XA", "XA", "XB", "xa", "ZZ", "", None]
SOURCES = [
    "Court Record",
    "Court Record",
    "court record",
    "Gazette & Post",
    " Padded ",
    "Новости",
]
FILE_NAMES = [
    "a_full.xml",
    "A_FULL.XML",
    "b delta.xml",
    "c_delta.xml.gz",
    "D_Delta.XML.GZ",
    "e_delta.xml",
    "notes",
    "f.xml.tmp",
]


def build(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    tables = _generate_stored_tables(rng) | _FeedGenerator(rng).tables()
    for detail in tables["association_details"]:
        detail["created_at"] = rng.choice(
            [
                datetime(2023, 12, 31, 23),
                datetime(2024, 1, 1),
                datetime(2024, 5, 1),
                None,
            ]
        )
    return tables | _generate_dated_links(rng, tables["associations"])


def _generate_dated_links(
    rng: random.Random, associations: list[dict]
) -> dict[str, list[dict]]:
    """Derive link rows from most associations, with some duplicates, mismatched flags and null owner IDs."""
    period = dict(start_date=DATES, end_date=DATES)
    period |= dict(
        start_month=[*MONTHS, "m" * 21], end_month=["é" * 20, "é" * 21, None]
    )
    tables = {}
    for table, source_type in (
        ("public_figure_links", "PERSON"),
        ("special_entity_links", "ENTITY"),
    ):
        links = [
            link
            for link in associations
            if link["source_type"] == source_type
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]
        tables[table] = [
            dict(
                link_id=n,
                associate_id=link["target_id"],
                associate_type=link["target_type"],
            )
            | dict(relationship_code=link["relationship_code"])
            | _random_row(
                rng,
                owner_id=[link["source_id"]] * 19 + [None],
                is_former=[link["is_former"]] * 5 + [True],
            )
            | _random_row(rng, **period)
            for n, link in enumerate(rng.sample(links, len(links)), 1)
        ]
    return tables


def _random_row(rng: random.Random, **choices: list) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _generate_code_lists(rng: random.Random) -> list[dict]:
    codes = {
        name: ["1", "2", "3"]
        for name in ("occupation", "role_type", "sanctions_reference")
    }
    codes |= {
        f"description{level}": ["1", "2", "3", "10", "07", "x"] for level in (1, 2, 3)
    }
    codes |= {
        name: ["Person:1", "Person:2", "Person:3", "Entity:1", "Entity:2"]
        for name in ("name_type", "date_type")
    }
    codes |= {"country": ["XA", "XB"], "relationship": ["1", "2", "3", "20", "04"]}
    return [
        {"list_name": name, "code": code}
        | _random_row(
            rng,
            entry_name=[
                "Owned by",
                "Far Isles",
                "Main Post",
                "Asset Freeze",
                "Civil Service Class",
                "Primary",
                None,
            ],
            record_type=["Person", "Entity", None],
            parent_code=[1, 2, 7, 10, None],
            list_status=["Current", "current", "Suspended", None],
            is_territory=[True, False, None],
        )
        for name, list_codes in codes.items()
        for code in list_codes
    ]


def _fact(rng: random.Random, subject_ids: list) -> dict:
    """Generate a fact row, usually also populating structs that do not match its fact_kind."""
    codes = [1, 1, 2, 3, 7, 10, None]
    period = dict(
        start_day=DAYS,
        start_month=MONTHS,
        start_year=YEARS,
        end_day=DAYS,
        end_month=MONTHS,
        end_year=YEARS,
    )
    birth_date_parts = dict(
        date_day=[1, 15], date_month=["Feb", " feb"], date_year=[1970]
    )
    date_parts = (
        birth_date_parts
        if rng.random() < 0.3
        else dict(date_day=DAYS, date_month=MONTHS, date_year=YEARS)
    )
    fields_by_kind = {
        "description": _random_row(
            rng, description1_id=codes, description2_id=codes, description3_id=codes
        ),
        "role": _random_row(
            rng,
            role_type=["Main Post", None],
            role_type_id=codes,
            occupation_code=codes,
            **period,
        )
        | _random_row(rng, title=["Mayor", " MAYOR", "Deputy Judge", "?", " ", None]),
        "date": _random_row(
            rng, date_type=["Birth", None], date_type_id=codes, **date_parts
        ),
        "birth_place": _random_row(
            rng, place_name=["Alby", None], country_code=COUNTRIES
        ),
        "sanction": _random_row(
            rng, reference_code=[1, 1, 2, 9, None], start_date=DATES, end_date=DATES
        ),
        "address": _random_row(
            rng,
            address_line=["1 Quay", " 1  QUAY", "", None],
            city=["Alby", "ALBY"],
            country_code=COUNTRIES,
        ),
        "document": _random_row(
            rng,
            document_type=["Passport", "passport", "Permit", None],
            document_number=[
                "ab-12",
                "AB 12",
                "é34",
                "34",
                "000",
                "N/A",
                None,
                *map(str, range(100, 120)),
            ],
        ),
        "image": _random_row(
            rng, url=["https://img.example/1", None], is_primary=[True, False, None]
        ),
        "vessel": _random_row(rng, call_sign=["X1", None], vessel_owner=COMPANY_NAMES),
    }
    structs = {
        f"{kind}_fact": fields
        for kind, fields in fields_by_kind.items()
        if rng.random() < 0.9
    }
    return structs | _random_row(
        rng,
        subject_id=subject_ids,
        subject_type=SUBJECT_TYPE_VALUES,
        fact_kind=[*fields_by_kind, "source"],
        info_source_id=codes,
    )


def _generate_stored_tables(rng: random.Random) -> dict[str, list[dict]]:
    endpoint_ids = [*PERSON_IDS, *ENTITY_IDS, 99, *[21] * 15]
    subject_ids = [*endpoint_ids, None]
    flags = [True, False, False, None]
    subject_choices = dict(
        record_action=["add", "chg", "chg", "del", "DEL", None],
        record_date=DATES,
        profile_notes=["a note", None],
    )
    subject_choices["active_status"] = ["ACTIVE", "ACTIVE", "Active", "x" * 51, None]
    name_choices = dict(
        name_type=["Primary", "Alias", None],
        name_type_id=[1, 3, 9, None],
        is_primary=flags,
    )
    name_choices |= dict(
        first_name=FIRST_NAMES,
        surname=SURNAMES,
        entity_name=COMPANY_NAMES,
        suffix=["Jr", "é" * 100, "é" * 101, None],
    )
    name_choices |= dict(
        single_string_name=["Omar Khan", None, None],
        original_script_name=["Мара Дорсен", None, None],
    )
    link_choices = dict(
        source_id=endpoint_ids,
        source_type=SUBJECT_TYPE_VALUES,
        target_id=endpoint_ids,
        target_type=SUBJECT_TYPE_VALUES,
        is_former=flags,
        start_date=DATES,
    )
    ownership_choices = dict(
        source_id=ENTITY_IDS,
        source_type=["ENTITY"],
        target_id=ENTITY_IDS,
        target_type=["ENTITY"] * 3 + ["PERSON"],
    )
    links = [
        _random_row(rng, relationship_code=[1, 2, 4, 20, None], **link_choices)
        for _ in range(300)
    ]
    links += [
        _random_row(rng, relationship_code=[20], is_former=flags, **ownership_choices)
        for _ in range(30)
    ]
    detail_choices = dict(
        association_id=[0, None, 999, *range(1, 60)],
        confidence_level=[0, 1, 5, 6, -1, None],
    )
    detail_choices |= dict(
        start_day=DAYS,
        start_month=MONTHS,
        start_year=YEARS,
        end_day=DAYS,
        end_year=YEARS,
    )
    detail_choices |= dict(
        end_month=[*MONTHS, "m" * 21],
        notes=[" two  spaces\n", "", None],
        source_text=["\tPost", None],
    )
    detail_choices["verification_status"] = ["verified", " " + "v" * 20, "v" * 21, None]
    search_terms = [
        *FIRST_NAMES,
        *SURNAMES,
        *COMPANY_NAMES,
        "Mara Dorsen",
        "Dorsen, Mara",
        "mara dorsn",
        "Altis Minign",
        "a",
        "%",
        "n d",
    ]
    request_choices = dict(
        subject_type=SUBJECT_TYPE_VALUES,
        name_text=search_terms,
        birth_year=YEARS,
        country_code=COUNTRIES,
        is_match=flags,
    )
    requests = [
        {"request_id": n, "requested_at": datetime(2025, 3, rng.randint(1, 31))}
        | _random_row(rng, candidate_id=subject_ids, **request_choices)
        for n in range(1, 150)
    ]
    return {
        "code_lists": _generate_code_lists(rng),
        "persons": [
            {"person_id": n}
            | _random_row(
                rng,
                gender=["Female", "U", "g" * 11, None],
                deceased=flags,
                **subject_choices,
            )
            for n in PERSON_IDS
        ],
        "entities": [
            {"entity_id": n}
            | _random_row(
                rng,
                entity_type=["COMPANY", "COMPANY", "BANK", "ORGANIZATION", None],
                **subject_choices,
            )
            for n in ENTITY_IDS
        ],
        "subject_names": [
            {"name_id": n}
            | _random_row(
                rng,
                subject_id=subject_ids,
                subject_type=SUBJECT_TYPE_VALUES,
                **name_choices,
            )
            for n in range(1, 300)
        ],
        "subject_facts": [
            {"fact_id": n} | _fact(rng, subject_ids) for n in range(1, 1500)
        ],
        "information_sources": [
            {"info_source_id": n, "source_name": name}
            | _random_row(rng, source_description=["old", None], source_url=["u", None])
            for n, name in enumerate(SOURCES[:-1], 1)
        ],
        "associations": [
            {"association_id": n} | link for n, link in enumerate(links, 1)
        ],
        "association_details": [
            {"detail_id": n} | _random_row(rng, **detail_choices) for n in range(1, 300)
        ],
        "search_requests": requests + requests[:20],
    }


class _FeedGenerator:
    """Generate feed records in every valid XML syntax variant, with occasional invalid values and malformed XML."""

    def __init__(self, rng: random.Random):
        self.rng = rng
        self.ids = [
            *map(str, range(15, 50)),
            *["21"] * 12,
            "+022x",
            " -7",
            str(2**63 - 1),
            str(2**63),
            "0",
            "x1",
            None,
        ]
        self.period = {
            prefix + date_part: values
            for prefix in ("Since", "To")
            for date_part, values in (
                ("Day", [*DAYS, "3rd"]),
                ("Month", MONTHS),
                ("Year", [*YEARS, 2**31]),
            )
        }

    def tables(self) -> dict[str, list[dict]]:
        files = [
            {
                "file_id": n,
                "file_name": name,
                "modified_at": datetime(2025, 3, 1 + n // 3),
            }
            | {"size_bytes": 10 * 2**30 + (name == "e_delta.xml")}
            for n, name in enumerate(FILE_NAMES, 1)
        ]
        factories = (
            [self.subject] * 5 + [self.links] * 2 + [self.simple] * 2 + [self.notice]
        )
        return {
            "feed_files": files,
            "feed_records": self.rows(
                [self.rng.choice(factories)() for _ in range(500)]
            ),
            "feed_lists": self.rows([self.list_entry() for _ in range(150)]),
        }

    def rows(self, records: list[tuple[str, str]]) -> list[dict]:
        rows = []
        for record_id, (tag, xml) in enumerate(records, 1):
            malformed = [
                None,
                "",
                xml[:-3],
                xml + "junk",
                xml + xml,
                xml + "<Open>",
                "R & D" + xml,
                f"<{tag}/>{xml}",
            ]
            received_at = datetime(2025, 3, 1) + timedelta(
                hours=self.rng.randrange(0, 200, 5)
            )
            raw_xml = self.rng.choice(malformed) if self.rng.random() < 0.06 else xml
            file_id = self.rng.choice([1, 2, 2, 3, 4, 5, 6, 8, 9])
            rows.append(
                dict(
                    record_id=record_id,
                    file_id=file_id,
                    received_at=received_at,
                    record_tag=tag,
                    raw_xml=raw_xml,
                )
            )
        rows += self.rng.choices(rows, k=len(rows) // 8)
        return self.rng.sample(rows, len(rows))

    def usually(self, common_values: list, *rare_values) -> list:
        return list(rare_values) if self.rng.random() < 0.015 else common_values

    def code(self) -> list:
        return self.usually(
            ["1", "2", " 02 ", "2x", "0", "x", "", None], "3", "7", "-1"
        )

    def limited(self, common_values: list, max_length: int) -> list:
        return self.usually(
            common_values,
            "𠀋" * max_length,
            " " + "é" * max_length + "  ",
            "x" * (max_length + 1),
        )

    def text(self, choices: list) -> str:
        value = self.rng.choice(choices) or ""
        head, tail = escape(value[:2]), escape(value[2:])
        char_refs = "".join(f"&#{ord(char)};" for char in value)
        rare_variants = [
            f"<![CDATA[{value}]]>",
            f"{head}<!-- <Person id='1'> -->{tail}",
            f"{head}<b>no</b>{tail}",
            char_refs,
        ]
        return self.rng.choice(
            [head + tail] * 8 + [f"\r\n  {head}{tail}\t", *rare_variants]
        )

    def element(self, tag: str, content: str = "", /, **attributes: list) -> str:
        sampled_attrs = {
            name: value
            for name, value in _random_row(self.rng, **attributes).items()
            if value is not None
        }
        start_tag = tag + "".join(
            f" {name}={quoteattr(str(value)).replace('&gt;', '>')}"
            for name, value in sampled_attrs.items()
        )
        return (
            f"<{start_tag}>{content}</{tag}>"
            if content or self.rng.random() < 0.3
            else f"<{start_tag}/>"
        )

    def several(self, factory, counts=(0, 1, 1, 1, 2)) -> str:
        fillers = [""] * 9 + [
            "\n  ",
            "<!-- /> -->",
            "<?note <a> ?>",
            '<Remark by="/>"><Gender>No</Gender></Remark>',
            "stray",
        ]
        return "".join(
            factory() + self.rng.choice(fillers) for _ in range(self.rng.choice(counts))
        )

    def children(self, **values_by_tag: list) -> str:
        return "".join(
            self.several(lambda: self.element(tag, self.text(values)))
            for tag, values in values_by_tag.items()
        )

    def nest(self, tag: str, content_factory=str, /, **attributes: list):
        return lambda: self.several(
            lambda: self.element(tag, content_factory(), **attributes)
        )

    def subject(self) -> tuple[str, str]:
        nest = self.nest
        flags = ["true", " true ", "TRUE", "false", None]
        country = self.usually(["XA", " XB ", None], "xa", "X" * 21)

        def build_name() -> str:
            return self.children(
                FirstName=FIRST_NAMES,
                Surname=self.limited(SURNAMES, 255),
                EntityName=self.limited(COMPANY_NAMES, 255),
                Suffix=self.limited(["Jr", None], 100),
                SingleStringName=["Omar  Khan", "s" * 300, None],
            )

        def build_address() -> str:
            return self.children(
                AddressLine=["1 <Quay>"],
                AddressCity=self.limited(["Alby"], 255),
                AddressCountry=country,
            )

        date_value = nest(
            "DateValue",
            Day=DAYS,
            Month=self.limited(MONTHS, 20),
            Year=YEARS,
            Dnotes=["a\n/> b", None],
        )
        title = nest(
            "OccTitle",
            lambda: self.text(["Mayor", None]),
            OccCat=self.code(),
            **self.period,
        )
        sanction = nest(
            "Reference",
            lambda: self.text(self.usually(["1", "2", "003"], "9", "0", None)),
            **self.period,
        )
        document = nest(
            "IDValue",
            lambda: self.text(self.limited(["007", None], 255)),
            IDnotes=['"it\'s"', None],
        )
        source_attrs = dict(
            name=self.usually([*SOURCES, "New A", "New B"], " ", None),
            description=["d1", "d2", "", None, None],
        )
        section_factories = [
            lambda: self.children(
                Gender=self.limited(["Female", None], 10),
                Deceased=flags,
                ProfileNotes=["a & b", None],
            ),
            lambda: self.children(
                ActiveStatus=["ACTIVE", "Active", None],
                EntityType=self.limited(["BANK", None], 50),
            ),
            nest(
                "NameDetails",
                nest(
                    "Name",
                    nest("NameValue", build_name),
                    NameType=["Primary", " Alias", None],
                    NameTypeID=self.code(),
                ),
            ),
            nest(
                "Descriptions",
                nest("Description", Description1=self.code(), Description3=self.code()),
            ),
            nest(
                "DateDetails",
                nest(
                    "Date",
                    date_value,
                    DateType=self.limited(["Birth"], 50),
                    DateTypeID=self.code(),
                ),
            ),
            nest(
                "RoleDetail",
                nest(
                    "Roles", title, RoleType=["Main Post", None], RoleTypeID=self.code()
                ),
            ),
            nest("SanctionsReferences", sanction),
            nest("BirthPlace", nest("Place", name=["Alby", None], country=country)),
            nest("Address", build_address),
            nest("CompanyDetails", build_address),
            nest("IDNumberTypes", nest("ID", document, IDType=["Passport", None])),
            nest(
                "VesselDetails",
                lambda: self.children(
                    VesselTonnage=self.limited(["12,400 t"], 50),
                    VesselOwner=COMPANY_NAMES,
                ),
            ),
            nest(
                "Images",
                nest(
                    "Image",
                    lambda: self.several(str),
                    URL=self.usually(["u?a=1&b=2"], None),
                    IsPrimary=flags,
                ),
            ),
            nest(
                "SourceDescription",
                nest("Source", url=["https://press.example", None], **source_attrs),
            ),
        ]
        tag = self.rng.choice(["Person", "Entity"])
        content = "".join(
            factory()
            for factory in self.rng.sample(
                section_factories, self.rng.randint(0, len(section_factories))
            )
        )
        dates = [
            "2025-03-01",
            "01-mar-2025",
            " 29-FEB-2024",
            "2025-02-30",
            "2025-3-1",
            "31-Apr-2025",
            "0000-01-01",
            None,
        ]
        return tag, self.element(
            tag, content, id=self.ids, action=["chg", "chg", "del", None], date=dates
        )

    def links(self) -> tuple[str, str]:
        codes = ["1", "1", "2", "20", "0", None, None, "4"]
        associate = self.nest(
            "Associate",
            id=self.ids,
            code=codes,
            ex=["true", "Yes", None],
            **self.period,
        )
        tag = self.rng.choice(["PublicFigure", "SpecialEntity"])
        return tag, self.element(tag, associate() + associate(), id=self.ids)

    def simple(self) -> tuple[str, str]:
        tag = self.rng.choice(["person", "entity", "association", "association"])
        dates = ["1980-01-01", "soon", None]
        content = self.children(
            firstName=FIRST_NAMES,
            lastName=SURNAMES,
            dateOfBirth=dates,
            name=COMPANY_NAMES,
            description=["d"],
        )
        content += self.children(
            personId=self.ids, entityId=self.ids, type=["staff", None], startDate=dates
        )
        return tag, self.element(tag, content, id=self.ids)

    def notice(self) -> tuple[str, str]:
        return "PersonNotice", self.element(
            "PersonNotice",
            '<Person id="77"/><PersonNotice>x</PersonNotice>',
            id=self.ids,
        )

    def list_entry(self) -> tuple[str, str]:
        tags = "CountryName Occupation Relationship RoleType ReferenceName DateType NameType Glossary".split()
        tag = self.rng.choice(tags + [f"Description{level}Name" for level in (1, 2, 3)])
        numeric_codes = ["1", "2", "03", "4", "7", "7", "9", "0"]
        names = ["One", " Two  words ", "Three"] * 4 + ["n" * 256, None]
        id_attrs = {
            name: numeric_codes
            for name in (
                "Id",
                "NameTypeID",
                "Description1Id",
                "Description2Id",
                "Description3Id",
            )
        }
        return tag, self.element(
            tag,
            self.text(names),
            code=(
                ["XA", "xa", "XC", "X" * 21] if tag == "CountryName" else numeric_codes
            ),
            name=names,
            RecordType=["Person", "Entity", "Entity", None],
            IsTerritory=["true", "no", None],
            status=["Current", None],
            **id_attrs,
        )
