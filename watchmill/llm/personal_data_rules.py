"""Detectors for candidate personal data (PII) spans, and the labeling functions that vote on them."""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchmill.functions.columns import any_of

Test = Callable[[Column], Column]

# Gazetteers: common English, German, French and Spanish names, and words that indicate a street or an institution.
GIVEN_NAMES = """
    Alexander Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen Catherine Charles
    Christian Claire Daniel David Elena Elizabeth Emily Emma Francisco François George Hans Helen Isabel Isabelle
    Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa
    Lucía Luis Manuel Maria María Marie Mark Martin Mary Michael Michel Miguel Monika Nathalie Nicolas Pablo Patricia
    Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
SURNAMES = """
    Anderson Bauer Becker Bernard Brown Clark Davis Díaz Dubois Dupont Durand Fernández Fischer Garcia García Gómez
    González Harris Hernández Hoffmann Jackson Johnson Jones Koch Laurent Lee Lefebvre Leroy Lewis Lopez López Martin
    Martínez Meyer Miller Moore Moreau Müller Pérez Petit Richter Robinson Rodríguez Roux Sánchez Schmidt Schneider
    Schulz Smith Taylor Thompson Wagner Walker Weber White Williams Wilson
""".split()
STREET_WORDS = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Place Square Way Rue Calle".split()
INSTITUTION_WORDS = """
    Airport Bank Center College Company Corp Foundation Group Hospital Hotel Inc Institute Library License Ltd Museum
    Public School University
""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo".split()

_HONORIFICS = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora"
_LEADING_WORDS = "Dear|Hi|Hello|Contact|Call|Ask|From|To|By|With|The|And|In"
_NAME_WORD = r"(?:\p{Lu}['’]|Ma?c(?=\p{Lu}))?+\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_OBFUSCATED_DOT = r"(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term),
        F.lit(0),
        operator.add,
    )
    return F.length(_extract_digits(value)).between(13, 19) & (total % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the number must be 1 modulo 97.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _matches_pattern(pattern: str) -> Test:
    return lambda value: value.rlike(pattern)


def _has_word(text: Column, words: list[str]) -> Column:
    return F.arrays_overlap(
        F.split(text, r"\P{L}+"), F.split(F.lit(" ".join(words)), " ")
    )


class Detector(NamedTuple):
    """A regex ``pattern`` whose matches are candidate personal data of the given ``kind``.

    ``check`` validates the matched value, and ``cue`` matches preceding context words that indicate the
    kind. If ``is_certain`` is set, validation alone decides, but the matches still help estimate the
    reliability of the labeling functions. ``sign`` is a prefilter regex that must occur in every match,
    which lets most texts skip the full search.
    """

    kind: str
    pattern: str
    cue: str
    check: Test | None = None
    is_certain: bool = False
    sign: str = "[0-9]"


_EMAIL_CUE = "e-?mail|mailto|contact|write to|reach"
_PHONE_CUE = "(tele)?phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

# Possessive quantifiers and lookbehinds that reject mid-token starts keep matching linear and avoid stack overflows.
DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CUE,
        F.isnotnull,
        is_certain=True,
        sign="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "ip|host|client|login",
        _is_ip_address,
        is_certain=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "card|visa|mastercard|amex|paid",
        _is_card_number,
        is_certain=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _PHONE_CUE,
        _is_phone_number,
        is_certain=True,
    ),
    Detector(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:{_OBFUSCATED_DOT}[A-Za-z0-9-]++)++",
        _EMAIL_CUE,
        _matches_pattern("[a-z]{2}$"),
        sign=r"[\[(]",
    ),
    Detector(
        "phone",
        r"(?<![0-9+][\x20.-]?)(?<!\()(?:\(\d{3}\)\x20?\d{3}[\x20.-]\d{4}|\d{3}([.-])\d{3}\1\d{4}"
        r"|0[1-9]\d{0,3}(?:[\x20/-]\d{2,8}){1,4})(?![0-9])",
        _PHONE_CUE,
    ),
    Detector(
        "ssn",
        r"(?<![0-9-])\d{3}-\d{2}-\d{4}(?![0-9-])",
        "ssn|social security",
        _matches_pattern(r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)"),
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        "iban|account",
        _is_iban,
    ),
    Detector(
        "birthdate",
        r"(?<![0-9.])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]?\d([./])[0-3]?\d\1(?:19|20)\d\d)(?![0-9])",
        "born|birth(day|date)?|dob|geboren|née?|naci(ó|do|da|miento)",
    ),
    Detector(
        "address",
        r"(?<![0-9.,-])\d{1,5}(?:\x20\p{Lu}\p{Ll}++){2,4}",
        "address|lives?|resides?|ship to|home",
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}})(?!(?:{_HONORIFICS}|{_LEADING_WORDS})\x20)(?<!\p{{L}})"
        rf"(?:{_NAME_WORD}(?:\x20\p{{Lu}}\.)?(?:\x20(?:v[ao]n\x20)?{_NAME_WORD})++|"
        rf"(?<=[rsfuea]\.?\x20)(?<=\b(?:{_HONORIFICS})\.?\x20){_NAME_WORD})",
        f"{_HONORIFICS}|named?|dear|signed|sincerely|regards|patient",
        sign=r"\p{Lu}",
    ),
)


class LabelingFunction(NamedTuple):
    """A rule that casts its ``vote`` (1 for personal data, -1 against) on candidates where ``applies`` is true."""

    name: str
    vote: int
    applies: Test


def _has_context_cue(span: Column) -> Column:
    filler = r"(?:(?:is|at|on|me|number|no|am|le|el)\W+)*"
    cues = {
        detector.kind: rf"(?iU)\b(?:{detector.cue})\W+{filler}$"
        for detector in DETECTORS
    }
    return any_of(
        (span.kind == kind) & span.before.rlike(cue) for kind, cue in cues.items()
    )


def _has_given_name(name: Column) -> Column:
    return _has_word(F.regexp_replace(name, r" \S+$", ""), GIVEN_NAMES)


def _has_surname(name: Column) -> Column:
    return _has_word(F.substring_index(name, " ", -1), SURNAMES)


def _value_test_for_kind(kind: str, predicate: Test) -> Test:
    return lambda span: (span.kind == kind) & predicate(span.value)


def _name_preceded_by(pattern: str) -> Test:
    return lambda span: (span.kind == "name") & span.before.rlike(
        rf"(?iU)\b(?:{pattern})\.?\x20\z"
    )


def _name_followed_by(pattern: str) -> Test:
    return lambda span: (span.kind == "name") & span.after.rlike(
        rf"(?U)^,?\x20(?:{pattern})\b"
    )


def _starts_with_common_word(span: Column) -> Column:
    return (
        (F.size(span.everyday) == 2)
        & F.get(span.everyday, 0)
        & ~_has_given_name(span.value)
    )


# Candidate fields: ``kind``, ``value``, the context ``before`` and ``after``, and ``passes`` (null if no check).
# For names, ``everyday`` has one flag per word, true if it is a common word that is mostly lowercase in the corpus.
LABELING_FUNCTIONS = (
    LabelingFunction("regex_passes_check", 1, lambda span: span.passes),
    LabelingFunction("regex_fails_check", -1, lambda span: ~span.passes),
    LabelingFunction(
        "regex_area_code",
        1,
        _value_test_for_kind(
            "phone", _matches_pattern(r"(^|\()[2-9]\d\d\D{1,2}[2-9]\d\d\D\d{4}$")
        ),
    ),
    LabelingFunction(
        "regex_monotonous",
        -1,
        lambda span: span.value.rlike(r"^\D*+(\d)(?:\D|\1)++$|^(\p{L}++) \2(?!\p{L})"),
    ),
    LabelingFunction(
        "gazetteer_given_name", 1, _value_test_for_kind("name", _has_given_name)
    ),
    LabelingFunction(
        "gazetteer_surname", 1, _value_test_for_kind("name", _has_surname)
    ),
    LabelingFunction(
        "gazetteer_place",
        -1,
        _value_test_for_kind(
            "name", lambda value: _has_word(value, INSTITUTION_WORDS + STREET_WORDS)
        ),
    ),
    LabelingFunction(
        "gazetteer_street",
        1,
        _value_test_for_kind("address", lambda value: _has_word(value, STREET_WORDS)),
    ),
    LabelingFunction(
        "gazetteer_mail_provider",
        1,
        _value_test_for_kind("email", lambda value: _has_word(value, MAIL_PROVIDERS)),
    ),
    LabelingFunction(
        "corpus_everyday_words", -1, lambda span: F.array_min(span.everyday)
    ),
    LabelingFunction("corpus_everyday_opening", -1, _starts_with_common_word),
    LabelingFunction("context_title", 1, _name_preceded_by(_HONORIFICS)),
    LabelingFunction(
        "context_addressed",
        1,
        _name_preceded_by(
            "contact(ed)?|ask(ed)?|call(ed)?|met|told|thanks?|written by"
        ),
    ),
    LabelingFunction(
        "context_speaks",
        1,
        _name_followed_by(
            "said|says|wrote|writes|told|asked|who|aged|was born|sagte|dit|dijo"
        ),
    ),
    LabelingFunction(
        "context_article",
        -1,
        _name_preceded_by("the|an?|this|our|in|near|der|die|das|le|la|el"),
    ),
    LabelingFunction("context_announced", 1, _has_context_cue),
    LabelingFunction(
        "context_possessive",
        1,
        lambda span: span.before.rlike(r"(?i)\b(my|his|her|your)( \w+){1,3} is\W*$"),
    ),
    LabelingFunction(
        "context_technical",
        -1,
        lambda span: span.before.rlike(
            r"(?i)\b(version|release|build|isbn|order|invoice|serial|part)( no)?\W*$"
        ),
    ),
)

# Classifier features used in addition to the votes and the detector index.
SPAN_FEATURES: dict[str, Test] = {
    "follows_colon": lambda span: span.before.rlike(r"[:=]\s*$"),
    "touches_text": lambda span: span.before.rlike(r"\w\z") | span.after.rlike(r"^\w"),
    "has_many_words": lambda span: F.regexp_count(span.value, F.lit(r"\x20\p{L}")) >= 3,
    "opens_unfamiliar": lambda span: ~F.get(span.everyday, 0),
    "ends_unfamiliar": lambda span: ~F.try_element_at(span.everyday, F.lit(-1)),
    "is_wholly_unfamiliar": lambda span: ~F.array_max(span.everyday),
}
