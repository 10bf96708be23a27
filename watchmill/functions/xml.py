"""Parse one XML element per row with Spark's built-in XML parser."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from watchmill.functions.columns import is_true, eval_once

TEXT_FIELD = "#text"
_CORRUPT_RECORD_FIELD = "#error"
_WILDCARD_FIELD = "#any"

# XML names cannot start with "@" or "#", so these never collide with an element name.
_XML_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": TEXT_FIELD,
    "wildcardColName": _WILDCARD_FIELD,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
}

# Matches the first tag up to its closing "/>" or ">" and captures the tag name.
_FIRST_TAG_PATTERN = r"""^<([^\s/>!?]++)(?:[^>"'/]++|"[^"]*+"|'[^']*+')*+"""
# Captures the name of a start tag; comments, CDATA and processing instructions match without a capture.
_START_TAG_PATTERN = r"(?s)<(?:!--.*?-->|!\[CDATA\[.*?]]>|\?.*?\?>|([^\s/>]+))"
_SPECIAL_SECTION_PATTERN = r"<(?:!--.*?-->|!\[CDATA\[.*?]]>|\?.*?\?>)"

# Matches text immediately after a comment, processing instruction or child element.
_TEXT_AFTER_MARKUP_PATTERN = r"[-?/](?:>|(?<=</)[^<>]*+>)(?:[^<\s]|<!\[)"
# A Unicode noncharacter, reserved for internal use by applications.
_PLACEHOLDER_CHAR = chr(0xFDD0)
# This character is valid inside an XML name.
_NAME_ESCAPE_CHAR = "·"


def parse_xml(
    raw_xml: Column, schema: StructType, case_sensitive_session: bool = False
) -> Column:
    """Parse an element into a struct, with attributes in "@name" and text in "#text" (see ``concat_text_fragments``).

    Name matching is case-sensitive. Spark enforces this only in a ``case_sensitive_session``; otherwise,
    names that differ from a schema field only by case are escaped before parsing.
    """
    schema = StructType([*schema, StructField(_CORRUPT_RECORD_FIELD, StringType())])
    names = list(dict.fromkeys(_field_names(schema)))
    if TEXT_FIELD in names and _WILDCARD_FIELD not in names:
        raw_xml = _preserve_whitespace_fragments(raw_xml)
    names = [
        name for name in names if not (name.startswith("#") or case_sensitive_session)
    ]
    # If two schema fields differ only by case, read the second under an alias.
    canonical_names = {name.lower(): name for name in reversed(names)}
    aliases = {
        name: f"{name}{_NAME_ESCAPE_CHAR}{name.lstrip('@')}"
        for name in names
        if name not in canonical_names.values()
    }
    if names:
        raw_xml = _escape_case_variants(raw_xml, canonical_names.values(), aliases)
    parsed = F.from_xml(raw_xml, _rename_fields(schema, aliases), _XML_OPTIONS)
    return parsed.cast(schema) if aliases else parsed


def concat_text_fragments(fragments: Column) -> Column:
    """Concatenate an element's direct text fragments, which are separated by comments and child elements."""
    return F.replace(F.array_join(fragments, ""), F.lit(_PLACEHOLDER_CHAR))


def _field_names(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _field_names(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field.name
            yield from _field_names(field.dataType)


def _rename_fields(data_type: DataType, aliases: Mapping[str, str]) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_fields(data_type.elementType, aliases))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    aliases.get(f.name, f.name), _rename_fields(f.dataType, aliases)
                )
                for f in data_type
            ]
        )
    return data_type


def _preserve_whitespace_fragments(raw_xml: Column) -> Column:
    """Add a placeholder to whitespace-only fragments. Spark would otherwise drop them, merging adjacent words."""
    before_blank_pattern = (
        rf"(?s)\G(?:\A(?:\s|{_SPECIAL_SECTION_PATTERN})*+)?+.*?>(?=\s++<)"
    )
    return F.when(
        raw_xml.rlike(_TEXT_AFTER_MARKUP_PATTERN),
        F.regexp_replace(raw_xml, before_blank_pattern, f"$0{_PLACEHOLDER_CHAR}"),
    ).otherwise(raw_xml)


def _escape_case_variants(
    raw_xml: Column, expected_names: Iterable[str], aliased_names: Iterable[str]
) -> Column:
    """Add a suffix to names that differ from an expected name only by case, so that Spark does not confuse them.

    Each match runs from inside a tag to the next such name, skipping text content and quoted values.
    """

    def build_names_regex(names: Iterable[str], prefix: str) -> str:
        return _build_trie_regex(
            [name.lstrip("@") for name in names if name.startswith("@") == bool(prefix)]
        )

    def build_variant_regex(prefix: str) -> str:
        exact_pattern = build_names_regex(expected_names, prefix)
        aliased_pattern = build_names_regex(aliased_names, prefix)
        return rf"(?!{exact_pattern}[\s/>=])(?:({aliased_pattern})|(?i:{exact_pattern}))(?=[\s/>=])"

    variant_pattern = (
        rf"""(?:</?{build_variant_regex("")}|\s{build_variant_regex("@")})"""
    )
    text_pattern = rf">[^<]*+(?:(?=<[!?]){_SPECIAL_SECTION_PATTERN}[^<]*+)*+"
    # Nearly all names have the expected case, so try those first, each with the text or value that follows it.
    fast_path_pattern = rf"""</?+{build_names_regex(expected_names, "")}(?:{text_pattern}|(?=[\s/]))| {build_names_regex(expected_names, "@")}="[^"]*+"|/?+{text_pattern}"""
    skip_pattern = rf"""{fast_path_pattern}|"[^"]*+"|'[^']*+'|[^"'<>\s]++|{_SPECIAL_SECTION_PATTERN}|(?!{variant_pattern})[<\s]"""
    return F.regexp_replace(
        raw_xml,
        rf"(?s)\G(?:{skip_pattern})*+{variant_pattern}",
        f"$0{_NAME_ESCAPE_CHAR}$3$4",
    )


def _build_trie_regex(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words, with common prefixes factored out."""
    suffixes_by_prefix = defaultdict(list)
    for word in words:
        suffixes_by_prefix[word[:1]].append(word[1:])
    alternatives = [
        re.escape(prefix) + _build_trie_regex(suffixes) if prefix else ""
        for prefix, suffixes in suffixes_by_prefix.items()
    ] or ["(?!)"]
    return (
        alternatives[0] if len(alternatives) == 1 else f"(?:{'|'.join(alternatives)})"
    )


def is_sound(raw_xml: Column, parsed: Column | None = None) -> Column:
    """Return whether the input is exactly one well-formed element. Pass ``parsed`` to reuse a parse result.

    The parser stops at the element's end tag and ignores trailing content. Input that does not
    clearly end there is parsed again inside a wrapper element, which exposes any trailing content.
    """
    parsed = parse_xml(raw_xml, StructType()) if parsed is None else parsed
    return (
        F.when(raw_xml.isNull() | parsed[_CORRUPT_RECORD_FIELD].isNotNull(), False)
        .when(
            _ends_at_first_end_tag(raw_xml)
            | raw_xml.rlike(rf"{_FIRST_TAG_PATTERN}/>\z"),
            True,
        )
        .otherwise(is_true(_is_only_child_of_wrapper(raw_xml)))
    )


def _ends_at_first_end_tag(raw_xml: Column) -> Column:
    def is_end_tag_last(name: Column) -> Column:
        before_end_tag = F.call_function(
            "substring_index", raw_xml, F.concat(F.lit("</"), name), F.lit(1)
        )
        return F.octet_length(raw_xml) - F.octet_length(
            before_end_tag
        ) == F.octet_length(name) + len("</>")

    return eval_once(
        F.regexp_extract(raw_xml, f"{_FIRST_TAG_PATTERN}>", 1),
        lambda name: (name != "") & is_end_tag_last(name),
    )


def _is_only_child_of_wrapper(raw_xml: Column) -> Column:
    # Derive the wrapper name from the input's checksum, so that no end tag in the input can close it.
    wrapper_name = F.concat(F.lit("w"), F.crc32(raw_xml.cast("binary")).cast("string"))
    wrapper_schema = StructType(
        [
            StructField(name, ArrayType(StringType()))
            for name in (_WILDCARD_FIELD, TEXT_FIELD)
        ]
    )
    return eval_once(
        parse_xml(
            F.format_string("<%1$s>%2$s</%1$s>", wrapper_name, raw_xml), wrapper_schema
        ),
        lambda node: node[_CORRUPT_RECORD_FIELD].isNull()
        & node[TEXT_FIELD].isNull()
        & (F.size(node[_WILDCARD_FIELD]) == 1),
    )


def extract_attribute(raw_xml: Column, name: str) -> Column:
    """Return the decoded value of an attribute of a well-formed element, parsing only the start tag."""
    start_tag = F.concat(F.regexp_extract(raw_xml, _FIRST_TAG_PATTERN, 0), F.lit("/>"))
    return parse_xml(start_tag, StructType([StructField(f"@{name}", StringType())]))[
        f"@{name}"
    ]


def extract_element_names(raw_xml: Column) -> Column:
    """Return the name of every element in well-formed XML, in document order."""
    return F.array_remove(
        F.regexp_extract_all(raw_xml, F.lit(_START_TAG_PATTERN), 1), ""
    )
