"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Sentences are normalised and replaced by the identifiers of the known licence sentences they
contain. Ordered rules then map sequences of identifiers to licences.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchmill.functions.columns import any_of, first_matching_label
from watchmill.llm.texts import null_to_empty
from watchmill.operators.frames import with_columns_computed_once

UNKNOWN = "UNKNOWN"
# Ordered from most to least restrictive.
LICENSE_CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public",
)

_LICENSE_STEM = r"(?:licens|lizenz)"
_SENTENCE_END = r"(?<=[.?])(?<!\b[vV]\.)\s+|\n\W*\n"

# This many consecutive non-licence sentences separate two notices. Rules never match across such a gap.
_MAX_GAP_SENTENCES = 3

# Grant phrases that introduce a licence name in English and French, in Spanish and in German.
_GRANT_EN = r"(?:under|subject to|governed by|license(?: identifier)?)(?: the terms(?: and conditions)? of)?(?: the| an?)? "
_GRANT_ES = r"bajo(?: los términos de)?(?: la| una)? licensia "
_GRANT_DE = r"unter(?: den bedingungen)?(?: der| einer)?(?: lizenz)? "
_GRANT = (
    rf"(?:{_GRANT_EN}|{_GRANT_ES}|{_GRANT_DE})(?:(?:either|both)(?: of)?(?: the)? )?"
)
# Prefixes of the known licence names.
_LICENSE_FAMILY = (
    r"(?:gnu|affero|lesser|general public|[al]?gpl(?:v\d)?|gfdl|mozilla|mpl|eclipse|epl|european union|eupl|"
    r"open data\w*|odbl|apache|boost|bsl|mit|isc|(?:\d clause |new |simplified )?bsd|cc0?|creative commons|"
    r"version \d(?:\.\d)? of)\b"
)
# Matches one licence name in a list, up to the next. Normalisation strips commas, so some names need no conjunction.
_LICENSE_LIST_PREFIX = (
    rf"(?:{_GRANT}(?={_LICENSE_FAMILY})|\G(?!^))(?:\S++ ){{1,8}}?"
    rf"(?:(?:(?:and|n?or|und|oder|et|ou|y|o) )++(?:the |an? )?|"
    rf"(?<=mit |isc |gpl |\d |only |later |d \d clause ))(?={_LICENSE_FAMILY})"
)
_SAME_CLAUSE_WORD = r"(?: (?!(?:and|but|except|only|unless|other|is|are|it|aber|sondern|nur|mais|sino|pero)\b)\S++)"
_NEGATION = rf"(?:not|never|no longer|neither|nor|cannot|\w+n t|nicht|pas|no (?:está|es|se)){_SAME_CLAUSE_WORD}{{0,6}}?"
_VERSION = r"(?: as published by the free software foundation)?(?: either)? ?(?:versi[oó]n |v ?)?"

# Creative Commons terms: abbreviated, then in English, German, French and Spanish.
_CC = rf"{_GRANT}(?:cc by|(?:de )?creative commons (?:by|attribution|namensnennung|atribución|reconocimiento))"
_NC = r"(?:nc|non ?commercial|nicht ?kommerziell|pas d utilisation commerciale|no ?comercial)"
_ND = r"(?:nd|no ?deriv\w*(?: works)?|keine ?bearbeitung\w*|pas de modification|sin ?(?:obra ?)?derivadas?)"
_SA = r"(?:sa|share ?alike|weitergabe unter gleichen bedingungen|partage dans les mêmes conditions|compartir ?igual)"
_CC_VERSIONS = {"4.0": "CC_4", "3.0": "CC_3", "2.5": "CC_2_5", "2.0": "CC_2"}
_GPL = r"(?:gnu )?(?:general public license|gpl)"
_LGPL = r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL = r"(?:gnu )?(?:affero general public license|agpl)"


def _build_gnu_pattern(title: str, version: str, name_pattern: str) -> str:
    """Build a regex matching a GNU licence in a grant, in version-first form, or in the heading of its full text."""
    return rf"{_GRANT}{name_pattern}|version {version} of the gnu {title}|gnu {title} version {version} (?:\d+ )?\w+ \d{{4}}"


# Regexes for known licence sentences after normalisation. Order matters: the first match consumes the text.
SENTENCE_PATTERNS = {
    "DENIED": rf"{_NEGATION} {_GRANT}{_LICENSE_FAMILY}(?:{_SAME_CLAUSE_WORD}{{0,6}}? license {_LICENSE_FAMILY})*+",
    "AGPL_3": _build_gnu_pattern(
        "affero general public license", "3", rf"{_AGPL}(?:{_VERSION}3(?:\.0)?)?"
    ),
    "LGPL_3": _build_gnu_pattern(
        "lesser general public license", "3", rf"{_LGPL}{_VERSION}3(?:\.0)?"
    ),
    "LGPL_2_1": _build_gnu_pattern(
        "lesser general public license", r"2\.1", rf"{_LGPL}{_VERSION}2\.1"
    ),
    "LGPL": rf"{_GRANT}{_LGPL}",
    "GPL_3": _build_gnu_pattern(
        "general public license", "3", rf"{_GPL}{_VERSION}3(?:\.0)?"
    ),
    "GPL_2": _build_gnu_pattern(
        "general public license", "2", rf"{_GPL}{_VERSION}2(?:\.0)?"
    ),
    "GPL": rf"{_GRANT}{_GPL}",
    "MPL_2": rf"{_GRANT}(?:mozilla public license|mpl){_VERSION}2(?:\.0)?",
    "EPL_2": rf"{_GRANT}(?:eclipse public license|epl){_VERSION}2(?:\.0)?",
    "EUPL_1_2": rf"{_GRANT}(?:european union public license(?: eupl)?|eupl){_VERSION}1\.2",
    "GFDL": rf"{_GRANT}(?:gnu free documentation license|gnu fdl|gfdl)",
    "ODBL": rf"{_GRANT}(?:(?:open data commons )?open database license|odbl)",
    "APACHE_2": rf"{_GRANT}apache(?: license| lizenz)?{_VERSION}2(?:\.0)?|apache license version 2\.0 january 2004",
    "BOOST": rf"{_GRANT}(?:boost software license|bsl 1\.0)",
    # MIT is also a university and a German preposition, so require a licensing keyword before or after it.
    "MIT_NAME": (
        rf"{_GRANT}mit(?=(?: and| or| the| style)* (?:{_LICENSE_STEM}|<))|"
        rf"(?:(?:licensed|released|distributed|available|published|provided|shared) |(?=license|bajo)){_GRANT}mit"
    ),
    "ISC_NAME": rf"{_GRANT}isc",
    "BSD_3_NAME": rf"{_GRANT}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSD_2_NAME": rf"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "CC_BY_NC_ND": f"{_CC} {_NC} {_ND}",
    "CC_BY_NC_SA": f"{_CC} {_NC} {_SA}",
    "CC_BY_NC": f"{_CC} {_NC}",
    "CC_BY_ND": f"{_CC} {_ND}",
    "CC_BY_SA": f"{_CC} {_SA}",
    "CC_BY": _CC,
    **{
        name: rf"(?<=> )(?:license )?(?:version )?{re.escape(version)}"
        for version, name in _CC_VERSIONS.items()
    },
    "CC_0": rf"{_GRANT}(?:cc ?0|creative commons (?:cc0|zero))",
    "MIT_PERMISSION": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MIT_NOTICE": r"the above copyright notice and this permission notice shall be included",
    "ISC_PERMISSION": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "BSD_PERMISSION": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": r"redistributions of source code must retain",
    "BSD_BINARY": r"redistributions in binary form must reproduce",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": r"be used to endorse or promote products derived from this software",
    "UNLICENSE": r"this is free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": r"(?<!not )(?:released into|dedicated to|placed in(?:to)?|(?:work|file) is in) the public domain",
    "AS_IS": r"software is provided(?: by(?: \w+){1,8}?)? as is",
    "RIGHTS_RESERVED": r"all rights reserved|alle rechte vorbehalten|tous droits réservés|los derechos reservados",
    # A common phrase, so match it only after another match or a licence keyword. Keep it last: it consumes the text between.
    "OR_LATER": rf"(?:(?<=>.)|{_LICENSE_STEM})(?:(?!\b{_LICENSE_STEM})[^<])*?\bor(?: at your option)?(?: any)? later",
}


class LicenseRule(NamedTuple):
    """Maps a consecutive sequence of sentence identifiers to a ``license``. A trailing ``?`` makes an identifier optional."""

    license: str
    category: str
    sentences: str


_CC_CATEGORIES = {
    "CC-BY-NC-ND": "non_commercial",
    "CC-BY-NC-SA": "non_commercial",
    "CC-BY-NC": "non_commercial",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}

# A rule consumes the sentences it matches, so the longer of two overlapping rules must come first.
LICENSE_RULES = (
    LicenseRule("AGPL-3.0-or-later", "copyleft", "AGPL_3 OR_LATER"),
    LicenseRule("AGPL-3.0-only", "copyleft", "AGPL_3"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "GPL_3 OR_LATER"),
    LicenseRule("GPL-3.0-only", "copyleft", "GPL_3"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "GPL_2 OR_LATER"),
    LicenseRule("GPL-2.0-only", "copyleft", "GPL_2"),
    LicenseRule("GPL", "copyleft", "GPL"),
    LicenseRule("LGPL-3.0-or-later", "weak_copyleft", "LGPL_3 OR_LATER"),
    LicenseRule("LGPL-3.0-only", "weak_copyleft", "LGPL_3"),
    LicenseRule("LGPL-2.1-or-later", "weak_copyleft", "LGPL_2_1 OR_LATER"),
    LicenseRule("LGPL-2.1-only", "weak_copyleft", "LGPL_2_1"),
    LicenseRule("LGPL", "weak_copyleft", "LGPL"),
    LicenseRule("MPL-2.0", "weak_copyleft", "MPL_2"),
    LicenseRule("EPL-2.0", "weak_copyleft", "EPL_2"),
    LicenseRule("EUPL-1.2", "copyleft", "EUPL_1_2"),
    LicenseRule("GFDL", "copyleft", "GFDL"),
    LicenseRule("ODbL-1.0", "copyleft", "ODBL"),
    LicenseRule("Apache-2.0", "permissive", "APACHE_2"),
    LicenseRule("BSL-1.0", "permissive", "BOOST"),
    LicenseRule("MIT", "permissive", "MIT_NAME? MIT_PERMISSION MIT_NOTICE AS_IS?"),
    LicenseRule("MIT-0", "permissive", "MIT_PERMISSION AS_IS"),
    LicenseRule("MIT", "permissive", "MIT_NAME"),
    LicenseRule("ISC", "permissive", "ISC_PERMISSION AS_IS"),
    LicenseRule("ISC", "permissive", "ISC_NAME"),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_PERMISSION BSD_SOURCE BSD_BINARY"),
    LicenseRule("BSD-3-Clause", "permissive", "BSD_3_NAME"),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_2_NAME"),
    *(
        LicenseRule(
            f"{name}-{version}".rstrip("-"),
            category,
            f"{name.replace('-', '_')} {version_id}",
        )
        for name, category in _CC_CATEGORIES.items()
        for version, version_id in (*_CC_VERSIONS.items(), ("", ""))
    ),
    LicenseRule("CC0-1.0", "public", "CC_0"),
    LicenseRule("Unlicense", "public", "UNLICENSE"),
    LicenseRule("Public-Domain", "public", "PUBLIC_DOMAIN"),
    LicenseRule("All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED"),
)


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, the ``licenses`` found in its full text, and their most restrictive ``category``.

    Licences use SPDX identifiers where available and are deduplicated, in order of appearance.
    ``sentence_ids`` lists the matched sentences as evidence. A sentence that mentions licensing but matches no
    pattern appears there as ``UNKNOWN`` and does not interrupt a rule. If no licence is found, the category is
    ``unknown`` when there is any evidence, else ``none``. "All rights reserved" directly before a grant is treated
    as part of it, but no rule matches across three non-licence sentences. A negated grant yields no licence. Every
    licence in a list or an SPDX expression is reported, even if they are alternatives.

    Rows are scanned independently, without a shuffle, so null ids and duplicate rows are
    preserved. Null and empty texts have no licence. Time and memory are linear in text length.
    Empty input returns no rows.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), null_to_empty(text_col).alias("text")
    )
    scanned = with_columns_computed_once(
        texts, _encode_sentences(F.col("text"), patterns).alias("trail")
    )
    sentence_ids = F.regexp_extract_all("trail", F.lit(r"<(\w+)>"), 1).alias(
        "sentence_ids"
    )
    scanned = with_columns_computed_once(
        scanned, sentence_ids, _apply_rules(F.col("trail"), rules).alias("licenses")
    )

    by_category = {
        name: [rule.license for rule in rules if rule.category == name]
        for name in LICENSE_CATEGORIES
    }
    conditions = {
        name: F.arrays_overlap("licenses", F.lit(licenses))
        for name, licenses in by_category.items()
        if licenses
    }
    category = first_matching_label(
        conditions | {"unknown": F.size("sentence_ids") > 0, "none": F.lit(True)}
    )
    return scanned.select(
        "doc_id", "licenses", category.alias("category"), "sentence_ids"
    )


def _encode_sentences(text: Column, patterns: Mapping[str, str]) -> Column:
    """Encode the text as ``<identifier>`` for each known licence sentence and a dot for each non-licence sentence.

    Headers often lack full stops, so a single split segment may contain several sentences.
    """

    def encode_sentence(sentence: Column) -> Column:
        tagged = F.regexp_replace(sentence, _LICENSE_LIST_PREFIX, "$0license ")
        for name, pattern in patterns.items():
            tagged = F.regexp_replace(tagged, rf"\b(?:{pattern})\b", f"<{name}>")
        tagged = F.regexp_replace(
            tagged, rf"^(?=[^<]*+$).*?\b{_LICENSE_STEM}.*", f"<{UNKNOWN}>"
        )
        return F.regexp_replace(
            F.regexp_replace(tagged, r"(?:^|(?<=>))[^<]++", ""), "^$", "."
        )

    expanded_text = F.regexp_replace(
        text, r"\+(?<=(?i:gpl[ v-]{0,2})\d(?:\.\d)?\+)", " or later"
    )
    sentences = F.transform(F.split(expanded_text, _SENTENCE_END), normalize_sentence)
    tokens = F.transform(
        sentences,
        lambda s: F.when(
            _is_candidate_sentence(s, patterns), encode_sentence(s)
        ).otherwise("."),
    )
    return F.array_join(tokens, "")


def _is_candidate_sentence(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Pre-filter normalised sentences. There are no false negatives, since the filter is built from the patterns.

    Built-in patterns share one regex, in which a grant phrase or a licence keyword covers every pattern that
    contains a grant. Custom patterns are matched separately, because joining them would renumber their capture groups.
    """
    built_in = [
        pattern
        for pattern in patterns.values()
        if pattern in SENTENCE_PATTERNS.values()
    ]
    prefilters = dict.fromkeys(
        _GRANT if _GRANT in pattern else pattern for pattern in built_in
    )
    custom = [pattern for pattern in patterns.values() if pattern not in built_in]
    return any_of(
        sentence.rlike(rf"\b(?:{pattern})")
        for pattern in ["|".join([_LICENSE_STEM, *prefilters]), *custom]
    )


def normalize_sentence(sentence: Column) -> Column:
    """Lowercase, respell "licence" as "license", and collapse all but letters, digits and version dots to single spaces."""
    cleaned = F.regexp_replace(
        F.lower(sentence), r"(?:[^\p{L}\d.]|(?<!\d)\.|\.(?!\d))++", " "
    )
    return F.regexp_replace(cleaned, "licenc", "licens")


def _apply_rules(encoded: Column, rules: Sequence[LicenseRule]) -> Column:
    tagged = F.regexp_replace(
        F.regexp_replace(encoded, rf"\.{{{_MAX_GAP_SENTENCES},}}", " "),
        rf"\.|<{UNKNOWN}>",
        "",
    )
    for rule in rules:
        rule_pattern = re.sub(
            r"(\w+)(\??) *", r"(?:<\1>)\2", f"RIGHTS_RESERVED? {rule.sentences}"
        )
        tagged = F.regexp_replace(tagged, rule_pattern, f"[{rule.license}]")
    licenses = F.array_distinct(F.regexp_extract_all(tagged, F.lit(r"\[(.+?)]"), 1))
    return F.when(encoded.contains("<"), licenses).otherwise(F.array())
