"""Transliteration and phonetic keys for matching names across scripts, from strict to loose."""

import functools
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchmill.functions.columns import eval_once
from watchmill.functions.text import sorted_words

MATCH_LEVELS = ["words", "letters", "sound", "vowels", "near", "consonants", "skeleton"]

# Source letters paired with their closest phonetic Latin equivalents.
_ALPHABET_MAPPINGS = (
    ("абвгдеёжзийклмнопрстуфхцчшщыэюяіїєґ", "abvgdeezzijklmnoprstufhccssyeuaiieg"),
    ("αβγδεζηθικλμνξοπρςστυφχψω", "avgdezitiklmnxoprsstufhpo"),
    ("æðøþßđıłœ", "adotsdilo"),
    (
        "آأؤإئابةتثجحخدذرزسشصضطظعغفقكلمنهوىيپچژکگی",
        "aauiiabattjhkddrzsssdtzagfqklmnhwaypczkgy",
    ),
    ("אבגדהוזחטיךכלםמןנסעףפץצקרשת", "abgdhwzhtykklmmnnsafpzzkrst"),
)
# Conventional romanizations that differ from the single-letter mappings above.
_CONVENTIONAL_ROMANIZATIONS = {
    "ж": "zh",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ю": "yu",
    "я": "ya",
    "θ": "th",
    "χ": "ch",
    "ψ": "ps",
    r"(?<!\p{L})ال": "al ",
    r"(?<=\p{L})ב": "v",
    "ח": "ch",
}
# Conventional spellings of the most common Korean surnames.
_KOREAN_SURNAMES = {"김": "kim", "이": "lee", "박": "park", "최": "choi"}
# Initial, medial and final jamo of a Hangul syllable, in Unicode composition order.
_JAMO_ROMANIZATIONS = (
    "g,kk,n,d,tt,r,m,b,pp,s,ss,,j,jj,ch,k,t,p,h",
    "a,ae,ya,yae,eo,e,yeo,ye,o,wa,wae,oe,yo,u,wo,we,wi,yu,eu,ui,i",
    ",k,k,k,n,n,n,t,l,k,m,l,l,l,p,l,m,p,p,t,t,ng,t,t,k,t,p,t",
)
_HANGUL_PATTERN = "[가-힣]"
# Characters with no sound of their own, dropped during transliteration.
_SILENT_CHARS = "ъьءـーッっ'’"
_ACCENTED_CODE_POINTS = (
    *range(0xC0, 0x250),
    *range(0x386, 0x3CF),
    *range(0x1E00, 0x1F00),
)
# Devanagari and kana.
_SYLLABLE_CODE_POINTS = (*range(0x905, 0x93A), *range(0x3041, 0x30FB))


@functools.cache
def _build_transliteration_map() -> dict[str, str]:
    char_map = {
        char: latin_char
        for alphabet, latin_chars in _ALPHABET_MAPPINGS
        for char, latin_char in zip(alphabet, latin_chars, strict=True)
    }
    for char in map(chr, _ACCENTED_CODE_POINTS):
        base_char = unicodedata.normalize("NFD", char)[0]
        if char.islower() and base_char != char:
            char_map[char] = char_map.get(base_char, base_char)
    # Unicode names these characters by syllable. Keep only the first sound, as the vowel is often filler.
    for char in map(chr, _SYLLABLE_CODE_POINTS):
        syllable_match = re.fullmatch(
            r"\w+ LETTER (?:SMALL )?(\w+)", unicodedata.name(char, "")
        )
        if syllable_match and char not in _SILENT_CHARS:
            char_map[char] = {"ZI": "j", "HU": "f"}.get(
                syllable_match[1], syllable_match[1][0].lower()
            )
    return char_map


def transliterate(text: Column) -> Column:
    """Lowercase the text, strip accents and map each letter of a supported script to one Latin letter."""
    char_map = _build_transliteration_map()
    normalized = F.regexp_replace(F.lower(text), r"\p{M}", "")
    return F.translate(
        normalized, "".join(char_map) + _SILENT_CHARS, "".join(char_map.values())
    )


def consonant_key(text: Column) -> Column:
    """Return the name's key for the "consonants" match level."""
    return _encode_consonants(_normalize_phonetically(transliterate(text)))


def match_keys(text: Column, is_request: bool) -> Column:
    """Return the name's match keys as (``level``, ``key``) structs, where ``level`` indexes ``MATCH_LEVELS``.

    All keys are independent of word order. The levels are:

    * words: the original words, lowercased.
    * letters: the words in unaccented Latin letters, both transliterated per letter and conventionally romanized.
    * sound: a phonetic key shared by names that sound alike, such as "Philipp Kowalski" and "Ковальски Филип".
    * vowels: the phonetic key with only two vowel classes, so "Mohammed Hussein" matches "Muhammad Husayn".
    * near: has no key; represents phonetic keys that differ by one or two letters.
    * consonants: the phonetic key without vowels and with l mapped to r, roughly what kana or Arabic script preserves.
    * skeleton: the consonant key without v or unsupported letters, and with voiced and voiceless consonants merged.

    The last two levels are too loose for fully spelled names. A request and a stored name match on
    consonants only if at least one uses a non-Latin script, and on skeleton only if at least one uses
    a script other than Latin, Cyrillic or Greek.
    """

    def build_key_struct(level: str, key: Column) -> Column:
        return F.struct(
            F.lit(MATCH_LEVELS.index(level)).alias("level"), key.alias("key")
        )

    def build_suffixed_keys(level: str, key: Column, base_scripts: str) -> Column:
        """Suffix the key so that a match requires at least one name with letters outside ``base_scripts``.

        Stored names always get "*", plus "!" if they have such letters. Requests get "*" if they do, else "!".
        """
        has_other_script = text.rlike(rf"[\p{{L}}&&[^{base_scripts}]]")
        suffixes = (
            [F.when(has_other_script, "*").otherwise("!")]
            if is_request
            else [F.lit("*"), F.when(has_other_script, "!")]
        )
        return eval_once(
            key,
            lambda base_key: F.array(
                *[
                    build_key_struct(
                        level, F.when(base_key != "", F.concat(base_key, suffix))
                    )
                    for suffix in suffixes
                ]
            ),
        )

    def build_variant_keys(latin_text: Column, phonetic_text: Column) -> Column:
        vowel_normalized = F.translate(
            F.regexp_replace(phonetic_text, "([aeiou])[aeiou]*", "$1"), "aeo", "iiu"
        )
        keys_by_level = dict(
            letters=sorted_words(latin_text),
            sound=_collapse_repeated_letters(phonetic_text),
            vowels=_collapse_repeated_letters(vowel_normalized),
        )
        return F.concat(
            F.array(
                *[build_key_struct(level, key) for level, key in keys_by_level.items()]
            ),
            build_suffixed_keys(
                "consonants", _encode_consonants(phonetic_text), r"\p{IsLatin}"
            ),
            build_suffixed_keys(
                "skeleton",
                _encode_skeleton(phonetic_text),
                r"\p{IsLatin}\p{IsCyrillic}\p{IsGreek}",
            ),
        )

    variant_keys = F.transform(
        _transliteration_variants(text),
        lambda variant: eval_once(
            _normalize_phonetically(variant),
            lambda phonetic_text: build_variant_keys(variant, phonetic_text),
        ),
    )
    keys = F.array_prepend(
        F.flatten(variant_keys), build_key_struct("words", sorted_words(text))
    )
    return F.filter(keys, lambda entry: entry["key"] != "")


def _transliteration_variants(text: Column) -> Column:
    """Return the per-letter transliteration and, if it differs, the conventional romanization."""
    conventional = F.lower(text)
    for pattern, replacement in _CONVENTIONAL_ROMANIZATIONS.items():
        conventional = F.regexp_replace(conventional, pattern, replacement)
    variants = F.array(
        transliterate(_romanize_hangul(text, " ")),
        transliterate(_romanize_hangul(conventional, "")),
    )
    return F.when(text.rlike(r"\P{ASCII}"), F.array_distinct(variants)).otherwise(
        F.array(transliterate(text))
    )


def _romanize_hangul(text: Column, syllable_separator: str) -> Column:
    """Romanize Korean names, treating the first syllable of a word as the surname."""

    def romanize_syllable(char: Column) -> Column:
        syllable_index = F.ascii(char) - ord("가")
        jamo_indices = (
            F.floor(syllable_index / 588),
            F.floor(syllable_index % 588 / 28),
            syllable_index % 28,
        )
        romanized_jamo = [
            F.split(F.lit(spellings), ",")[index.cast("int")]
            for spellings, index in zip(_JAMO_ROMANIZATIONS, jamo_indices)
        ]
        return F.when(
            char.rlike(_HANGUL_PATTERN),
            F.concat(*romanized_jamo, F.lit(syllable_separator)),
        ).otherwise(char)

    def romanize_name(name: Column) -> Column:
        segmented = F.regexp_replace(
            name,
            f"(?<!{_HANGUL_PATTERN})({_HANGUL_PATTERN})(?={_HANGUL_PATTERN}{{2}})",
            "$1 ",
        )
        for surname, spelling in _KOREAN_SURNAMES.items():
            segmented = F.regexp_replace(segmented, f"^{surname} ", f"{spelling} ")
        romanized = F.array_join(
            F.transform(F.split(segmented, ""), romanize_syllable), ""
        )
        return F.when(name.rlike(_HANGUL_PATTERN), romanized).otherwise(name)

    return eval_once(text, romanize_name)


def _normalize_phonetically(latin_text: Column) -> Column:
    """Map similar-sounding Latin letters to a canonical form and drop h."""
    for pattern, replacement in (
        ("ph", "f"),
        ("x", "ks"),
        ("ts?ch", "c"),
        ("sch", "s"),
        ("dzh", "j"),
    ):
        latin_text = F.regexp_replace(latin_text, pattern, replacement)
    return F.translate(latin_text, "cqzwyjh", "kksvii")


def _encode_consonants(phonetic_text: Column) -> Column:
    return _collapse_repeated_letters(F.translate(phonetic_text, "laeiou", "r"))


def _encode_skeleton(phonetic_text: Column) -> Column:
    filtered_text = F.regexp_replace(phonetic_text, r"[\p{L}&&[^a-z]]|[kt](?=s)", "")
    return _collapse_repeated_letters(
        F.translate(filtered_text, "lgdbpvaeiou", "rktff")
    )


def _collapse_repeated_letters(text: Column) -> Column:
    return sorted_words(F.regexp_replace(text, r"([a-z])\1++", "$1"))
