"""Normalise place names to match keys that ignore script, case, whitespace and punctuation."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parse_mapping(text: str) -> dict[str, str]:
    return dict(pair.split(":") for pair in text.split())


# Informal Devanagari-to-Latin transliteration, which does not mark vowel length.
_CONSONANTS = _parse_mapping(
    "क:k ख:kh ग:g घ:gh ङ:n च:ch छ:chh ज:j झ:jh ञ:n ट:t ठ:th ड:d ढ:dh ण:n त:t थ:th द:d ध:dh न:n "
    "प:p फ:ph ब:b भ:bh म:m य:y र:r ल:l ळ:l व:v श:sh ष:sh स:s ह:h"
)
_VOWELS = _parse_mapping(
    "अ:a आ:a इ:i ई:i उ:u ऊ:u ऋ:ri ए:e ऐ:ai ऑ:o ओ:o औ:au ं:n ँ:n ः:h"
)
_VOWEL_SIGNS = _parse_mapping("ा:a ि:i ी:i ु:u ू:u ृ:ri े:e ै:ai ॉ:o ो:o ौ:au ्:")
_NUKTA = "\N{DEVANAGARI SIGN NUKTA}"
_NUKTA_CONSONANTS = _parse_mapping("क:q ख:kh ग:gh ज:z ड:r ढ:rh फ:f")
# Unicode also has a precomposed code point for each nukta consonant.
_PRECOMPOSED = [chr(code) for code in range(0x958, 0x960)]

# Address words whose Latin spelling is not phonetic.
_ADDRESS_WORDS = _parse_mapping(
    "बाग:bagh ब्लॉक:block कॉलोनी:colony एन्क्लेव:enclave एक्सटेंशन:extension रोड:road सेक्टर:sector"
)

_DEVANAGARI = r"\p{IsDevanagari}"
# A consonant takes the inherent vowel "a" unless it has a vowel sign or ends the word.
_BARE_CONSONANT = rf"([{''.join(_CONSONANTS)}]{_NUKTA}?+)(?![{''.join(_VOWEL_SIGNS)}])(?={_DEVANAGARI})"


def is_devanagari(text: Column) -> Column:
    """Check whether text contains any Devanagari character."""
    return text.rlike(_DEVANAGARI)


def romanize(text: Column) -> Column:
    """Transliterate Devanagari to Latin script, leaving all other characters unchanged."""
    normalized = text
    for char in _PRECOMPOSED:
        normalized = F.replace(
            normalized, F.lit(char), F.lit(unicodedata.normalize("NFD", char))
        )
    for word, latin in _ADDRESS_WORDS.items():
        normalized = F.regexp_replace(
            normalized, rf"{word}{_NUKTA}?(?!{_DEVANAGARI})", latin
        )
    nukta_mapping = {char + _NUKTA: latin for char, latin in _NUKTA_CONSONANTS.items()}
    mapping = {**_CONSONANTS, **nukta_mapping, **_VOWELS, **_VOWEL_SIGNS}
    latin_lookup = F.map_from_arrays(
        F.lit(list(mapping)), F.lit(list(mapping.values()))
    )
    with_inherent_vowels = F.regexp_replace(normalized, _BARE_CONSONANT, "$1a")
    chars = F.regexp_extract_all(with_inherent_vowels, F.lit(f"(?s).{_NUKTA}?"), 0)
    transliterated = F.transform(
        chars, lambda char: F.coalesce(latin_lookup[char], char)
    )
    return F.when(is_devanagari(text), F.array_join(transliterated, "")).otherwise(text)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def name_key(text: Column) -> Column:
    """Build a romanised, lowercase alphanumeric key, falling back to `text` if the key is empty."""
    key = F.regexp_replace(F.lower(romanize(text)), r"[^\p{L}\p{M}\p{N}]+", "")
    return F.coalesce(F.nullif(key, F.lit("")), text)


def fuzzy_match_keys(key: Column) -> Column:
    """Return blocking keys: hashes of `key` and of each of its single-character deletions.

    Two keys that differ by a single edit always share at least one hash.
    """
    length = F.length(key)

    def hash_without_char(position: Column) -> Column:
        return F.xxhash64(
            F.concat(F.left(key, position - 1), F.right(key, length - position))
        )

    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), length + 1), hash_without_char)
    )
