"""Text tokenization, normalization, pattern detection, readability scoring and pseudonymization."""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    transform,
    trim,
    try_divide,
    unhex,
)

from foresift.functions import ColumnOrName, column, evaluate_once

MISSING_CATEGORY = "==Missing=="
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
WHITE_SPACE = r"\p{IsWhite_Space}"
# The characters matched by WHITE_SPACE. Excludes four ASCII separators that Python also treats as whitespace.
SPACES = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)

# Character classes for case detection. A value can match several styles: "A1" is both uppercase and title case.
_UPPER = r"[\p{IsUppercase}\p{Lt}]"
_LOWER = r"\p{IsLowercase}"
_CASED = r"[\p{IsUppercase}\p{Lt}\p{IsLowercase}]"

# Regexes for common value formats, using ASCII character classes.
VALUE_PATTERNS = {
    "digits": r"\d",
    "date_like": r"\A\d{1,4}[-/.]\d{1,2}[-/.]\d{1,4}",
    "email": r"\A[\w.-]+@[\w.-]+\.\w+\z",
    "phone": r"\A\+?[\d\-()\s.]+\z",
    "postal_code": r"\A\d{5}(-\d{4})?\z",
    "url": r"\Ahttps?://\S+\z",
}


def category_label(value: ColumnOrName) -> Column:
    """Cast a value to string, replacing null with a placeholder so that missing values count as a category."""
    return coalesce(column(value).cast("string"), lit(MISSING_CATEGORY))


def word_count(text: ColumnOrName) -> Column:
    """Count the tokens delimited by single spaces, including empty ones. Returns null for null input."""
    return array_size(split(text, " "))


def tokens(text: ColumnOrName) -> Column:
    """Lowercase the text and extract tokens of two or more letters, numerals or underscores."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def words(text: ColumnOrName) -> Column:
    """Extract sequences of letters, preserving case."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def count_wordlist_matches(word_array: ColumnOrName, wordlist: Iterable[str]) -> Column:
    """Count the array elements found in ``wordlist``, ignoring case and including duplicates."""
    wordlist = [word.lower() for word in wordlist]
    return array_size(F.filter(word_array, lambda word: lower(word).isin(wordlist)))


def split_sentences(text: ColumnOrName, delimiter: str = r"[.!?]") -> Column:
    """Split text on the ``delimiter`` regex, keeping only segments that contain a letter."""
    return F.filter(split(text, delimiter), lambda segment: segment.rlike(r"\p{L}"))


def ngrams(items: ColumnOrName, max_n: int, separator: str) -> Column:
    """Return all n-grams of length 1 to ``max_n`` from an array column, each joined by ``separator``."""
    items = column(items)

    def build_ngrams(n: int) -> Column:
        starts = F.slice(items, 1, greatest(array_size(items) - (n - 1), lit(0)))
        return transform(
            starts,
            lambda _, i: concat_ws(
                separator, *(items[i + offset] for offset in range(n))
            ),
        )

    return concat(items, *map(build_ngrams, range(2, max_n + 1)))


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize text so that spelling variants of a value match.

    Lowercases, collapses whitespace, replaces any ``-``, ``.`` or ``,`` not followed by a word character with a
    space, and trims the result.
    """
    collapsed = regexp_replace(lower(text), WHITE_SPACE + "+", " ")
    return trim(regexp_replace(collapsed, r"[-.,](?![\p{L}\p{N}_])", " "))


def case_flags(text: ColumnOrName) -> dict[str, Column]:
    """Return flags for whether the text is lowercase, uppercase, title case or none of these (``mixed_case``)."""
    text = column(text)
    has_upper = text.rlike(_UPPER)
    has_lower = text.rlike(_LOWER)
    is_title = has_upper & ~text.rlike(
        f"{_CASED}{_UPPER}|(?:\\A|[^{_CASED[1:]}){_LOWER}"
    )
    return {
        "lowercase": has_lower & ~has_upper,
        "uppercase": has_upper & ~has_lower,
        "titlecase": is_title,
        "mixed_case": (has_upper == has_lower) & ~is_title,
    }


def replace_terms(text: ColumnOrName, terms: Iterable[str], replacement: str) -> Column:
    """Replace every literal occurrence of any of ``terms`` in one pass, preferring longer terms."""
    pattern = "|".join(
        re.escape(term) for term in sorted(filter(None, terms), key=len, reverse=True)
    )
    return (
        regexp_replace(text, pattern, re.sub(r"[\\$]", r"\\\g<0>", replacement))
        if pattern
        else column(text)
    )


def reading_ease(text: ColumnOrName) -> Column:
    """Return the Flesch reading-ease score, or null if the text has no words.

    Syllables are estimated by counting vowel groups, with a minimum of one per word.
    """
    lowercased = lower(text)
    n_words, n_vowel_groups, n_words_with_vowels = (
        regexp_count(lowercased, lit(pattern))
        for pattern in (r"\p{L}+", "[aeiouy]+", r"[aeiouy]\p{L}*")
    )
    n_syllables = n_vowel_groups + n_words - n_words_with_vowels
    words_per_sentence = try_divide(n_words, array_size(split_sentences(text)))
    return (
        206.835 - 1.015 * words_per_sentence - 84.6 * try_divide(n_syllables, n_words)
    )


def wordlist_ratio(text: ColumnOrName, wordlist: Iterable[str]) -> Column:
    """Return the fraction of the text's words found in ``wordlist``, or null if it has no words."""
    return evaluate_once(
        words(lower(text)),
        lambda word_array: try_divide(
            count_wordlist_matches(word_array, wordlist), array_size(word_array)
        ),
    )


def pseudonymize(text: ColumnOrName, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of the text.

    The result is deterministic for a given secret and cannot be computed without it.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret that is not empty.")
    block_size = hashlib.sha256().block_size
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > block_size else key).ljust(
        block_size, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_digest = unhex(sha2(concat(inner_key, column(text).cast("binary")), 256))
    return sha2(concat(outer_key, inner_digest), 256)
