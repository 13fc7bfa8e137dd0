"""Spark expressions for splitting text into words and shingles."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Spark would otherwise re-evaluate it for every element of an array function that uses it.
    """
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column | str, length: int) -> Column:
    """Hash each space-joined shingle of ``length`` words with XXH64 (seed 42), keeping duplicates.

    A text with fewer words produces one shingle, and a text without words produces none.
    """

    def hash_shingles(word_array: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return F.concat_ws(
                " ", *(F.get(word_array, start + offset) for offset in range(length))
            )

        starts = F.sequence(F.lit(0), F.greatest(F.size(word_array) - length, F.lit(0)))
        hashes = F.transform(starts, lambda start: F.xxhash64(build_shingle(start)))
        return F.when(F.size(word_array) > 0, hashes).otherwise(F.array())

    return let(words(text), hash_shingles)
