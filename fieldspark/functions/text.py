"""Text clean-up expressions for the raw feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which a letter starts a new word in title case:
# white space and punctuation, except the apostrophe ("farmer's").
_WORD_BREAK = r"[\s\p{Punct}\p{IsPunctuation}]"


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, evaluated once per row however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def strip_quotes(col: Column) -> Column:
    """Remove every double quote, then trim spaces."""
    return F.trim(F.replace(col, F.lit('"'), F.lit("")))


def split_sensor_key(col: Column) -> tuple[Column, Column]:
    """Split a composite key such as ``""sensor_17_##**L3**""``.

    Each ``""`` pair is removed (a lone quote stays), the rest is split at
    ``_##``: the sensor id is the second ``_`` field of the first piece and
    the location id is the second piece without ``**``.  A missing piece
    gives ``''``; both ids are trimmed.
    """
    key = F.replace(col, F.lit('""'), F.lit(""))
    head = F.split_part(key, F.lit("_##"), F.lit(1))
    tail = F.split_part(key, F.lit("_##"), F.lit(2))
    sensor_id = F.trim(F.split_part(head, F.lit("_"), F.lit(2)))
    location_id = F.trim(F.replace(tail, F.lit("**"), F.lit("")))
    return sensor_id, location_id


def title_case(col: Column) -> Column:
    """Upper-case a letter at the start or after white space or punctuation
    (not after an apostrophe); lower-case every other letter.

    Works on the character array with higher-order functions, so it stays
    inside the JVM (no Python UDF).
    """
    def recased(chars: Column) -> Column:
        def fix(ch: Column, i: Column) -> Column:
            prev = F.get(chars, i - 1)
            starts_word = (i == 0) | (prev.rlike(_WORD_BREAK) & (prev != F.lit("'")))
            return F.when(starts_word, F.upper(ch)).otherwise(F.lower(ch))

        return F.array_join(F.transform(chars, fix), "")

    return once(F.split(col, ""), recased)


def extract_finding(col: Column) -> Column:
    """The finding in a scouting note ``<Pest>: <finding>. <more>``.

    Takes the text between the first and second ``:`` (``''`` without a
    colon), cuts it before its first ``.``, title-cases and trims it.
    """
    between = F.split_part(col, F.lit(":"), F.lit(2))
    first_sentence = F.split_part(between, F.lit("."), F.lit(1))
    return F.trim(title_case(first_sentence))


def fix_spellings(col: Column, mapping: dict[str, str]) -> Column:
    """Exact, case-sensitive replacement of known misspellings."""
    if not mapping:
        return col
    def repaired(text: Column) -> Column:
        return F.coalesce(*[F.when(text == F.lit(wrong), F.lit(right)) for wrong, right in mapping.items()], text)

    return once(col, repaired)
