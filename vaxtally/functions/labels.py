"""Expressions that classify and compare text labels."""

import functools
import string
import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, translate, when

from vaxtally.schema import DEFAULT_ZONE, ZONES

# No character at or above this code point has a canonical decomposition to a letter in a-z.
_END_OF_LATIN_FORMS = 0x2200


def classify(value: Column, categories: Mapping[str, Sequence], default: str) -> Column:
    """Return the first category containing the value, or ``default`` if it is unmatched or null."""
    matches = [
        when(value.isin(list(members)), label) for label, members in categories.items()
    ]
    return coalesce(*matches, lit(default))


def region_to_zone(
    region_name: str = "region_name",
    zones: Mapping[str, Sequence[str]] = ZONES,
    default: str = DEFAULT_ZONE,
) -> Column:
    """Map a region name to its geographic zone, or to ``default`` if there is no exact match."""
    return classify(col(region_name), zones, default)


def normalize_letters(text: Column) -> Column:
    """Lowercase the text, strip accents and remove all characters outside a-z."""
    source_chars, target_chars = _build_letter_translation()
    return regexp_replace(translate(text, source_chars, target_chars), "[^a-z]+", "")


@functools.cache
def _build_letter_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map uppercase and accented letters to a-z."""
    base_chars = {
        char: unicodedata.normalize("NFD", char).lower()[0]
        for char in map(chr, range(_END_OF_LATIN_FORMS))
    }
    mapping = {
        char: base
        for char, base in base_chars.items()
        if base in string.ascii_lowercase
    }
    return "".join(mapping), "".join(mapping.values())
