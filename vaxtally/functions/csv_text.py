"""Column expressions for parsing CSV text when each file has its own header.

Lines end in LF or CRLF and fields are comma-delimited. Double-quoted fields may contain commas,
and their enclosing quotes are removed. Whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, LongType

# Strict input formats. A cast alone would also accept " 7", "+7" and "2021-1".
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# One bit flag per candidate type, ordered from narrowest to widest.
INT, BIGINT, DOUBLE, DATE = 1, 2, 4, 8
TYPES = {INT: IntegerType(), BIGINT: LongType(), DOUBLE: DoubleType(), DATE: DateType()}

_TYPE_PATTERNS = {
    IntegerType(): INTEGER_PATTERN,
    LongType(): INTEGER_PATTERN,
    DoubleType(): DECIMAL_PATTERN,
    DateType(): DATE_PATTERN,
}

# After a comma, capture the contents of a quoted field, or else everything up to the next comma.
_FIELD_PATTERN = r',"?((?<=")(?:[^"]++|"")*+(?="(?:,|\z))|(?<=,)[^,]*+)'


def split_lines(content: Column) -> Column:
    """Split file content into lines, removing line endings and keeping empty lines."""
    return split(replace(content, lit("\r\n"), lit("\n")), "\n")


def extract_header(content: Column) -> Column:
    """Return the first line without its BOM or line ending, or an empty string for null content."""
    newline_pos = instr(content, "\n")
    first_line = when(newline_pos > 0, left(content, newline_pos)).otherwise(
        coalesce(content, lit(""))
    )
    return regexp_replace(first_line, r"\A\x{FEFF}|\r?\n\z", "")


def split_fields(line: Column) -> Column:
    """Split a line into fields, skipping the field regex in the common case of no quotes."""
    regex_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def unescaped(field: Column) -> Column:
    """Unescape doubled quote characters in a field."""
    return replace(field, lit('""'), lit('"'))


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as a date, number or string, returning null if it is empty or malformed."""
    if data_type in _TYPE_PATTERNS:
        return when(field.rlike(_TYPE_PATTERNS[data_type]), field.try_cast(data_type))
    return when(field != "", unescaped(field))


def compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the ``TYPES`` compatible with a value, or null if it is null or empty."""
    numeric_mask = (
        when(value.contains("."), DOUBLE)
        .when(value.try_cast("int").isNotNull(), INT | BIGINT | DOUBLE)
        .when(value.try_cast("bigint").isNotNull(), BIGINT | DOUBLE)
        .otherwise(DOUBLE)
    )
    is_date = value.rlike(DATE_PATTERN) & value.try_cast("date").isNotNull()
    sorts_after_digits = value >= ":"
    return (
        when(sorts_after_digits, 0)
        .when(value.rlike(DECIMAL_PATTERN), numeric_mask)
        .when(is_date, DATE)
        .when(value != "", 0)
    )
