"""Column expressions for splitting CSV records and strictly parsing their fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Options for Spark's CSV reader and writer: quotes inside a quoted field are escaped by doubling,
# a backslash is a literal character, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches one field and its trailing comma. Possessive quantifiers avoid backtracking on
# arbitrarily long input.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Matches zero or more complete fields followed by an unterminated quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

# Accepted value formats. Spark's casts alone are far more lenient and also accept
# padded numbers, exponents and dates without a time.
_INTEGER_PATTERN = r"\A-?[0-9]+(\.0)?\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def strip_bom(record: Column) -> Column:
    """Remove a leading byte-order mark from the record."""
    return regexp_replace(record, r"\A\x{FEFF}", "")


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line ends inside a quoted field, starting a multiline record."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted, untrimmed strings.

    Unlike ``from_csv``, this needs no schema, so it exposes the record's actual field count
    and works for files with different headers.
    """
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is malformed."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(
            text.rlike(_INTEGER_PATTERN),
            substring_index(text, ".", 1).try_cast(data_type),
        )
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
    raise TypeError(f"No CSV form is defined for {data_type.simpleString()}")


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
