"""Parsing of exported strings into typed values. Malformed input becomes null and never fails a job.

Spark's built-in casts are lenient: they read '1234' as a year, and '12d' or 'NaN' as numbers. Strings
are therefore validated against the expected format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for an ISO date with an optional local time, and a decimal number with an optional exponent.
_ISO_LOCAL_TIME = r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?$"
_DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO local timestamp with a 'T' or space separator. Invalid dates become null."""
    return F.when(text.rlike(_ISO_LOCAL_TIME), text.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Parse a number that uses '.' as the decimal separator into a double."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse true/t/yes/y/1 as true and false/f/no/n/0 as false, ignoring case."""
    return text.try_cast("boolean")


def split_csv_line(line: Column) -> Column:
    """Split an RFC 4180 CSV line into fields. Quotes that do not enclose a whole field are treated as literal text."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit('("(?:[^"]++|"")*+"|[^,]*+),')
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )
