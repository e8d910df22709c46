"""Numeric parsing for raw string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validating the format before casting rejects Java-specific numeric literals ('7d', '0x1p3')
# and avoids the cost of an exception for every malformed value.
DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"
NON_FINITE_PATTERN = r"(?i)\A\s*+(?:nan|[+-]?+inf(?:inity)?+)\s*+\z"


def parse_decimal(col_name: str, strict: bool = False) -> Column:
    """Parse a decimal string ('7.0', ' 3.9', '1e1') as an int, truncating toward zero.

    Non-finite values and values that overflow 32 bits become null. Non-numeric strings also become
    null, unless `strict` is set, in which case they fail the job.
    """
    text = F.col(col_name).cast("string")
    parsed = F.when(
        text.rlike(DECIMAL_PATTERN), text.try_cast("double").try_cast("int")
    )
    return (
        parsed.when(~text.rlike(NON_FINITE_PATTERN), _raise_parse_error(col_name, text))
        if strict
        else parsed
    )


def parse_integer(col_name: str, strict: bool = False) -> Column:
    """Parse an integer string ('3', '03', ' 3 ', but not '3.0') as an int; see `parse_decimal`."""
    text = F.col(col_name).cast("string")
    parsed = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
    return (
        parsed.when(text.isNotNull(), _raise_parse_error(col_name, text))
        if strict
        else parsed
    )


def _raise_parse_error(col_name: str, text: Column) -> Column:
    return F.raise_error(
        F.format_string(f"{col_name} is not a readable number: '%s'", text)
    )
