"""CSV reader and writer that preserve values exactly.

Parsing follows RFC 4180 regardless of file size: a field either contains no quotes or is fully
quoted with inner quotes doubled, in which case it may contain commas and line breaks. LF and CRLF
line endings may be mixed. Spark's built-in reader parses splittable and non-splittable files
differently and silently repairs malformed records, so files are read as text lines and parsed
with column expressions instead.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.functions import csv_text
from larder.operators import ordered
from larder.storage.scratch import materialize

WRITER_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

ERROR_SNIPPET_LENGTH = 200


def read_csv(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame:
    """Read a CSV file or folder into string columns named by the header.

    Empty values become null and empty lines are skipped. Raises an error naming the file if a
    `required` column is missing, headers differ between files, or a record has a stray quote or
    the wrong number of fields.

    All files are split across tasks. A first pass validates the headers and detects multiline
    records, so that lines are only sorted when necessary.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
    )
    record = _strip_trailing_cr(F.col("text"))
    header = (lines.where("split = 0").select(record).first() or [""])[0]
    columns = next(csv.reader([header]))
    if missing := set(required) - {name.lower() for name in columns}:
        raise InputError(f"{path} lacks the columns {sorted(missing)}")

    use_fast_path = _validate_files(lines, record == header)
    records = (
        lines.where(record != header)
        if use_fast_path
        else _assemble_multiline_records(materialize(lines))
    )
    # Explode a single-element array so the optimizer does not re-parse the record for each column.
    fields = F.explode(F.array(csv_text.fields(record))).alias("fields")
    return (
        records.where(record != "")
        .select("file", "text", fields)
        .where(_assert_true(F.array_size("fields") == len(columns)))
        .select(
            [
                csv_text.unquote(F.get("fields", i)).alias(name)
                for i, name in enumerate(columns)
            ]
        )
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new folder, in a dialect compatible with spreadsheets and `read_csv`."""
    df.write.options(**WRITER_OPTIONS).csv(path)


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _quote_parity() -> Column:
    """Return 1 if a line has an odd number of quotes (opens or closes a quoted value), else 0."""
    text = F.col("text")
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2


def _assert_true(condition: Column) -> Column:
    snippet = F.substring("text", 1, ERROR_SNIPPET_LENGTH)
    error_message = F.format_string("malformed CSV record in %s: %s", "file", snippet)
    return F.when(condition, True).otherwise(F.raise_error(error_message))


def _validate_files(lines: DataFrame, is_header: Column) -> bool:
    """Validate each file's header and quote balance.

    Returns True if no file contains multiline records or repeats its header line.
    """
    first_split_position = F.when(F.col("split") == 0, F.col("place"))
    file_stats = lines.groupBy("file").agg(
        F.min(F.when(is_header, first_split_position))
        .eqNullSafe(F.min(first_split_position))
        .alias("has_header"),
        F.count_if(is_header).alias("headers"),
        F.sum(_quote_parity()).alias("toggles"),
    )
    bad_header_file, unclosed_quote_file, irregular_file_count = file_stats.agg(
        F.min(F.when(~F.col("has_header"), F.col("file"))),
        F.min(F.when(F.col("toggles") % 2 == 1, F.col("file"))),
        F.count_if((F.col("toggles") > 0) | (F.col("headers") > 1)),
    ).first()
    if bad_header_file:
        raise InputError(
            f"the header does not conform to that of the other files: {bad_header_file}"
        )
    if unclosed_quote_file:
        raise InputError(
            f"malformed CSV record in {unclosed_quote_file}: a quote is stray or never closed"
        )
    return not irregular_file_count


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Group the lines after the header into (file, text) records using running quote parity."""
    numbered_lines = ordered.scan(
        lines,
        ["file"],
        F.struct("split", "place"),
        F.col("split"),
        number=ordered.total(F.lit(1)),
        toggles=ordered.total(_quote_parity()),
    )
    numbered_lines = materialize(
        numbered_lines.where("number > 1").drop("split", "place")
    )
    starts_in_quotes = (F.col("toggles") - _quote_parity()) % 2 == 1
    ends_in_quotes = F.col("toggles") % 2 == 1
    # Validate each fragment so a stray quote cannot merge the rest of the file into one record.
    balanced_text = F.concat(
        F.when(starts_in_quotes, '"').otherwise(""),
        F.when(ends_in_quotes, F.concat("text", F.lit('"'))).otherwise(F.col("text")),
    )
    fragments = F.sort_array(F.collect_list(F.struct("number", "text")))["text"]
    multiline_records = (
        numbered_lines.where(starts_in_quotes | ends_in_quotes)
        .where(
            _assert_true(csv_text.fields(_strip_trailing_cr(balanced_text)).isNotNull())
        )
        .groupBy("file", F.ceil(F.col("toggles") / 2))
        .agg(F.array_join(fragments, "\n").alias("text"))
    )
    single_line_records = numbered_lines.where(~starts_in_quotes & ~ends_in_quotes)
    return single_line_records.select("file", "text").union(
        multiline_records.select("file", "text")
    )
