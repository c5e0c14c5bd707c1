"""Strict line-by-line parsing of dirty CSV exports, with a reason for every rejected line.

A *lines table* has ``file_name``, ``line_no`` (1-based; line 1 is the header) and ``line_text``. Spark's
CSV reader silently repairs malformed quoting, so lines are validated with regular expressions instead.
"""

from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    instr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from paysieve.functions.columns import with_column_evaluated_once
from paysieve.sources import files
from paysieve.sources.csv_types import infer_types, parse_value, null_if_missing
from paysieve.sources.outputs import Version

LINE_COLUMNS = ("file_name", "line_no", "line_text")
REJECT_REASON = "reject_reason"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers keep
# matching linear and avoid a stack overflow on very long lines.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
WELL_QUOTED_LINE_PATTERN = rf"\A(?:(?:{FIELD_PATTERN}),)++\z"


def add_file_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Add the file path relative to ``folder`` and the input split offset to a batch or streaming text source."""
    prefix = (
        unquote(urlparse(files.qualify_path(text_df.sparkSession, folder)).path).rstrip(
            "/"
        )
        + "/"
    )
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    relative_path = when(
        path.contains(prefix), substr(path, instr(path, prefix) + len(prefix))
    )
    return text_df.select(
        coalesce(relative_path, col("_metadata.file_name")).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Build a lines table from ``add_file_metadata`` output. Large files stay split; only split sizes are shuffled."""
    indexed = df.withColumn("serial", monotonically_increasing_id())
    block_stats = indexed.groupBy("file_name", "block").agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("size")
    offsets = block_stats.select(
        "file_name", "block", (lines_before + 1 - col("first")).alias("shift")
    )
    numbered = indexed.join(offsets, ["file_name", "block"]).withColumn(
        "line_no", col("serial") + col("shift")
    )
    return numbered.select(*LINE_COLUMNS)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in a folder into a lines table."""
    return add_line_numbers(
        add_file_metadata(spark.read.text(folder, recursiveFileLookup=True), folder)
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote_field(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    terminated_line = concat(line, lit(","))
    unquoted_fields = transform(
        regexp_extract_all(terminated_line, lit(f"({FIELD_PATTERN}),")), unquote_field
    )
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(WELL_QUOTED_LINE_PATTERN), unquoted_fields
    )


def _split_data_lines(lines: DataFrame) -> DataFrame:
    data_lines = lines.where((col("line_no") > 1) & (col("line_text") != ""))
    return with_column_evaluated_once(
        data_lines.select(*LINE_COLUMNS), "fields", split_fields(col("line_text"))
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-empty data line into a typed ``record`` and a ``reject_reason``, which is null for valid lines.

    Fields map to ``schema`` by position. Short lines are padded with nulls.
    """
    raw_values = [
        null_if_missing(get("fields", position)).alias(f"_{position}")
        for position in range(len(schema))
    ]
    records = _split_data_lines(lines).select("*", *raw_values)
    parsed_values = [
        parse_value(col(f"_{position}"), field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]
    parsed = with_column_evaluated_once(records, "record", struct(*parsed_values))
    reason = when(col("fields").isNull(), "broken quoting").when(
        size("fields") > len(schema), "too many fields"
    )
    for position, field in enumerate(schema):
        is_invalid = (
            col(f"_{position}").isNotNull() & col("record")[field.name].isNull()
        )
        reason = reason.when(
            is_invalid, f"{field.name} is not a valid {field.dataType.simpleString()}"
        )
    return parsed.select(*LINE_COLUMNS, "record", reason.alias(REJECT_REASON))


def accepted_rows(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid rows from ``parse_lines`` as typed columns."""
    return parsed.where(col(REJECT_REASON).isNull()).select(*extra_columns, "record.*")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that ``parse_lines`` rejected, with file name, line number and reason."""
    return parsed.where(col(REJECT_REASON).isNotNull()).drop("record")


def write_parsed(
    lines: DataFrame, schema: StructType, version: Version
) -> tuple[DataFrame, DataFrame]:
    """Parse a lines table once and write typed ``rows`` and a ``quarantine`` table, both with the source file name."""
    rejected_text = when(col(REJECT_REASON).isNotNull(), col("line_text"))
    parsed = parse_lines(lines, schema).withColumn("line_text", rejected_text).persist()
    try:
        valid_rows = version.write("rows", accepted_rows(parsed, "file_name"))
        return valid_rows, version.write("quarantine", rejected_lines(parsed))
    finally:
        parsed.unpersist()


def header_names(lines: DataFrame) -> list[str]:
    """Return the header's column names, which must be the same in every file."""
    headers = (
        lines.where(col("line_no") == 1)
        .select(split_fields(col("line_text")))
        .distinct()
        .limit(2)
        .collect()
    )
    if len(headers) != 1 or headers[0][0] is None:
        raise ValueError(
            f"The files must share one well-formed header, but found {[header[0] for header in headers]}."
        )
    return headers[0][0]


def infer_line_types(lines: DataFrame) -> DataFrame:
    """Run ``infer_types`` on the data lines that have valid quoting and no extra fields."""
    column_names = header_names(lines)
    records = _split_data_lines(lines)
    return infer_types(
        records.where(
            col("fields").isNotNull() & (size("fields") <= len(column_names))
        ),
        column_names,
    )
