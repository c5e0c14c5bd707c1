"""Read and write CSV files with headers using Spark's CSV source. To quarantine malformed lines, see ``csv_lines``."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    format_string,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from paysieve.functions.columns import quoted, require_columns, text_literal
from paysieve.sources import files
from paysieve.sources.csv_types import MISSING_TOKENS, infer_types

# RFC 4180: quotes are escaped by doubling them, and leading and trailing spaces are part of the value.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Only a leading quote opens a quoted field; any other quote, as in `5" screen`, is a literal character.
QUOTED_TEXT_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?:{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
UNCLOSED_QUOTE_PATTERN = rf"\A(?:{FIELD_PATTERN},)*+{QUOTED_TEXT_PATTERN}\z"
CORRUPT_RECORD_COLUMN = "_irregular_record"
NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder. Nulls are written as empty fields and empty strings as ``""``."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read ``write_csv`` output losslessly, preserving ``NA`` and empty strings instead of treating them as null."""
    # With a null token that cannot occur in the data, only unquoted empty fields are read as null.
    return spark.read.options(
        **CSV_OPTIONS, multiLine=True, lineSep="\n", nullValue=uuid.uuid4().hex
    ).csv(path, schema)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header, or a folder of them, into string columns.

    Short records are padded with nulls. Extra fields or an unclosed quote fail the job.

    An initial scan finds the files with line breaks inside quoted fields. Each of those is read by a single task,
    since a task starting mid-file could not find the record boundaries. All other files are split across tasks.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The CSV source {path} does not exist.")
    file_path = col("_metadata.file_path")
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    by_file = (
        spark.read.text(path).where(line.contains('"')).groupBy(file_path.alias("file"))
    )
    quote_stats = by_file.agg(
        F.sum(quote_count).alias("quotes"),
        bool_or(line.rlike(UNCLOSED_QUOTE_PATTERN)).alias("spans_lines"),
    )
    multiline_quote_counts = dict(
        quote_stats.where("spans_lines").select("file", "quotes").collect()
    )
    if malformed_files := [
        name for name, count in multiline_quote_counts.items() if count % 2
    ]:
        raise ValueError(
            f"{min(malformed_files)} has broken quoting: a field spans lines, and the quotes do not pair up."
        )
    is_multiline = file_path.isin(list(multiline_quote_counts))
    records = _read_records(spark, path, ~is_multiline, multiline=False)
    return (
        records.union(_read_records(spark, path, is_multiline, multiline=True))
        if multiline_quote_counts
        else records
    )


def _read_records(
    spark: SparkSession, path: str, file_filter: Column, multiline: bool
) -> DataFrame:
    options = CSV_OPTIONS | {
        "multiLine": multiline,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    options |= {
        "columnPruning": False,
        "unescapedQuoteHandling": "RAISE_ERROR" if multiline else "STOP_AT_DELIMITER",
    }
    header_schema = spark.read.options(**CSV_OPTIONS).csv(path).schema
    records = spark.read.options(**options).csv(
        path,
        StructType([*header_schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]),
    )
    corrupt_record = col(CORRUPT_RECORD_COLUMN)
    error_message = format_string(
        f"%s has a record of more than {len(header_schema)} fields: %s",
        "_metadata.file_path",
        corrupt_record,
    )
    is_valid = when(
        corrupt_record.rlike(rf"\A(?:{FIELD_PATTERN},){{{len(header_schema)}}}+"),
        raise_error(error_message),
    ).otherwise(True)
    return records.where(file_filter).where(is_valid).drop(CORRUPT_RECORD_COLUMN)


def infer_column_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits each string column, omitting columns whose values are all missing."""
    records = raw_df.selectExpr(
        f"array({', '.join(map(quoted, raw_df.columns))}) AS fields"
    )
    inferred = infer_types(records, raw_df.columns).where(
        col("missing_count") < col("row_count")
    )
    return dict(inferred.select("column_name", "data_type").collect())


def resolve_common_schema(
    columns: Iterable[str], type_maps: Iterable[Mapping[str, str]], default_type: str
) -> StructType:
    """Widen each column's observed types to a common type, or ``default_type`` if none. Names are case-insensitive."""
    type_maps = [
        {name.lower(): data_type for name, data_type in type_map.items()}
        for type_map in type_maps
    ]

    def resolve_type(name: str) -> str:
        data_types = {type_map[name] for type_map in type_maps if name in type_map} or {
            default_type
        }
        return (
            min(data_types)
            if len(data_types) == 1
            else "double" if data_types <= NUMERIC_TYPES else "string"
        )

    return StructType.fromDDL(
        ", ".join(f"{quoted(name)} {resolve_type(name.lower())}" for name in columns)
    )


def apply_schema(
    raw_df: DataFrame, schema: StructType, source: str = "The CSV source"
) -> DataFrame:
    """Cast string columns to ``schema`` by name. An invalid value fails the job instead of becoming null."""
    require_columns(raw_df, schema.names, source)
    null_tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    columns_by_type = defaultdict(list)
    select_exprs = []
    for field in schema:
        data_type = field.dataType.simpleString()
        select_exprs.append(
            f"{quoted(data_type)}[{len(columns_by_type[data_type])}] AS {quoted(field.name)}"
        )
        columns_by_type[data_type].append(field.name)

    # Cast all columns of the same type in one lambda. An expression per column would generate far more JVM code.
    def build_cast_expr(data_type: str, column_names: list[str]) -> str:
        error_messages = ", ".join(
            text_literal(f"{source}: {name} is not a valid {data_type}: ")
            for name in column_names
        )
        cast_expr = f"coalesce(try_cast(field AS {data_type}), raise_error(array({error_messages})[place] || field))"
        value_expr = f"if(field NOT IN ({null_tokens}), {'field' if data_type == 'string' else cast_expr}, NULL)"
        return f"transform(array({', '.join(map(quoted, column_names))}), (field, place) -> {value_expr}) AS {quoted(data_type)}"

    return raw_df.selectExpr(
        *starmap(build_cast_expr, columns_by_type.items())
    ).selectExpr(*select_exprs)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with a header into typed columns, converting all missing-value tokens to null.

    If ``schema`` is omitted, an extra pass infers it from all values. Columns with no values default to double.
    """
    raw_df = read_csv_text(spark, path)
    return apply_schema(
        raw_df,
        schema
        or resolve_common_schema(
            raw_df.columns, [infer_column_types(raw_df)], "double"
        ),
        path,
    )
