"""Reading impression logs from Parquet tables or CSV files with a header row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.expressions import finite, quoted, text
from stayrank.schema import LABELLED_LOG_SCHEMA, MANDATORY_COLUMNS, require_columns
from stayrank.sources.lines import add_line_numbers
from stayrank.sources.storage import list_names

_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "escape": '"',
}
_INFERENCE_OPTIONS = {
    "inferSchema": True,
    "nullValue": "NULL",
    "nanValue": "nan",
    "positiveInf": "inf",
    "negativeInf": "-inf",
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
}


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str] = LABELLED_LOG_SCHEMA
) -> DataFrame:
    """Cast columns to their declared types and replace NaN and infinities with null.

    Columns that are not in ``schema`` are kept with their existing types.
    """
    select_exprs = []
    for name, actual_type in df.dtypes:
        target_type = schema.get(name, actual_type)
        expr = (
            quoted(name)
            if target_type == actual_type
            else f"CAST({quoted(name)} AS {target_type})"
        )
        expr = finite(expr) if target_type in ("double", "float") else expr
        select_exprs.append(
            expr if expr == quoted(name) else f"{expr} AS {quoted(name)}"
        )
    return df.selectExpr(*select_exprs)


def _is_csv(spark: SparkSession, path: str) -> bool:
    def has_csv_extension(name: str) -> bool:
        return "csv" in name.lower().split(".")[1:][-2:]

    basename = path.rstrip("/").rsplit("/", 1)[-1]
    if basename.endswith(".parquet"):
        return False
    return has_csv_extension(basename) or any(
        map(has_csv_extension, list_names(spark, path))
    )


def _parse_cell_expr(column: str, dtype: str) -> str:
    """Return SQL that parses a CSV field. An integer may be written as ``93.0``, but a fraction fails the load."""
    if dtype == "string":
        return f"nullif({quoted(column)}, 'NULL')"
    normalized = trimmed = f"trim({quoted(column)})"
    if dtype in ("int", "bigint"):
        normalized = f"if(contains({trimmed}, '.'), regexp_replace({trimmed}, '[.]0*$', ''), {trimmed})"
    error_expr = f"raise_error(concat({text(f'MALFORMED_RECORD: {column} must be of type {dtype}, not ')}, {trimmed}))"
    is_missing = f"{trimmed} IS NULL OR {trimmed} IN ('', 'NULL', 'nan', 'NaN')"
    return f"if({is_missing}, NULL, coalesce(try_cast({normalized} AS {dtype}), {error_expr}))"


def _scan_csv(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, str]]:
    """Return the CSV fields as strings, and a parse expression for each column.

    An extra schema inference pass runs only if there are unknown columns. Files are read in parallel
    splits unless a quoted field spans lines, which requires multiLine mode and makes them unsplittable.
    """
    has_unbalanced_quotes = (
        """octet_length(value) % 2 != octet_length(replace(value, '"', '')) % 2"""
    )
    options = {
        **_CSV_OPTIONS,
        "multiLine": not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty(),
    }
    scan_df = spark.read.csv(path, **options)
    dtypes = LABELLED_LOG_SCHEMA
    if not all(column.strip() in dtypes for column in scan_df.columns):
        dtypes = (
            dict(spark.read.csv(path, **options, **_INFERENCE_OPTIONS).dtypes) | dtypes
        )
    return scan_df, {
        column.strip(): _parse_cell_expr(column, dtypes[column.strip()])
        for column in scan_df.columns
    }


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a labelled or unlabelled log, generating ``row_id`` in file order if the column is missing.

    CSV files must share one header and contain no malformed records, or the read fails. Load untrusted
    exports with ``csv_exports`` instead, which quarantines invalid lines.
    """
    path = str(path)
    if _is_csv(spark, path):
        scan_df, column_exprs = _scan_csv(spark, path)
    else:
        scan_df = spark.read.parquet(path)
        column_exprs = {name: quoted(name) for name in scan_df.columns}
    require_columns(
        scan_df.toDF(*column_exprs), MANDATORY_COLUMNS, f"the log at {path}"
    )
    if "row_id" not in column_exprs:
        scan_df, column_exprs = add_line_numbers(scan_df), {
            "row_id": "line_id",
            **column_exprs,
        }
    return conform_to_schema(
        scan_df.selectExpr(
            *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
        )
    )
