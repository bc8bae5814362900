"""Parsing and validation of untrusted CSV exports from a table of raw lines.

Spark's CSV reader applies one column order to all files and cannot report why or where a line failed.
Here every line is parsed against its own file's header and assigned one outcome: 'skipped' (empty or
a header), 'malformed' (invalid quoting or field count), 'bad_value' or 'accepted'.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.expressions import (
    DECIMAL_PATTERN,
    with_expressions,
    to_aliased_columns,
    parse_decimal,
    parse_integer,
    text,
)
from stayrank.operators.groups import repartition_to_cores
from stayrank.operators.joins import join_lookup
from stayrank.schema import (
    CSV_LINES_SCHEMA,
    IMPRESSION_SCHEMA,
    MANDATORY_COLUMNS,
    OUTCOME_COLUMNS,
    to_ddl,
)
from stayrank.sources.storage import checkpoint

# Position is parsed as a number; an unparseable value becomes null and does not reject the line.
PARSED_IMPRESSION_SCHEMA = {**IMPRESSION_SCHEMA, "position": "double"}
LINE_OUTCOMES = ("skipped", "malformed", "bad_value", "accepted")

_STORED_LINES_SCHEMA = {
    **CSV_LINES_SCHEMA,
    "outcome": "string",
    "bad_column": "string",
    **PARSED_IMPRESSION_SCHEMA,
}

# A line is 'late' if it arrives after the rest of its file has been loaded.
_REJECTED_CONDITION = "outcome IN ('malformed', 'bad_value', 'late')"
_LINE_WITHOUT_CR = (
    r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
)
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
_NON_FINITE_PATTERN = r"(?i)^(?:nan|inf|-inf)\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _split_fields_expr(line: str) -> str:
    """Return SQL that splits a line into unquoted fields, or null if its quoting is invalid.

    Most lines have no quotes, so they take a fast path.
    """
    raw_fields = f"regexp_extract_all(concat(',', {line}), r'{_FIELD_PATTERN}', 1)"
    unquote = """f -> if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')"""
        f" WHEN array_join({raw_fields}, ',') = {line} THEN transform({raw_fields}, {unquote}) END"
    )


def _clean_cell_expr(field: str) -> str:
    return f"if(trim({field}) IN ('', 'NULL'), NULL, trim({field}))"


def _is_non_finite_expr(cell: str) -> str:
    return f"({cell} RLIKE r'{_NON_FINITE_PATTERN}')"


def _parse_cell_expr(cell: str, dtype: str) -> str:
    if dtype == "double":
        return parse_decimal(cell)
    if dtype == "timestamp_ntz":
        return f"if({cell} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({cell} AS timestamp_ntz), NULL)"
    return parse_integer(cell, dtype)


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header`` line and the column ``names`` parsed from it."""
    headers_df = lines_df.where("line_no = 1").selectExpr(
        "file_name", f"{_LINE_WITHOUT_CR} AS header"
    )
    return with_expressions(
        headers_df,
        {"names": f"transform({_split_fields_expr('header')}, name -> trim(name))"},
    )


def _split_lines(lines_df: DataFrame, header_exprs: Mapping[str, str]) -> DataFrame:
    """Split each line into ``fields`` and set the ``outcome`` of skipped and malformed lines."""
    headers_df = extract_headers(lines_df).select(
        "file_name",
        "header",
        *to_aliased_columns({"width": "size(names)", **header_exprs}),
    )
    headers_df = checkpoint(headers_df)
    n_files, max_bytes = headers_df.selectExpr(
        "count(*)", "coalesce(max(octet_length(file_name || header)), 0)"
    ).first()
    df = join_lookup(
        repartition_to_cores(lines_df, "line_id"),
        headers_df,
        "file_name",
        n_files,
        width=max_bytes // 8 + len(PARSED_IMPRESSION_SCHEMA),
    )
    df = with_expressions(df, {"line": _LINE_WITHOUT_CR})
    # The explode stops the optimizer from inlining the split into later filters, which would repeat it per field.
    df = with_expressions(
        df, {"fields": f"explode(array({_split_fields_expr('line')}))"}
    )
    outcome_expr = (
        "CASE WHEN line = '' OR line = header THEN 'skipped'"
        " WHEN fields IS NULL OR NOT size(fields) <=> width THEN 'malformed' END"
    )
    return with_expressions(df, {"outcome": outcome_expr})


def _is_invalid_expr(name: str, cell: str, value: str) -> str:
    """Return a SQL predicate that is true if a column's ``cell``, parsed as ``value``, invalidates its line."""
    if name in MANDATORY_COLUMNS:
        return f"{value} IS NULL"
    if name == "position":
        return "false"
    parse_failed = f"{value} IS NULL AND {cell} IS NOT NULL"
    return (
        f"{parse_failed} AND NOT {_is_non_finite_expr(cell)}"
        if PARSED_IMPRESSION_SCHEMA[name] == "double"
        else parse_failed
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse every line, adding its ``outcome``, its first ``bad_column`` if any, and its typed values.

    Columns of the same type are parsed as one array. A separate expression for each would generate
    a method too long for the JVM to compile.
    """
    index_exprs = {}
    cell_exprs = {}
    parse_exprs = {}
    value_exprs = {}
    error_exprs = {}
    for dtype in dict.fromkeys(PARSED_IMPRESSION_SCHEMA.values()):
        names = [
            name
            for name in PARSED_IMPRESSION_SCHEMA
            if PARSED_IMPRESSION_SCHEMA[name] == dtype
        ]
        names_array = f"array({', '.join(map(text, names))})"
        index_exprs[f"{dtype}_places"] = (
            f"transform({names_array}, name -> int(array_position(names, name)) - 1)"
        )
        cell_exprs[f"{dtype}_cells"] = (
            f"transform({dtype}_places, place -> {_clean_cell_expr('get(fields, place)')})"
        )
        parse_exprs[f"{dtype}_values"] = (
            f"transform({dtype}_cells, cell -> {_parse_cell_expr('cell', dtype)})"
        )
        for index, name in enumerate(names):
            value_exprs[name] = f"{dtype}_values[{index}]"
            error_exprs[name] = (
                f"if({_is_invalid_expr(name, f'{dtype}_cells[{index}]', value_exprs[name])}, {text(name)}, NULL)"
            )

    first_bad_column = f"get(filter(array({', '.join(error_exprs[name] for name in PARSED_IMPRESSION_SCHEMA)}), name -> name IS NOT NULL), 0)"
    df = with_expressions(
        with_expressions(_split_lines(lines_df, index_exprs), cell_exprs), parse_exprs
    )
    df = with_expressions(
        df,
        {"bad_column": f"if(outcome IS NULL, {first_bad_column}, NULL)", **value_exprs},
    )
    outcome_expr = (
        "coalesce(outcome, if(bad_column IS NULL, 'accepted', 'bad_value')) AS outcome"
    )
    return df.selectExpr(
        *CSV_LINES_SCHEMA, outcome_expr, "bad_column", *PARSED_IMPRESSION_SCHEMA
    )


def write_parsed_lines(parsed_df: DataFrame, path: str) -> None:
    """Write the ``shelf=accepted``, ``shelf=quarantine`` and ``shelf=skipped`` partitions in one pass."""
    column_exprs = {
        "shelf": f"if({_REJECTED_CONDITION}, 'quarantine', outcome)",
        "line_text": "if(outcome = 'accepted', NULL, line_text)",
    }
    with_expressions(parsed_df, column_exprs).write.partitionBy("shelf").parquet(path)


def read_parsed_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read all lines that ``write_parsed_lines`` wrote to ``paths``."""
    return spark.read.schema(to_ddl(_STORED_LINES_SCHEMA)).parquet(
        *paths, recursiveFileLookup=True
    )


def select_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed impressions."""
    return parsed_df.where("outcome = 'accepted'").select(
        "line_id", "file_name", *PARSED_IMPRESSION_SCHEMA
    )


def select_quarantined(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location, raw text and rejection reason."""
    rejected_df = parsed_df.where(_REJECTED_CONDITION)
    return rejected_df.selectExpr(*CSV_LINES_SCHEMA, "outcome AS reason", "bad_column")


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Report each file's missing required columns, line counts by outcome, and whether it passed validation."""
    required_columns = sorted(set(PARSED_IMPRESSION_SCHEMA) - {"site_id"})
    labelled_names = ", ".join(map(text, required_columns))
    unlabelled_names = ", ".join(
        text(name) for name in required_columns if name not in OUTCOME_COLUMNS
    )
    missing_expr = f"array_except(if(labelled, array({labelled_names}), array({unlabelled_names})), names)"
    files_df = with_expressions(
        extract_headers(lines_df), {"labelled": "array_contains(names, 'booking_bool')"}
    )
    files_df = files_df.selectExpr(
        "file_name", "labelled", f"array_join({missing_expr}, ',') AS missing_columns"
    )
    count_exprs = {
        f"n_{name}": f"count_if(outcome = '{name}')" for name in LINE_OUTCOMES
    }
    counts_df = (
        parse_lines(lines_df)
        .groupBy("file_name")
        .agg(*to_aliased_columns({"n_lines": "count(*)", **count_exprs}))
    )
    passed_expr = "missing_columns = '' AND n_malformed + n_bad_value = 0"
    return with_expressions(
        files_df.join(counts_df, "file_name"), {"passed": passed_expr}
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the type of every column of every file from all of its well-formed lines.

    As in pandas, an integer column with missing values is inferred as 'double'.
    """
    well_formed_df = _split_lines(lines_df, {}).where("outcome IS NULL")
    cells_df = well_formed_df.selectExpr(
        "file_name", "posexplode_outer(fields) AS (place, field)"
    )
    type_rank_expr = (
        f"CASE WHEN cell IS NULL THEN 1 WHEN {parse_integer('cell')} IS NOT NULL THEN 0"
        f" WHEN cell RLIKE r'{DECIMAL_PATTERN}' OR {_is_non_finite_expr('cell')} THEN 1 ELSE 2 END"
    )
    agg_exprs = {
        "generality": f"max({type_rank_expr})",
        "n_values": "count(cell)",
        "n": "count(*)",
    }
    stats_df = (
        with_expressions(cells_df, {"cell": _clean_cell_expr("field")})
        .groupBy("file_name", "place")
        .agg(*to_aliased_columns(agg_exprs))
    )
    columns_df = extract_headers(lines_df).selectExpr(
        "file_name", "posexplode_outer(names) AS (place, column_name)"
    )
    return columns_df.join(stats_df, ["file_name", "place"], "left").selectExpr(
        "file_name",
        "place + 1 AS ordinal",
        "column_name",
        "array('bigint', 'double', 'string')[coalesce(generality, 1)] AS inferred_type",
        "coalesce(n_values, 0L) AS n_values",
        "coalesce(n - n_values, 0L) AS n_null",
    )


def build_file_ledger(parsed_df: DataFrame) -> DataFrame:
    """Summarize each file: accepted and rejected line counts, search and booking counts, and time range."""
    accepted_filter = "FILTER (WHERE outcome = 'accepted')"
    agg_exprs = {
        "n_accepted": f"count(*) {accepted_filter}",
        "n_rejected": f"count_if({_REJECTED_CONDITION})",
        "n_searches": "count(DISTINCT if(outcome = 'accepted', srch_id, NULL))",
        "n_bookings": "count_if(outcome = 'accepted' AND booking_bool = 1)",
        "first_search_at": f"min(date_time) {accepted_filter}",
        "last_search_at": f"max(date_time) {accepted_filter}",
    }
    return parsed_df.groupBy("file_name").agg(*to_aliased_columns(agg_exprs))
