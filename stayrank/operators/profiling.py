"""Data profiling for a log: missing values, distributions and outliers, each returned as a DataFrame."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.expressions import with_expressions, double, quoted, text
from stayrank.operators.cleaning import build_downcast_expressions
from stayrank.operators.quantiles import unpivot_to_series, quantile, compute_quantiles

HISTOGRAM_BINS = 50
OUTLIER_QUANTILE = 0.99
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Maximum rank error of approximate quantiles, as a fraction of the row count.
SKETCH_ERROR = 0.0005

_COLUMNS_PER_SCAN = 10


def aggregate_to_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Aggregate ``df`` once and return one row per entry of ``row_specs``, each mapping column names to SQL."""
    structs = (
        ", ".join(f"{sql} AS {name}" for name, sql in row_spec.items())
        for row_spec in row_specs
    )
    return df.selectExpr(
        f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"
    )


def _aggregate_in_column_batches(
    df: DataFrame, row_specs: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Run ``aggregate_to_rows`` on batches of columns, keeping each aggregate within codegen limits.

    With a columnar source, each column is still read only once.
    """
    return reduce(
        DataFrame.union,
        (
            aggregate_to_rows(df, batch)
            for batch in batched(row_specs, _COLUMNS_PER_SCAN)
        ),
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return the null count and percentage of each column that has nulls, highest count first."""
    row_specs = [
        {
            "column_name": text(name),
            "n_null": f"count(*) - count({quoted(name)})",
            "n": "count(*)",
        }
        for name in df.columns
    ]
    null_counts_df = aggregate_to_rows(df, row_specs).filter("n_null > 0")
    null_counts_df = null_counts_df.selectExpr(
        "column_name", "n_null", "bround(100D * n_null / n, 2) AS null_percent"
    )
    return null_counts_df.orderBy(F.desc("n_null"), "column_name")


def _select_by_series(exprs: Iterable[str]) -> str:
    """Return SQL that selects the element of ``exprs`` at a row's ``series`` index."""
    return f"array({', '.join(exprs)})[series]"


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of numeric columns."""
    row_specs = [
        {
            "column_name": text(name),
            "n_values": f"count({quoted(name)})",
            "mean_value": f"avg({quoted(name)})",
            "std_value": f"stddev_samp({quoted(name)})",
            "min_value": f"double(min({quoted(name)}))",
            **dict(zip(QUARTILES, map(double, quartiles))),
            "max_value": f"double(max({quoted(name)}))",
        }
        for name, quartiles in compute_quantiles(
            df, columns, list(QUARTILES.values())
        ).items()
    ]
    return _aggregate_in_column_batches(df, row_specs)


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles in a single pass; each result is an actual value from the column."""
    probabilities = ", ".join(double(percentile / 100) for percentile in percentiles)
    sketch_args = f"array({probabilities}), {round(1 / SKETCH_ERROR)}"
    row_specs = [
        {
            "column_name": text(name),
            "n_values": f"count({quoted(name)})",
            "estimates": f"percentile_approx(double({quoted(name)}), {sketch_args})",
        }
        for name in columns
    ]
    explode_expr = f"posexplode(array({', '.join(map(str, percentiles))})) AS (place, percentile_no)"
    return (
        aggregate_to_rows(df, row_specs)
        .selectExpr("*", explode_expr)
        .selectExpr(
            "column_name",
            "percentile_no",
            "n_values",
            "estimates[place] AS approx_value",
        )
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms, including empty bins. Missing and all-null columns are skipped."""
    columns = [name for name in columns if name in df.columns]
    min_max_row = df.selectExpr(
        *(
            f"array(double(min({name})), double(max({name})))"
            for name in map(quoted, columns)
        )
    ).first()
    ranges = [
        (low - 0.5, high + 0.5) if low is not None and low == high else (low, high)
        for low, high in min_max_row
    ]
    low, high = (_select_by_series(map(double, bounds)) for bounds in zip(*ranges))
    bin_exprs = {"low": low, "high": high, "width": f"({high} - {low}) / {bins}"}

    # Binary search on the reported bin edges; dividing by the width can be off by one bin due to rounding.
    values_df = unpivot_to_series(
        df, (f"double({quoted(name)})" for name in columns), "0 AS bin_no"
    )
    values_df = with_expressions(values_df, bin_exprs)
    for step in (2**power for power in reversed(range(bins.bit_length()))):
        can_advance = (
            f"bin_no + {step} < {bins} AND low + (bin_no + {step}) * width <= value"
        )
        values_df = with_expressions(
            values_df, {"bin_no": f"if({can_advance}, bin_no + {step}, bin_no)"}
        )

    padding_df = df.sparkSession.range(len(columns) * bins, numPartitions=1)
    padding_df = padding_df.selectExpr(
        f"int(id DIV {bins}) AS series", f"int(id % {bins}) AS bin_no", "NULL AS value"
    )
    bin_counts = (
        values_df.select(*padding_df.columns)
        .union(padding_df)
        .groupBy("series", "bin_no")
    )
    bin_counts = with_expressions(
        bin_counts.agg(F.expr("count(value) AS n_values")), bin_exprs
    )
    return bin_counts.filter("low IS NOT NULL").selectExpr(
        f"{_select_by_series(map(text, columns))} AS column_name",
        "bin_no",
        "low + bin_no * width AS bin_start",
        f"if(bin_no = {bins - 1}, high, low + (bin_no + 1) * width) AS bin_end",
        "n_values",
    )


def find_outliers(
    df: DataFrame, column: str, probability: float = OUTLIER_QUANTILE
) -> tuple[float | None, DataFrame]:
    """Return the exact quantile of ``column`` at ``probability``, and the rows strictly above it."""
    threshold = quantile(df, column, probability)
    return threshold, df.filter(f"{quoted(column)} > {double(threshold)}")


def top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` highest non-null values as (place, value) rows, where ``place`` is the 1-based rank."""
    values_df = df.selectExpr(f"{quoted(column)} AS value").filter("value IS NOT NULL")
    top_df = values_df.orderBy(F.desc("value")).limit(n)
    ranked_df = top_df.selectExpr(
        "posexplode(sort_array(collect_list(value), false)) AS (place, value)"
    )
    return with_expressions(ranked_df, {"place": "place + 1"})


def profile_downcast_losses(
    df: DataFrame, casts: Mapping[str, str] | None = None
) -> DataFrame:
    """Report each numeric column's type and range after downcasting, and how many values the cast changes."""
    casts = build_downcast_expressions(df) if casts is None else casts
    row_specs = []
    for name, dtype in with_expressions(df, casts).dtypes:
        if dtype in ("int", "bigint", "float"):
            original_expr = quoted(name)
            downcast_expr = casts.get(name, quoted(name))
            row_specs.append(
                {
                    "column_name": text(name),
                    "narrowed_type": text(dtype),
                    "n_values": f"count({original_expr})",
                    "n_changed": (
                        f"count_if(NOT {original_expr} <=> {downcast_expr})"
                        if dtype == "float"
                        else "0L"
                    ),
                    "min_value": f"double(min({downcast_expr}))",
                    "max_value": f"double(max({downcast_expr}))",
                }
            )
    return _aggregate_in_column_batches(df, row_specs)
