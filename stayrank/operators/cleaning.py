"""Log cleaning and reshaping steps that run before feature engineering."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrank.functions.expressions import (
    with_expressions,
    double,
    finite,
    indicator,
    quoted,
)
from stayrank.operators.quantiles import find_cutoff_value, quantile
from stayrank.schema import (
    ID_COLUMNS,
    OUTCOME_COLUMNS,
    columns_of_type,
    numeric_columns,
)

# Sentinel for missing values where a model requires a number.
MISSING_FILL = -999

# Prices above this quantile of the labelled prices are treated as data errors.
PRICE_CAP_QUANTILE = 0.99


def fill_missing(
    df: DataFrame, columns: Sequence[str], fill_value: float = MISSING_FILL
) -> DataFrame:
    """Cast ``columns`` to double and replace null, NaN and infinite values with ``fill_value``."""

    def build_fill_expr(expr: str) -> str:
        return f"coalesce({finite(expr)}, {double(fill_value)})"

    fill_exprs = {name: build_fill_expr(f"double({quoted(name)})") for name in columns}
    # A SQL lambda excludes the projection from whole-stage codegen, where a wide table would generate a method
    # too large for the JVM to compile. Lambdas are interpreted, so only one column uses one.
    for name in columns[:1]:
        fill_exprs[name] = (
            f"get(transform(array(double({quoted(name)})), x -> {build_fill_expr('x')}), 0)"
        )
    return with_expressions(df, fill_exprs)


def union_with_tag(dfs: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, storing each one's key in a leading ``tag_col`` column."""
    tagged_dfs = [df.select(F.lit(key).alias(tag_col), "*") for key, df in dfs.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def union_logs(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Union both logs, setting ``log_name`` to 'train' or 'test'."""
    return union_with_tag({"train": labelled_df, "test": unlabelled_df}, "log_name")


def head(log_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows by ``row_id``, using a filter that is pushed down to the scan."""
    max_row_id = find_cutoff_value(log_df, "row_id", lambda size: n_rows)
    return log_df.filter("false" if max_row_id is None else f"row_id <= {max_row_id}L")


def build_downcast_expressions(df: DataFrame) -> dict[str, str]:
    """Build expressions that downcast 64-bit columns to 32 bits, skipping integer columns that would overflow."""
    casts = {
        name: finite(f"float({quoted(name)})") for name in columns_of_type(df, "double")
    }
    bigint_cols = columns_of_type(df, "bigint")
    if bigint_cols:
        range_checks = (
            f"count({name}) = count(try_cast({name} AS int))"
            for name in map(quoted, bigint_cols)
        )
        castable_cols = compress(bigint_cols, df.selectExpr(*range_checks).first())
        casts.update({name: f"int({quoted(name)})" for name in castable_cols})
    return casts


def downcast_numeric(df: DataFrame) -> DataFrame:
    """Downcast numeric columns to 32 bits, preserving id values. Doubles that overflow a float become null."""
    return with_expressions(df, build_downcast_expressions(df))


def get_shared_features(labelled_df: DataFrame, unlabelled_df: DataFrame) -> list[str]:
    """Return the numeric columns present in both DataFrames, excluding id and outcome columns."""
    candidate_cols = set(numeric_columns(unlabelled_df)) - {
        *ID_COLUMNS,
        *OUTCOME_COLUMNS,
        "relevance",
    }
    return [name for name in numeric_columns(labelled_df) if name in candidate_cols]


@dataclass(frozen=True)
class PriceCap:
    """An upper bound on ``price_usd``, fitted on labelled prices. ``None`` disables capping."""

    usd: float | None

    @classmethod
    def fit(
        cls, log_df: DataFrame, probability: float = PRICE_CAP_QUANTILE
    ) -> "PriceCap":
        """Set the cap to an exact quantile of the log's prices."""
        return cls(quantile(log_df, "price_usd", probability))

    def apply(self, df: DataFrame) -> DataFrame:
        """Clip prices to the cap and flag the affected rows in ``price_usd_was_capped``."""
        exceeds_cap = f"price_usd > {double(self.usd)}"
        capped_price = f"if({exceeds_cap}, {double(self.usd)}, price_usd)"
        return with_expressions(
            df,
            {"price_usd": capped_price, "price_usd_was_capped": indicator(exceeds_cap)},
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row with the cap, the row count and the number of rows in the uncapped ``df`` above the cap."""
        cap = double(self.usd)
        return df.selectExpr(
            f"{cap} AS cap_usd",
            "count(*) AS n_rows",
            f"count_if(price_usd > {cap}) AS n_capped",
        )
