"""Target encoding of hotels and destinations from their historical outcomes.

Rare hotels have noisy rates, so every statistic is smoothed toward a prior: a hotel toward its
destination, a destination toward the global mean. Training rows are encoded with their own search
left out, since the feature would otherwise leak the label.

All features derive from one table of additive totals, so the log is scanned once and stored totals
can be updated incrementally by adding and subtracting.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.functions.expressions import with_expressions, double, to_aliased_columns
from stayrank.functions.outcomes import BOOKED_REVENUE, POSITION_VALUE
from stayrank.operators.groups import (
    Groups,
    add_group_aggregates,
    partition_with_lookups,
)
from stayrank.operators.joins import can_broadcast, join_lookup
from stayrank.schema import to_ddl
from stayrank.session import create_small_dataframe
from stayrank.sources.storage import checkpoint, list_names

HOTEL = "prop_id"
DESTINATION = "srch_destination_id"

# Smoothing strength: the prior counts as this many observations.
PRIOR_WEIGHT = 30

DESTINATION_RATE_COLUMNS = ("dest_booking_rate", "dest_click_rate")
PERFORMANCE_COLUMNS = (
    "hotel_booking_rate",
    "hotel_click_rate",
    "hotel_avg_position",
    "hotel_n_appearances",
)
REVENUE_COLUMNS = ("hotel_avg_gross_usd", "hotel_total_gross_usd")

# Sum extreme values separately, so that subtracting one does not cause catastrophic cancellation.
AMOUNT_EXPRESSIONS = {
    "positions": "if(abs(_position) < 1e8, _position, 0D)",
    "huge_positions": "if(abs(_position) >= 1e8, _position, 0D)",
    "revenue": "if(abs(_revenue) < 1e8, _revenue, 0D)",
    "huge_revenue": "if(abs(_revenue) >= 1e8, _revenue, 0D)",
}
COUNT_AGGREGATES = {
    "n_rows": "count(*)",
    "appearances": "count(booking_bool)",
    "bookings": "sum(coalesce(booking_bool, 0))",
    "n_click_values": "count(click_bool)",
    "clicks": "sum(coalesce(click_bool, 0))",
    "n_positions": "count(_position)",
    "n_revenues": "count(_revenue)",
}
TOTAL_AGGREGATES = COUNT_AGGREGATES | {
    name: f"sum({sql})" for name, sql in AMOUNT_EXPRESSIONS.items()
}

# Global means used for smoothing and cold-start fallbacks, aggregated from the totals.
PRIOR_AGGREGATES = {
    "n_rows": "coalesce(sum(n_rows), 0L)",
    "global_booking_rate": "try_divide(sum(bookings), sum(appearances))",
    "global_click_rate": "try_divide(sum(clicks), sum(n_click_values))",
    "global_position_avg": "try_divide(sum(positions + huge_positions), sum(n_positions))",
    "global_avg_revenue": "try_divide(sum(revenue + huge_revenue), sum(n_revenues))",
}

PARSED_COLUMNS = {"_position": POSITION_VALUE, "_revenue": BOOKED_REVENUE}

# The totals each key's features need, as a mapping of lookup column name to totals column name.
_RATE_INPUTS = ("appearances", "bookings", "clicks")
_SUM_COLUMNS_BY_KEY = {
    DESTINATION: {f"_dest_{name}": name for name in _RATE_INPUTS},
    HOTEL: {
        f"_hotel_{name}": name
        for name in (*_RATE_INPUTS, "n_revenues", *AMOUNT_EXPRESSIONS)
    },
}

# Rates of a hotel's modal destination, the one it is most often shown for.
_HOME_RATE_COLUMNS = ("_home_booking_rate", "_home_click_rate")

# Up to this many rows of totals, recomputing the per-key sums on each use is cheaper than checkpointing and counting them.
_SMALL_TOTALS_THRESHOLD = 500_000


def aggregate_outcomes(
    log_df: DataFrame, keys: Sequence[str] = (HOTEL, DESTINATION)
) -> DataFrame:
    """Return outcome counts and sums grouped by ``keys``."""
    return (
        with_expressions(log_df, PARSED_COLUMNS)
        .groupBy(*keys)
        .agg(*to_aliased_columns(TOTAL_AGGREGATES))
    )


def _build_sum_columns(key: str) -> list[Column]:
    return to_aliased_columns(
        {
            name: f"sum({total_col})"
            for name, total_col in _SUM_COLUMNS_BY_KEY[key].items()
        }
    )


@dataclass(frozen=True)
class Smoothing:
    """Builds the SQL expressions that compute smoothed features from per-key sums."""

    priors: Mapping[str, float | None]
    weight: float

    def prior(self, name: str) -> str:
        """Return the named global mean as a SQL literal."""
        return double(self.priors[f"global_{name}"])

    def _toward(self, prior: str, total: str, count: str) -> str:
        weight = double(self.weight)
        return f"try_divide({total} + {weight} * {prior}, {count} + {weight})"

    def destination_rates(self) -> dict[str, str]:
        """Return expressions for destination rates, smoothed toward the global rates."""
        return {
            "dest_booking_rate": self._toward(
                self.prior("booking_rate"), "_dest_bookings", "_dest_appearances"
            ),
            "dest_click_rate": self._toward(
                self.prior("click_rate"), "_dest_clicks", "_dest_appearances"
            ),
        }

    def performance(self, booking_prior: str, click_prior: str) -> dict[str, str]:
        """Return hotel performance expressions, smoothing rates toward the given priors and position toward the global mean."""
        appearances = "_hotel_appearances"
        position_sum = "_hotel_positions + _hotel_huge_positions"
        return {
            "hotel_booking_rate": self._toward(
                booking_prior, "_hotel_bookings", appearances
            ),
            "hotel_click_rate": self._toward(click_prior, "_hotel_clicks", appearances),
            "hotel_avg_position": self._toward(
                self.prior("position_avg"), position_sum, appearances
            ),
            "hotel_n_appearances": appearances,
        }

    def revenue(self) -> dict[str, str]:
        """Return expressions for a hotel's mean revenue, smoothed toward the global mean, and total revenue."""
        total = "if(_hotel_n_revenues = 0, 0D, _hotel_revenue + _hotel_huge_revenue)"
        return {
            "hotel_avg_gross_usd": self._toward(
                self.prior("avg_revenue"), total, "_hotel_n_revenues"
            ),
            "hotel_total_gross_usd": total,
        }


@dataclass(frozen=True)
class History:
    """Outcome sums of a labelled log by destination and by hotel, with upper bounds on their row counts."""

    sums: Mapping[str, DataFrame]
    max_rows: Mapping[str, int]
    smoothing: Smoothing
    array_values: int = 0

    @classmethod
    def fit(
        cls,
        log_df: DataFrame,
        keys: Sequence[str] = (HOTEL, DESTINATION),
        weight: float = PRIOR_WEIGHT,
    ) -> "History":
        """Fit in one scan of ``log_df``. Hotel performance needs both keys; other features need only their own."""
        return cls.from_totals(checkpoint(aggregate_outcomes(log_df, keys)), weight)

    @classmethod
    def from_totals(
        cls, totals_df: DataFrame, weight: float = PRIOR_WEIGHT
    ) -> "History":
        """Build a history from the stored output of ``aggregate_outcomes``."""
        priors = (
            totals_df.select(
                *to_aliased_columns({**PRIOR_AGGREGATES, "n_totals": "count(*)"})
            )
            .first()
            .asDict()
        )
        n_totals = priors.pop("n_totals")
        smoothing = Smoothing(priors, weight)
        sums, max_rows = {}, {}
        for key in [key for key in _SUM_COLUMNS_BY_KEY if key in totals_df.columns]:
            sums_df = totals_df.groupBy(key).agg(*_build_sum_columns(key))
            if key == HOTEL and DESTINATION in sums:
                modal_destination = F.expr(
                    f"min_by({DESTINATION}, struct(-n_rows, {DESTINATION})) AS modal_destination_id"
                )
                hotels_df = totals_df.groupBy(HOTEL).agg(
                    *_build_sum_columns(HOTEL), modal_destination
                )
                dest_rates_df = sums[DESTINATION].selectExpr(
                    DESTINATION, *smoothing.destination_rates().values()
                )
                dest_rates_df = dest_rates_df.toDF(
                    "modal_destination_id", *_HOME_RATE_COLUMNS
                )
                sums_df = join_lookup(
                    hotels_df,
                    dest_rates_df,
                    "modal_destination_id",
                    max_rows[DESTINATION],
                )
            sums[key] = (
                sums_df if n_totals <= _SMALL_TOTALS_THRESHOLD else checkpoint(sums_df)
            )
            max_rows[key] = (
                n_totals if n_totals <= _SMALL_TOTALS_THRESHOLD else sums[key].count()
            )
        return cls(sums, max_rows, smoothing)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the history as Parquet to a new directory."""
        for key, sums_df in self.sums.items():
            sums_df.write.parquet(f"{path}/sums/{key}")
        constants = {
            **self.smoothing.priors,
            "weight": self.smoothing.weight,
            "array_values": self.array_values,
        }
        create_small_dataframe(
            spark, [constants], to_ddl(dict.fromkeys(constants, "double"))
        ).write.parquet(f"{path}/priors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "History":
        """Load a history written by ``save``."""
        priors = spark.read.parquet(f"{path}/priors").first().asDict()
        sums = {
            key: spark.read.parquet(f"{path}/sums/{key}")
            for key in list_names(spark, f"{path}/sums")
        }
        weight = priors.pop("weight")
        array_values = int(priors.pop("array_values", 0))
        return cls(
            sums,
            {key: sums_df.count() for key, sums_df in sums.items()},
            Smoothing(priors, weight),
            array_values,
        )

    def destination_profile(self) -> DataFrame:
        """Return each destination's booking and click rates, smoothed toward the global rates."""
        columns = {
            "dest_count": "_dest_appearances",
            **self.smoothing.destination_rates(),
        }
        return self.sums[DESTINATION].select(DESTINATION, *to_aliased_columns(columns))

    def hotel_profile(self) -> DataFrame:
        """Return each hotel's performance and revenue, with rates smoothed toward its modal destination."""
        columns = {
            **self.smoothing.performance(*_HOME_RATE_COLUMNS),
            **self.smoothing.revenue(),
        }
        return self.sums[HOTEL].select(
            HOTEL, "modal_destination_id", *to_aliased_columns(columns)
        )

    def carrying(
        self, key: str, add_columns: Callable[[DataFrame], DataFrame], n_values: int = 0
    ) -> "History":
        """Return a copy with extra columns in the lookup for ``key``, so they need no separate join.

        ``n_values`` is the number of elements per row in any added array columns.
        """
        sums = {**self.sums, key: add_columns(self.sums[key])}
        return replace(self, sums=sums, array_values=max(self.array_values, n_values))

    def with_plain_booking_rate(self) -> "History":
        """Return a copy that also adds each hotel's unsmoothed ``prop_book_rate``."""
        rate_expr = {
            "prop_book_rate": "try_divide(_hotel_bookings, _hotel_appearances)"
        }
        return self.carrying(
            HOTEL, lambda hotels_df: with_expressions(hotels_df, rate_expr)
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Encode out-of-sample rows with their hotel and destination profiles.

        An unseen hotel falls back to its prior: the rates of the row's destination or, if that is
        also unseen, the global rates.
        """
        zero_contributions = {
            f"_own{name}": "0" for key in self.sums for name in _SUM_COLUMNS_BY_KEY[key]
        }
        return self._encode(with_expressions(df, zero_contributions), held_out="true")

    def leave_search_out(
        self, log_df: DataFrame, search_groups: Groups, held_out: str = "false"
    ) -> DataFrame:
        """Encode in-sample rows, excluding each row's entire search from its statistics.

        Searches matching the ``held_out`` predicate were not fitted on and are encoded as in
        ``apply``, so both folds of a log are processed in one pass.
        """

        def encode(df: DataFrame, groups: Groups) -> DataFrame:
            return self.leave_gathered_search_out(
                self.gather(df, groups), groups, held_out
            )

        return search_groups.separately(log_df, encode)

    def gather(self, df: DataFrame, search_groups: Groups) -> DataFrame:
        """Partition rows by search for window functions, attaching sums too large to broadcast in the same shuffle."""
        large_lookups = {
            key: sums_df.drop("modal_destination_id")
            for key, sums_df in self.sums.items()
            if not can_broadcast(sums_df, self.max_rows[key] * self._width(key))
        }
        if large_lookups and not search_groups.oversized_rows:
            return partition_with_lookups(
                df, search_groups, large_lookups, self.array_values
            )
        return search_groups.together(df)

    def leave_gathered_search_out(
        self, df: DataFrame, search_groups: Groups, held_out: str
    ) -> DataFrame:
        """Apply ``leave_search_out`` encoding to rows already partitioned by ``gather``."""
        df = source_df = with_expressions(df, PARSED_COLUMNS)
        for key in self.sums:
            contributions = {
                f"_own{name}": TOTAL_AGGREGATES[total_col]
                for name, total_col in _SUM_COLUMNS_BY_KEY[key].items()
            }
            df = add_group_aggregates(
                df, search_groups, contributions, [key], source_df
            )
        return self._encode(df.drop(*PARSED_COLUMNS), held_out)

    def _width(self, key: str) -> int:
        return len(self.sums[key].columns) + self.array_values

    def _encode(self, df: DataFrame, held_out: str) -> DataFrame:
        """Add all features the fitted keys support, using each key's sums minus the search's own contribution."""
        adjusted_sums = {}
        for key, sums_df in self.sums.items():
            if not _SUM_COLUMNS_BY_KEY[key].keys() <= set(df.columns):
                df = join_lookup(
                    df,
                    sums_df.drop("modal_destination_id"),
                    key,
                    self.max_rows[key],
                    self._width(key),
                )
            adjusted_sums.update(
                {
                    name: f"coalesce({name}, 0) - if({held_out}, 0, _own{name})"
                    for name in _SUM_COLUMNS_BY_KEY[key]
                }
            )
        df = with_expressions(df, adjusted_sums)
        if DESTINATION in self.sums:
            df = with_expressions(df, self.smoothing.destination_rates())
        if HOTEL in self.sums:
            rate_columns = zip(_HOME_RATE_COLUMNS, DESTINATION_RATE_COLUMNS)
            priors = (
                f"coalesce(if({held_out}, {modal_rate}, NULL), {dest_rate})"
                for modal_rate, dest_rate in rate_columns
            )
            performance = (
                self.smoothing.performance(*priors) if DESTINATION in self.sums else {}
            )
            df = with_expressions(df, {**performance, **self.smoothing.revenue()})
        return df.drop(
            *adjusted_sums,
            *(f"_own{name}" for name in adjusted_sums),
            *_HOME_RATE_COLUMNS,
        )


def build_fold_histories(log_df: DataFrame) -> tuple[History, History]:
    """Return the histories of the 'train' fold and of the full log, computed in a single scan."""
    totals_df = checkpoint(aggregate_outcomes(log_df, ["fold", HOTEL, DESTINATION]))
    overall_df = totals_df.groupBy(HOTEL, DESTINATION).agg(
        *to_aliased_columns({name: f"sum({name})" for name in TOTAL_AGGREGATES})
    )
    return History.from_totals(totals_df.filter("fold = 'train'")), History.from_totals(
        overall_df
    )


def aggregate_destination_revenue(log_df: DataFrame) -> DataFrame:
    """Return the count, mean and sample standard deviation of revenue for each destination with a booking."""
    return (
        log_df.filter("booking_bool = 1")
        .groupBy(DESTINATION)
        .agg(
            F.expr("count(gross_bookings_usd) AS n_revenues"),
            F.expr("avg(gross_bookings_usd) AS dest_avg_revenue"),
            F.expr("stddev_samp(gross_bookings_usd) AS dest_std_revenue"),
        )
    )


@dataclass(frozen=True)
class RevenueProfile:
    """Revenue statistics for each booked hotel and for the destination where it is most often booked."""

    hotels: DataFrame
    booked: History

    @classmethod
    def fit(cls, log_df: DataFrame, weight: float = PRIOR_WEIGHT) -> "RevenueProfile":
        """Fit the profile on the booked rows of ``log_df`` only."""
        booking_history = History.fit(log_df.filter("booking_bool = 1"), weight=weight)
        hotels_df = booking_history.hotel_profile().withColumnRenamed(
            "modal_destination_id", DESTINATION
        )
        hotels_df = join_lookup(
            hotels_df,
            aggregate_destination_revenue(log_df),
            DESTINATION,
            booking_history.max_rows[DESTINATION],
        )
        return cls(
            hotels_df.select(
                HOTEL, *REVENUE_COLUMNS, "dest_avg_revenue", "dest_std_revenue"
            ),
            booking_history,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the revenue features; hotels with no bookings default to the global mean and a total of 0."""
        defaults = zip(
            REVENUE_COLUMNS, (self.booked.smoothing.prior("avg_revenue"), "0D")
        )
        df = join_lookup(df, self.hotels, HOTEL, self.booked.max_rows[HOTEL])
        return with_expressions(
            df, {name: f"coalesce({name}, {default})" for name, default in defaults}
        )


def cold_start_report(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Count the unlabelled rows that have hotel history, only destination history, or no history."""
    history_df = labelled_df.filter("booking_bool IS NOT NULL")
    pairs_df = unlabelled_df.groupBy(HOTEL, DESTINATION).agg(F.expr("count(*) AS n"))
    for key in (DESTINATION, HOTEL):
        pairs_df = join_lookup(
            pairs_df,
            history_df.select(key).distinct().selectExpr(key, f"1 AS has_{key}"),
            key,
        )
    levels = {
        "hotel": f"has_{HOTEL} = 1",
        "destination": f"has_{HOTEL} IS NULL AND has_{DESTINATION} = 1",
        "none": f"has_{HOTEL} IS NULL AND has_{DESTINATION} IS NULL",
    }
    counts = {
        f"n_{level}": f"sum(if({condition}, n, NULL))"
        for level, condition in levels.items()
    }
    structs = ", ".join(
        f"struct('{level}' AS history_level, coalesce(sum(n_{level}), 0L) AS n_rows,"
        f" count(n_{level}) AS n_hotels,"
        f" 100D * coalesce(sum(n_{level}), 0L) / sum(n) AS percent_of_rows)"
        for level in levels
    )
    hotels_df = pairs_df.groupBy(HOTEL).agg(
        *to_aliased_columns({"n": "sum(n)", **counts})
    )
    return hotels_df.selectExpr(f"inline(array({structs}))")
