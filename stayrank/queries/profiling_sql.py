"""DuckDB SQL equivalents of the queries in ``profiling``."""

from stayrank.queries.profiling import HISTOGRAM_COLUMNS
from stayrank.queries.tables_sql import TRAIN_LOG
from stayrank.schema import LABELLED_LOG_SCHEMA


def _unpivot_sql(columns: list[str]) -> str:
    return f"(SELECT unnest({columns}) AS column_name, unnest([{', '.join(columns)}]) AS x FROM {TRAIN_LOG})"


LOG_EXPLORATION = f"""
WITH gaps AS (
    SELECT item, count(*) FILTER (missing) AS n_null, count(*) AS n
    FROM (
        SELECT unnest({list(LABELLED_LOG_SCHEMA)}) AS item,
            unnest([{", ".join(f"{name} IS NULL" for name in LABELLED_LOG_SCHEMA)}]) AS missing
        FROM {TRAIN_LOG})
    GROUP BY item HAVING n_null > 0
), cap AS (
    SELECT quantile_cont(price_usd, 0.99) FROM {TRAIN_LOG}
), outliers AS (
    SELECT price_usd AS x FROM {TRAIN_LOG} WHERE price_usd > (FROM cap)
)
SELECT 'null_count' AS section, item, n_null::DOUBLE AS amount FROM gaps
UNION ALL SELECT 'null_percent', item, round_even(10000 * n_null / n, 0) / 100 FROM gaps
UNION ALL SELECT 'price_outliers',
    unnest(['threshold', 'count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
    unnest([(FROM cap), count(x), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25),
        quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)])
    FROM outliers
UNION ALL SELECT 'top_prices', row_number() OVER (ORDER BY x DESC)::VARCHAR, x
    FROM (FROM outliers ORDER BY x DESC LIMIT 20)
"""

FEATURE_HISTOGRAMS = f"""
WITH cells AS (
    FROM {_unpivot_sql(list(HISTOGRAM_COLUMNS))} WHERE x IS NOT NULL
), spans AS (
    SELECT column_name, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo,
        max(x) + margin AS hi, unnest(range(50))::INTEGER AS bin_no
    FROM cells GROUP BY column_name
), bins AS (
    SELECT column_name, bin_no, lo + bin_no * ((hi - lo) / 50) AS bin_start,
        if(bin_no = 49, hi, lo + (bin_no + 1) * ((hi - lo) / 50)) AS bin_end
    FROM spans
)
SELECT b.*, count(*) FILTER (x >= bin_start AND (x < bin_end OR bin_no = 49)) AS n_values
FROM bins b JOIN cells USING (column_name) GROUP BY ALL
"""

COLUMN_SUMMARIES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM {_unpivot_sql([name])}"""
    for name, dtype in LABELLED_LOG_SCHEMA.items()
    if dtype in ("int", "double")
)
