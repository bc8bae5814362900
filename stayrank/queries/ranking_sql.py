"""DuckDB SQL equivalents of the queries in ``ranking``."""

from stayrank.queries.history_sql import loo_encode_sql, join_profiles_sql
from stayrank.queries.tables_sql import (
    COMBINED_LOGS,
    TRAIN_WITH_LABELS,
    TEST_LOG,
    TRAIN_LOG,
    TRAIN_FOLD,
    VALID_FOLD,
)
from stayrank.schema import ID_COLUMNS, UNLABELLED_LOG_SCHEMA

_NUMERIC_COLUMNS = [name for name in UNLABELLED_LOG_SCHEMA if name != "date_time"]

_TREE_NODES = "(SELECT unnest(nodes, recursive := true) FROM ranker_trees)"


def _leaf_values_sql(log: str) -> str:
    """Build SQL for the leaf value of each row of ``log`` in each boosting round."""
    return f"""(
    SELECT row_id, round_no, leaf_values[list_reduce(steps, lambda here, step: CASE
        WHEN inputs[here] IS NULL THEN here
        WHEN coalesce(cells[inputs[here]] <= thresholds[here], missing_lefts[here]) THEN lefts[here]
        ELSE rights[here] END, 1)] AS leaf_value
    FROM (SELECT row_id, [{", ".join(_NUMERIC_COLUMNS)}] AS cells FROM {log}), (
        SELECT row_number() OVER (ORDER BY tree_id)::INTEGER AS round_no, range(len(nodes) // 2) AS steps,
            [list_position({_NUMERIC_COLUMNS}, n.feature) FOR n IN nodes] AS inputs,
            [n.threshold FOR n IN nodes] AS thresholds, [n.missing_left FOR n IN nodes] AS missing_lefts,
            [n.left_child + 1 FOR n IN nodes] AS lefts, [n.right_child + 1 FOR n IN nodes] AS rights,
            [n.leaf_value FOR n IN nodes] AS leaf_values
        FROM ranker_trees))"""


def score_and_rank_sql(log: str) -> str:
    """Build SQL that adds the stored ranker's ``score`` and the resulting ``rank_in_search`` to ``log``."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY srch_id ORDER BY score DESC, row_id)::INTEGER
        AS rank_in_search
    FROM (
        SELECT *, coalesce(round(total, 9), 0) AS score FROM {log} LEFT JOIN (
            SELECT row_id, sum(leaf_value) AS total FROM {_leaf_values_sql(log)} GROUP BY row_id
        ) USING (row_id)))"""


def _ndcg_sql(
    relation: str, group_keys: str = "srch_id", order: str = "score DESC"
) -> str:
    return f"""(
    SELECT {group_keys}, count(*) AS n_rows,
        sum(if(place <= 5, gain / log2(place + 1), 0)) AS dcg,
        sum(if(best_place <= 5, gain / log2(best_place + 1), 0)) AS ideal_dcg,
        if(ideal_dcg = 0, 1, dcg / ideal_dcg) AS ndcg
    FROM (
        SELECT {group_keys}, gain,
            row_number() OVER (PARTITION BY {group_keys} ORDER BY {order} NULLS LAST, row_id) AS place,
            row_number() OVER (PARTITION BY {group_keys} ORDER BY gain DESC) AS best_place
        FROM {relation})
    GROUP BY {group_keys})"""


BOOKING_RATE_RANKING = f"""
SELECT row_id, srch_id, prop_id, hotel_booking_rate, row_number() OVER (
    PARTITION BY srch_id ORDER BY round(hotel_booking_rate, 9) DESC NULLS LAST, row_id
)::INTEGER AS rank_in_search
FROM {join_profiles_sql(TEST_LOG, TRAIN_WITH_LABELS)}
"""

STORED_MODEL_SCORES = (
    f"SELECT row_id, srch_id, prop_id, score FROM {score_and_rank_sql(TEST_LOG)}"
)

RANKING_CSV_LINES = f"""
SELECT row_number() OVER (ORDER BY srch_id, rank_in_search) AS line_no, srch_id, prop_id, rank_in_search
FROM {score_and_rank_sql(TEST_LOG)}
"""

SEARCH_NDCG = f"SELECT * FROM {_ndcg_sql(score_and_rank_sql(TRAIN_WITH_LABELS))}"

_STAGED_SCORES = f"""(
SELECT round_no, srch_id, row_id, gain,
    round(sum(leaf_value) OVER (PARTITION BY row_id ORDER BY round_no), 9) AS score
FROM {_leaf_values_sql(TRAIN_LOG)} JOIN {TRAIN_WITH_LABELS} USING (row_id))"""

VALIDATION_CURVE = f"""
SELECT round_no, avg(ndcg) AS mean_ndcg FROM {_ndcg_sql(_STAGED_SCORES, "round_no, srch_id")} GROUP BY round_no
"""

EARLY_STOPPING_ROUND = f"""
WITH curve AS MATERIALIZED ({VALIDATION_CURVE}), so_far AS (
    SELECT round_no AS stop_round, round_no = max(round_no) OVER () AS is_last,
        arg_max(round_no, (round(mean_ndcg, 9), -round_no)) OVER (ORDER BY round_no) AS best_round
    FROM curve
)
SELECT patience, best_round, mean_ndcg AS best_ndcg, stop_round,
    coalesce(stop_round - best_round = patience, false) AS stopped_early
FROM (VALUES (50), (150)) settings (patience)
    LEFT JOIN so_far ON stop_round - best_round = patience OR is_last
    LEFT JOIN curve ON round_no = best_round
QUALIFY row_number() OVER (PARTITION BY patience ORDER BY stop_round) = 1
"""

RANKING_GRADIENTS = f"""
WITH placed AS MATERIALIZED (
    SELECT srch_id, row_id, gain, score, 1 / log2(rank_in_search + 1) AS discount,
        gain / log2(row_number() OVER (PARTITION BY srch_id ORDER BY gain DESC) + 1) AS ideal_part
    FROM {score_and_rank_sql(TRAIN_WITH_LABELS)}
), pairs AS (
    SELECT i.row_id AS better, j.row_id AS worse, 1 / (1 + exp(i.score - j.score)) AS p,
        (i.gain - j.gain) * abs(i.discount - j.discount) / z AS d
    FROM placed i JOIN placed j USING (srch_id)
        JOIN (SELECT srch_id, sum(ideal_part) AS z FROM placed GROUP BY srch_id) USING (srch_id)
    WHERE i.gain > j.gain
), pulls AS (
    SELECT unnest([better, worse]) AS row_id, unnest([p * d, -p * d]) AS pull, p * (1 - p) * d AS bend
    FROM pairs
)
SELECT row_id, coalesce(sum(pull), 0) AS gradient, coalesce(sum(bend), 0) AS hessian
FROM placed LEFT JOIN pulls USING (row_id) GROUP BY row_id
"""

FEATURE_IMPORTANCE = f"""
SELECT feature, count(split_gain) AS n_splits, coalesce(sum(split_gain), 0) AS importance,
    n_splits = 0 AS unused,
    row_number() OVER (ORDER BY round(importance, 6) DESC, feature)::INTEGER AS importance_rank
FROM (SELECT unnest({[name for name in _NUMERIC_COLUMNS if name not in ID_COLUMNS]}) AS feature)
    FULL JOIN (FROM {_TREE_NODES} WHERE feature IS NOT NULL) USING (feature)
GROUP BY feature
"""

BASELINE_NDCG_COMPARISON = " UNION ALL ".join(
    f"""
    SELECT '{baseline}' AS baseline, count(*) AS n_searches, avg(ndcg) AS mean_ndcg,
        count(*) FILTER (ideal_dcg > 0) AS n_positive_searches,
        avg(ndcg) FILTER (ideal_dcg > 0) AS mean_ndcg_positive
    FROM {_ndcg_sql(TRAIN_WITH_LABELS, order=order)}"""
    for baseline, order in (
        ("position", "position_value"),
        ("cheapest_first", "price_usd"),
        ("review", "prop_review_score DESC"),
        ("location", "prop_location_score2 DESC"),
    )
)

_UNSMOOTHED_RATES = (
    f"(SELECT prop_id, avg(booking_bool) AS rate FROM {TRAIN_FOLD} GROUP BY prop_id)"
)

ENCODING_LEAKAGE_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{encoding}' AS encoding, '{fold}' AS fold, count(*) AS n_searches, avg(ndcg) AS mean_ndcg
    FROM {_ndcg_sql(relation, order=f"round({rate_column}, 9) DESC")}"""
    for encoding, fold, rate_column, relation in (
        (
            "plain",
            "train",
            "rate",
            f"{TRAIN_FOLD} LEFT JOIN {_UNSMOOTHED_RATES} USING (prop_id)",
        ),
        (
            "plain",
            "valid",
            "rate",
            f"{VALID_FOLD} LEFT JOIN {_UNSMOOTHED_RATES} USING (prop_id)",
        ),
        ("smoothed", "train", "hotel_booking_rate", loo_encode_sql(TRAIN_FOLD)),
        (
            "smoothed",
            "valid",
            "hotel_booking_rate",
            join_profiles_sql(VALID_FOLD, TRAIN_FOLD),
        ),
    )
)

RANKING_FILE_AUDIT = f"""
WITH usable AS (
    SELECT *, srch_id < lag(srch_id) OVER (PARTITION BY file_name, log_name ORDER BY line_id) AS breaks
    FROM ranking_lines WHERE srch_id IS NOT NULL AND prop_id IS NOT NULL
), logs AS (
    SELECT log_name, srch_id, prop_id FROM {COMBINED_LOGS}
), listed AS (
    SELECT file_name, log_name, srch_id, prop_id FROM usable
), expected AS (
    SELECT file_name, log_name, srch_id, prop_id
    FROM (SELECT DISTINCT file_name, log_name, srch_id FROM usable) JOIN logs USING (log_name, srch_id)
), files AS (
    SELECT file_name, log_name, count(*) AS n_lines,
        count(*) FILTER (srch_id IS NULL OR prop_id IS NULL) AS n_null_lines
    FROM ranking_lines GROUP BY ALL
), counts AS (
    SELECT *,
        (SELECT count(DISTINCT srch_id) FROM listed t
            WHERE (t.file_name, t.log_name) = (f.file_name, f.log_name)) AS n_searches,
        (SELECT count(DISTINCT srch_id) FROM logs t WHERE t.log_name = f.log_name) AS n_log_searches,
        (SELECT count(DISTINCT srch_id) FROM expected t
            WHERE (t.file_name, t.log_name) = (f.file_name, f.log_name)) AS n_shared,
        (SELECT count(*) FROM (FROM expected EXCEPT ALL FROM listed) t
            WHERE (t.file_name, t.log_name) = (f.file_name, f.log_name)) AS n_missing_rows,
        (SELECT count(*) FROM (FROM listed EXCEPT ALL FROM expected) t
            WHERE (t.file_name, t.log_name) = (f.file_name, f.log_name)) AS n_extra_lines,
        (SELECT count(*) FROM usable t
            WHERE breaks AND (t.file_name, t.log_name) = (f.file_name, f.log_name)) AS n_order_breaks
    FROM files f
)
SELECT file_name, log_name, n_lines, n_null_lines, n_searches, n_log_searches,
    n_log_searches - n_shared AS n_missing_searches, n_missing_rows, n_extra_lines, n_order_breaks,
    n_null_lines + n_missing_rows + n_extra_lines + n_order_breaks = 0
        AND (log_name <> 'test' OR n_missing_searches = 0) AS passed
FROM counts
"""

RANKING_FILE_NDCG = f"""
WITH gains AS (
    SELECT srch_id, prop_id, max(gain) AS gain,
        row_number() OVER (PARTITION BY srch_id ORDER BY max(gain) DESC) AS best_place
    FROM {TRAIN_WITH_LABELS} GROUP BY srch_id, prop_id
), ideals AS (
    SELECT srch_id, sum(gain / log2(best_place + 1)) AS ideal FROM gains WHERE best_place <= 5 GROUP BY ALL
), placed AS (
    SELECT file_name, srch_id, prop_id,
        row_number() OVER (PARTITION BY file_name, srch_id ORDER BY min(line_id)) AS place
    FROM ranking_lines WHERE log_name = 'train' AND prop_id IS NOT NULL
    GROUP BY file_name, srch_id, prop_id
), achieved AS (
    SELECT file_name, srch_id, sum(coalesce(gain, 0) / log2(place + 1)) AS dcg
    FROM placed LEFT JOIN gains USING (srch_id, prop_id) WHERE place <= 5 GROUP BY ALL
)
SELECT file_name, count(*) AS n_searches, avg(if(ideal = 0, 1, dcg / ideal)) AS mean_ndcg
FROM achieved JOIN ideals USING (srch_id) GROUP BY file_name
"""
