"""Query tests against hand-computed values, covering thresholds, ties and nulls. All data is synthetic."""

import math

import pytest
from pytest import approx
from stayrank.queries import history, ingest, ranking, tables
from stayrank.schema import IMPRESSION_SCHEMA, OUTCOME_COLUMNS
from tests import made_up
from tests.made_up import column


def rows_from_columns(**columns):
    defaults = {
        "srch_id": 1,
        "prop_id": 1,
        "srch_destination_id": 1,
        "date_time": made_up.NIGHT_TIMESTAMP,
    }
    return [
        {"row_id": n, **defaults, **dict(zip(columns, values))}
        for n, values in enumerate(zip(*columns.values()))
    ]


def make_ranking_lines(files):
    lines = ((*file_key, *pair) for file_key, pairs in files.items() for pair in pairs)
    return [
        dict(zip(made_up.TABLE_SCHEMAS[tables.RANKING_LINES_TABLE], (line_id, *line)))
        for line_id, line in enumerate(lines)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, train=(), test=(), **extra_tables):
        return query(
            spark,
            made_up.write_tables(
                tmp_path,
                {
                    tables.LABELLED_TABLE: train,
                    tables.UNLABELLED_TABLE: test,
                    **extra_tables,
                },
            ),
        )

    return run_query


# The 80th percentile of the six non-missing location scores is exactly the fifth smallest, 0.5.
HOTELS = rows_from_columns(
    prop_id=[1, 1, 2, 3, 4, 4, 5],
    prop_starrating=[0, 2, 3, 4, 4, 5, None],
    prop_review_score=[4.5, 4.5, 4.0, 4.0, 3.5, None, 5.0],
    prop_brand_bool=[0, 1, 0, 0, 0, 0, None],
    prop_location_score2=[0.1, 0.2, 0.3, 0.5, 0.4, 0.6, math.nan],
    promotion_flag=[1, 0, 0, 0, 0, 0, None],
    price_usd=[None, 80.0, 90.0, math.inf, 70.0, 60.0, 50.0],
    srch_adults_count=[3, 1, 2, 0, 1, None, 1],
    srch_children_count=[1, 2, 0, 0, 0, 0, 0],
    click_bool=[1, 0, None, 1, 1, 1, 1],
    booking_bool=[None, 1, 0, 1, 1, 1, 1],
)


def test_missing_rates_are_imputed_with_row_weighted_quantiles_per_log(run):
    train = rows_from_columns(
        prop_id=[1, 1, 2, 3],
        prop_country_id=[1, 1, 2, None],
        click_bool=[1, 0, 1, None],
    )
    test = rows_from_columns(prop_id=[1, 2, 2, 9], prop_country_id=[1, 2, 2, 9])
    imputed_df = run(history.apply_plain_stats, train, test).filter("row_id = 3")
    actual = imputed_df.select(
        "log_name",
        "prop_click_rate",
        "country_click_rate",
        "prop_book_rate",
        "prop_n_queries",
    ).collect()
    assert sorted(actual) == [
        ("test", 0.75, 1.0, None, None),
        ("train", 0.5, 0.5, None, 1),
    ]


def test_cold_start_levels(run):
    train = rows_from_columns(
        prop_id=[1, 2], srch_destination_id=[1, 2], booking_bool=[0, None]
    )
    test = rows_from_columns(
        prop_id=[1, 2, 2, 3, 2], srch_destination_id=[9, 1, 1, 1, 2]
    )
    expected = [
        ("destination", 3, 2, 60.0),
        ("hotel", 1, 1, 20.0),
        ("none", 1, 1, 20.0),
    ]
    assert sorted(run(history.cold_start_report, train, test).collect()) == expected


def test_position_bias(run):
    log = rows_from_columns(
        position=["3", "03", " 3.0 ", "3", "3th", None],
        random_bool=[0, None, 0, 1, 0, 0],
        click_bool=[1, 0, None, None, 1, 1],
        booking_bool=[1, 0, 0, 0, 1, 1],
    )
    expected = [(False, 3.0, 3, 0.5, approx(1 / 3)), (True, 3.0, 1, None, 0.0)]
    assert sorted(run(history.position_bias_report, log).collect()) == expected


def test_ranking_file_audit(run):
    log = rows_from_columns(srch_id=[1, 1, 1, 2], prop_id=[5, 5, 6, 7])
    files = {
        ("broken", "test"): [(2, 7), (None, 1), (1, 5), (1, 6), (1, 6), (3, 1)],
        ("part", "test"): [(2, 7)],
        ("part", "train"): [(2, 7)],
        ("whole", "test"): [(1, 5), (1, 6), (1, 5), (2, 7)],
    }
    assert sorted(
        run(
            ranking.ranking_file_audit,
            log,
            log,
            ranking_lines=make_ranking_lines(files),
        ).collect()
    ) == [
        ("broken", "test", 6, 1, 3, 2, 0, 1, 2, 1, False),
        ("part", "test", 1, 0, 1, 2, 1, 0, 0, 0, False),
        ("part", "train", 1, 0, 1, 2, 1, 0, 0, 0, True),
        ("whole", "test", 4, 0, 2, 2, 0, 0, 0, 0, True),
    ]


def test_ranking_file_ndcg(run):
    log = rows_from_columns(
        srch_id=[1, 1, 1, 2],
        prop_id=[5, 5, 6, 7],
        booking_bool=[0, 1, 0, 0],
        click_bool=[0, 0, 1, None],
    )
    lines = make_ranking_lines(
        {
            ("a", "train"): [(1, 6), (1, 6), (1, 99), (1, 5), (2, 7), (3, 1)],
            ("b", "test"): [(1, 5)],
        }
    )
    first_search_ndcg = (1 + 31 / 2) / (31 + 1 / math.log2(3))
    result = run(ranking.ranking_file_ndcg, log, ranking_lines=lines)
    assert result.collect() == [("a", 2, approx((first_search_ndcg + 1) / 2))]


def test_csv_file_validation(run):
    column_names = [
        name for name in IMPRESSION_SCHEMA if name not in (*OUTCOME_COLUMNS, "site_id")
    ]
    valid_line = ",".join(
        "2025-01-31 10:00:00" if name == "date_time" else "1" for name in column_names
    )
    # The second file is intentionally malformed, and the third is missing columns.
    files = {
        "clean": [",".join(column_names), valid_line, "", valid_line],
        "dirty": [
            ",".join(column_names),
            valid_line,
            valid_line + ",1",
            "x" + valid_line,
            ",".join(column_names),
        ],
        "short": [",".join([*column_names, "booking_bool", "Click_Bool"])],
    }
    assert sorted(
        run(
            ingest.csv_file_validation,
            log_csv_lines=made_up.csv_files_to_line_rows(files),
        ).collect()
    ) == [
        ("clean", False, "", 4, 2, 0, 0, 2, True),
        ("dirty", False, "", 5, 2, 1, 1, 1, False),
        ("short", True, "click_bool,gross_bookings_usd,position", 1, 1, 0, 0, 0, False),
    ]


def test_csv_schema_inference(run):
    lines = [
        "whole,gap,huge,odd,word,void",
        "+1,1,9223372036854775808,-INF,1,",
        " 2 ,NULL,1,1e3,x,",
        "cut,short",
    ]
    schema_df = run(
        ingest.csv_schema_inference,
        log_csv_lines=made_up.csv_files_to_line_rows({"a": lines}),
    )
    assert column(schema_df, "inferred_type", "ordinal") == [
        "bigint",
        "double",
        "double",
        "double",
        "string",
        "double",
    ]
    assert column(schema_df, "n_null", "ordinal") == [0, 1, 0, 0, 0, 2]
