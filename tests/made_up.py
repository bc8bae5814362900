"""Builders for small test tables. All data is synthetic, including the malformed CSV text."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stayrank.queries import tables
from stayrank.schema import (
    COMPETITOR_RATES,
    CSV_LINES_SCHEMA,
    FEED_SCHEMA,
    IMPRESSION_SCHEMA,
    LABELLED_LOG_SCHEMA,
    OUTCOME_COLUMNS,
    UNLABELLED_LOG_SCHEMA,
    to_ddl,
)
from stayrank.session import create_small_dataframe

_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "missing_left": pa.bool_(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "split_gain": pa.float64(),
        "leaf_value": pa.float64(),
    }
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "nodes": pa.list_(_NODE_TYPE),
}
TABLE_SCHEMAS = {
    tables.LABELLED_TABLE: LABELLED_LOG_SCHEMA,
    tables.UNLABELLED_TABLE: UNLABELLED_LOG_SCHEMA,
    tables.FEED_TABLE: FEED_SCHEMA,
    tables.CSV_LINES_TABLE: CSV_LINES_SCHEMA,
    tables.RANKING_LINES_TABLE: {
        "line_id": "bigint",
        "file_name": "string",
        "log_name": "string",
        "srch_id": "bigint",
        "prop_id": "bigint",
    },
    tables.RANKER_TREES_TABLE: {"tree_id": "bigint", "nodes": "nodes"},
}

# Falls in a DST gap, so this local time does not exist in the test session's time zone.
NIGHT_TIMESTAMP = datetime(2025, 9, 28, 2, 30)
HOT_SEARCH = 7
HOT_HOTEL = 2**53 + 1
HOT_DESTINATION = 2**40


def make_arrow_table(rows, schema) -> pa.Table:
    """Build an Arrow table from dict rows; missing keys become null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_dataframe(spark, rows, schema):
    """Build a Spark DataFrame from dict rows; missing keys become null."""
    return create_small_dataframe(spark, rows, to_ddl(schema)).coalesce(2)


def write_tables(data_dir: Path, rows_by_table) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]),
            tables.get_table_path(data_dir, name),
        )
    return str(data_dir)


def make_labelled_log(spark, **columns):
    """Build a labelled log from the given columns; the others are null or use defaults."""
    defaults = {
        "srch_id": 1,
        "prop_id": 1,
        "srch_destination_id": 1,
        "date_time": NIGHT_TIMESTAMP,
    }
    rows = (
        {"row_id": row_id, **defaults, **dict(zip(columns, values))}
        for row_id, values in enumerate(zip(*columns.values()))
    )
    return make_dataframe(spark, rows, LABELLED_LOG_SCHEMA)


def column(df, name, order="row_id"):
    """Collect one column of a small DataFrame as a list, sorted by ``order``."""
    return [row[name] for row in df.orderBy(order).collect()]


def _random_impression(rng: random.Random, srch_id: int, n_hotels: int) -> dict:
    def maybe_replace(value, replacements=(None,), probability=0.1):
        return rng.choice(replacements) if rng.random() < probability else value

    def maybe_invalid_float(value, probability=0.15):
        return maybe_replace(
            float(value), (None, math.nan, math.inf, -math.inf), probability
        )

    search_rng = random.Random(srch_id + (rng.random() < 0.05))
    stars = rng.randint(0, 5)
    booked = rng.random() < 0.12
    edge_case_positions = (
        None,
        "",
        "3.0",
        " 3 ",
        "03",
        "+3",
        "3e0",
        "3,0",
        "3th",
        "NaN",
        "３",
        "1e999",
        "-1",
        "3\n",
        "4d",
    )
    return {
        "srch_id": srch_id,
        "date_time": NIGHT_TIMESTAMP
        - timedelta(hours=search_rng.choice([0, search_rng.randrange(3000)])),
        "site_id": maybe_replace(rng.randint(1, 3)),
        "visitor_location_country_id": maybe_replace(search_rng.randint(1, 3)),
        "visitor_hist_starrating": maybe_invalid_float(rng.randint(2, 10) / 2, 0.7),
        "visitor_hist_adr_usd": maybe_invalid_float(rng.randint(50, 300), 0.7),
        "prop_country_id": maybe_replace(rng.randint(1, n_hotels // 10)),
        "prop_id": (
            HOT_HOTEL if rng.random() < 1 / 3 else HOT_HOTEL - rng.randint(1, n_hotels)
        ),
        "prop_starrating": maybe_replace(stars),
        "prop_review_score": maybe_invalid_float(rng.randint(0, 10) / 2),
        "prop_brand_bool": maybe_replace(rng.randint(0, 1)),
        "prop_location_score1": maybe_invalid_float(round(rng.uniform(0, 7), 1)),
        "prop_location_score2": maybe_invalid_float(round(rng.random(), 4)),
        "prop_log_historical_price": 0.0,
        "position": maybe_replace(str(rng.randint(1, 30)), edge_case_positions, 0.3),
        "price_usd": maybe_invalid_float(
            0.1
            if srch_id % 5 == 0
            else maybe_replace(round(rng.lognormvariate(5, 1), 2), (0, -2, 99))
        ),
        "promotion_flag": maybe_replace(rng.randint(0, 1)),
        "srch_destination_id": (
            HOT_DESTINATION
            if search_rng.random() < 1 / 3
            else search_rng.randint(1, n_hotels // 3)
        ),
        "srch_length_of_stay": maybe_replace(search_rng.randint(-1, 8)),
        "srch_booking_window": maybe_replace(search_rng.randint(-1, 30)),
        "srch_adults_count": maybe_replace(search_rng.randint(0, 4)),
        "srch_children_count": maybe_replace(search_rng.choice([0, 0, 1, 2])),
        "srch_room_count": maybe_replace(search_rng.randint(0, 2)),
        "srch_saturday_night_bool": maybe_replace(search_rng.randint(0, 1)),
        "srch_query_affinity_score": maybe_invalid_float(0, 1),
        "orig_destination_distance": maybe_invalid_float(rng.expovariate(0.001), 0.3),
        "random_bool": maybe_replace(search_rng.randint(0, 1)),
        **{
            rate_col: maybe_replace(rng.randint(-1, 1), probability=0.75)
            for rate_col in COMPETITOR_RATES
        },
        "click_bool": maybe_replace(int(booked or rng.random() < 0.04 * stars)),
        "gross_bookings_usd": maybe_invalid_float(
            round(rng.uniform(50, 900), 2), 0.2 if booked else 0.9
        ),
        "booking_bool": maybe_replace(int(booked)),
    }


def make_edge_case_log(seed: int, n_searches: int, n_hotels: int) -> list[dict]:
    """Build a shuffled log with nulls, duplicates and large IDs, skewed to one search, hotel and destination."""
    rng = random.Random(seed)
    distinct_ids = [-5, 2**62, 2**62 + 1, *range(10, 7 + n_searches)]
    search_ids = [
        srch_id for srch_id in distinct_ids for _ in range(rng.choice([1, 2, 6, 9, 14]))
    ]
    rows = [
        _random_impression(rng, srch_id, n_hotels)
        for srch_id in search_ids + [HOT_SEARCH] * (len(search_ids) // 2)
    ]
    rows += rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return [
        {"row_id": row_id, **row}
        for row_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def make_edge_case_feed(log: list[dict]) -> list[dict]:
    """Build an out-of-order feed of inserts and updates to ``log``, with tied timestamps and redeliveries."""
    rng = random.Random(3)
    keys = [(row["srch_id"], row["prop_id"]) for row in rng.sample(log, 40)]
    keys += [(900 + i // 6, HOT_HOTEL - i % 50) for i in range(90)]
    versions = [
        {
            **_random_impression(rng, srch_id + rng.choice([0, 0, 1]), 40),
            "srch_id": srch_id,
            "prop_id": prop_id,
        }
        for srch_id, prop_id in keys
        for _ in range(rng.randint(1, 3))
    ]
    messages = [
        {
            "message_id": message_id,
            "sent_at": NIGHT_TIMESTAMP + timedelta(days=4 * rng.randrange(4)),
            **version,
        }
        for message_id, version in zip(
            rng.sample(range(10**12), len(versions)), versions
        )
    ]
    messages += rng.sample(messages, 40) + messages[:1] * 100
    rng.shuffle(messages)
    return messages


def make_malformed_csv_files(log: list[dict]) -> dict[str, list[str]]:
    """Return CSV lines by file name, with varying headers and malformed fields and records."""
    rng = random.Random(4)
    edge_case_values = (
        *(
            "",
            "NULL",
            " 7 ",
            '"7"',
            '"NULL"',
            "nan",
            "-INF",
            "+inf",
            "7.0",
            "1e999",
            "x",
            "７",
            "\t7",
            '"7',
            '7"7',
        ),
        *(
            '"7"7',
            '"1,234.5"',
            "3000000000",
            "9" * 20,
            "2025-02-30 10:00:00",
            "2025-1-5 1:00:00",
            "null",
            ".5",
        ),
    )

    def make_csv_line(row, columns):
        record = {
            **row,
            "note": rng.choice(["", "plain", '"a, b"', '"the ""late"" deal"']),
            "position": "3",
        }
        fields = [
            "NULL" if record[name] is None else str(record[name]) for name in columns
        ]
        if rng.random() < 0.6:
            fields[rng.randrange(len(fields))] = rng.choice(edge_case_values)
        return ",".join(fields)

    layouts = {
        "full.csv": (list(IMPRESSION_SCHEMA), ""),
        "unlabelled.csv": (
            [name for name in IMPRESSION_SCHEMA if name not in OUTCOME_COLUMNS],
            "",
        ),
        "sorted+ [1].csv": (sorted([*IMPRESSION_SCHEMA, "note"]), "\r"),
        "few.csv": (
            [
                "date_time",
                "srch_id",
                "prop_id",
                "srch_destination_id",
                "price_usd",
                "booking_bool",
            ],
            "",
        ),
        "keyless.csv": (["srch_id", "note"], ""),
    }
    files = {"header_only.csv": [",".join(IMPRESSION_SCHEMA)]}
    for name, (columns, line_ending) in layouts.items():
        header = ",".join(columns)
        body = [make_csv_line(row, columns) for row in rng.sample(log, 60)]
        files[name] = [
            text + line_ending
            for text in (
                header,
                *body,
                "",
                " ",
                header,
                body[0],
                body[1][:9],
                body[2] * 40,
            )
        ]
    return files


def csv_files_to_line_rows(files: dict[str, list[str]]) -> list[dict]:
    """Convert CSV files to rows of the CSV lines table."""
    lines = [
        (name, line_number, text)
        for name in sorted(files)
        for line_number, text in enumerate(files[name], 1)
    ]
    return [
        dict(zip(CSV_LINES_SCHEMA, (line_id, *line)))
        for line_id, line in enumerate(lines, 1)
    ]


def _make_edge_case_rankings(logs: dict[str, list[dict]]) -> list[dict]:
    rng, lines = random.Random(5), []
    for log_name, log in logs.items():
        pairs = sorted(
            ((row["srch_id"], row["prop_id"]) for row in log), key=lambda pair: pair[0]
        )
        dirty_pairs = rng.choices(pairs, k=150) + [
            (None, 1),
            (10, None),
            (10, 123),
            (-999, 1),
        ]
        rng.shuffle(dirty_pairs)
        files = {
            f"whole_{log_name}.csv": pairs,
            "partial.csv": [p for p in pairs if p[0] < 20],
            "sloppy.csv": dirty_pairs,
        }
        lines += [
            (name, log_name, *pair)
            for name, content in files.items()
            for pair in content
        ]
    lines += [("lost.csv", "Train", 10, HOT_HOTEL), ("nulls.csv", "train", None, None)]
    return [
        dict(zip(TABLE_SCHEMAS[tables.RANKING_LINES_TABLE], (3 * n, *line)))
        for n, line in enumerate(lines)
    ]


def random_trees(n_trees: int) -> list[dict]:
    """Build ensemble rows with single-leaf trees, thresholds equal to data values, and unordered IDs."""
    rng = random.Random(6)
    splits = [
        ("price_usd", 99.0),
        ("price_usd", 300.0),
        ("prop_starrating", 3.0),
        ("prop_review_score", 2.5),
    ]
    splits += [
        ("comp2_rate", 0.0),
        ("prop_location_score2", 0.4),
        ("site_id", 1.5),
        ("row_id", 2500.0),
    ]

    def grow_subtree(nodes: list, depth: int) -> int:
        node_index = len(nodes)
        nodes.append({"leaf_value": round(rng.uniform(-0.4, 0.4), 2)})
        if depth and rng.random() < 0.8:
            feature, threshold = rng.choice(splits)
            children = {
                "right_child": grow_subtree(nodes, depth - 1),
                "left_child": grow_subtree(nodes, depth - 1),
            }
            split_fields = {
                "missing_left": rng.random() < 0.5,
                "split_gain": rng.randint(1, 40) / 4,
            }
            nodes[node_index] = {
                "feature": feature,
                "threshold": threshold,
                **children,
                **split_fields,
            }
        return node_index

    trees = [
        {"tree_id": tree_id, "nodes": []} for tree_id in rng.sample(range(500), n_trees)
    ]
    for tree in trees:
        grow_subtree(tree["nodes"], 3)
    return trees


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    train = make_edge_case_log(1, 60, 40)
    test = make_edge_case_log(2, 25, 70)
    return {
        tables.LABELLED_TABLE: train,
        tables.UNLABELLED_TABLE: test,
        tables.FEED_TABLE: make_edge_case_feed(train),
        tables.CSV_LINES_TABLE: csv_files_to_line_rows(make_malformed_csv_files(train)),
        tables.RANKING_LINES_TABLE: _make_edge_case_rankings(
            {"train": train, "test": test}
        ),
        tables.RANKER_TREES_TABLE: random_trees(70),
    }


def make_null_tables() -> dict[str, list[dict]]:
    """Return the edge-case tables with all nullable impression columns null and no trees."""
    required_columns = (
        "row_id",
        "message_id",
        "sent_at",
        "srch_id",
        "date_time",
        "prop_id",
        "srch_destination_id",
    )
    rows_by_table = make_edge_case_tables()
    for name in (tables.LABELLED_TABLE, tables.UNLABELLED_TABLE, tables.FEED_TABLE):
        rows_by_table[name] = [
            {key: row[key] for key in required_columns if key in row}
            for row in rows_by_table[name]
        ]
    return {**rows_by_table, tables.RANKER_TREES_TABLE: []}
