"""Tests for reading logs and CSV exports from disk and for publishing results."""

import gzip
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest

from stayrank.operators.history import aggregate_destination_revenue
from stayrank.queries.tables import (
    UNLABELLED_TABLE,
    read_labelled_log,
    get_table_path,
    read_unlabelled_log,
)
from stayrank.schema import CSV_LINES_SCHEMA
from stayrank.sources.csv_exports import parse_lines
from stayrank.sources.lines import read_lines
from stayrank.sources.logs import read_log
from stayrank.sources.storage import (
    VersionStore,
    checkpoint,
    publishing,
    new_scratch_path,
    stage,
)
from tests import made_up
from tests.comparison import assert_same_rows
from tests.made_up import column

SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "4k"}
HEADER = "srch_id,prop_id,srch_destination_id,date_time,price_usd,extra"
ROW_PREFIX = "1,2,3,2025-01-31 10:00:00"


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    files = {
        "a.csv": [f"line {n}" * (n % 7) for n in range(1, 900)],
        "b.csv": ["head\r", "", "in\rside"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with settings(SMALL_PARTITION_CONF):
        actual = [
            row.asDict()
            for row in read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
        ]
    assert [
        {**row, "file_name": Path(row["file_name"]).name} for row in actual
    ] == made_up.csv_files_to_line_rows(files)


def test_csv_round_trip_preserves_schema_and_rows(
    spark, settings, sample_dir, tmp_path
):
    log = read_labelled_log(spark, sample_dir)
    ordered_df = log.orderBy("row_id").drop("row_id").coalesce(1)
    writer = ordered_df.write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    writer.csv(f"{tmp_path}/log", header=True, nullValue="NULL")
    with settings({"spark.sql.files.maxPartitionBytes": "64k"}):
        reloaded_df = read_log(spark, f"{tmp_path}/log")
    assert reloaded_df.dtypes == log.dtypes
    assert_same_rows(
        reloaded_df.drop("position").toArrow(), log.drop("position").toArrow()
    )


def test_read_log_infers_unknown_column_types_and_parses_null_markers(spark, tmp_path):
    lines = [
        HEADER,
        f"{ROW_PREFIX},nan,1.5",
        f"{ROW_PREFIX},,NULL",
        f"{ROW_PREFIX},-inf,",
        f'{ROW_PREFIX},"7",2',
    ]
    (tmp_path / "log.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    log = read_log(spark, tmp_path / "log.csv.gz")
    assert column(log, "price_usd") == [None, None, None, 7]
    assert column(log, "extra") == [1.5, None, None, 2]


def test_malformed_csv_raises_instead_of_dropping_rows(spark, tmp_path):
    # The price is intentionally malformed.
    (tmp_path / "log.csv").write_text(f"{HEADER}\n{ROW_PREFIX},twelve,1\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_log(spark, tmp_path / "log.csv").collect()


def test_reads_csv_written_by_pandas(spark, sample_dir, tmp_path):
    pd.read_parquet(get_table_path(sample_dir, UNLABELLED_TABLE)).to_csv(
        tmp_path / "log.csv", index=False
    )
    assert_same_rows(
        read_log(spark, tmp_path / "log.csv").toArrow(),
        read_unlabelled_log(spark, sample_dir).toArrow(),
    )


def test_integer_columns_accept_zero_decimals_and_reject_fractions(spark, tmp_path):
    for name, prop_id in (("whole", f"{2**53 + 1}.0"), ("fraction", "1.5")):
        (tmp_path / f"{name}.csv").write_text(
            f"{HEADER}\n1,{prop_id},3,2025-01-31 10:00:00,1,1\n"
        )
    assert read_log(spark, tmp_path / "whole.csv").first().prop_id == 2**53 + 1
    with pytest.raises(Exception, match="prop_id must be of type bigint, not 1.5"):
        read_log(spark, tmp_path / "fraction.csv").collect()


def test_quoted_newline_does_not_split_row(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        f'{HEADER}\n{ROW_PREFIX},1,"two\nlines, ""ü"""\n{ROW_PREFIX},2,plain\n'
    )
    assert column(read_log(spark, tmp_path / "log.csv"), "extra") == [
        'two\nlines, "ü"',
        "plain",
    ]


def test_read_log_rejects_missing_key_columns(spark, tmp_path):
    (tmp_path / "log.csv").write_text("srch_id,price_usd\n1,2\n")
    with pytest.raises(ValueError, match="prop_id"):
        read_log(spark, tmp_path / "log.csv")


def test_parse_lines_classifies_each_line(spark):
    # Synthetic lines, most of them intentionally invalid.
    expected = {
        HEADER: ("skipped", None),
        "\r": ("skipped", None),
        f'{ROW_PREFIX}, 1e2 ,"a, ""b"""\r': ("accepted", None),
        f"{ROW_PREFIX},-INF,": ("accepted", None),
        f'{ROW_PREFIX},1,"' + 'long ""text"", ' * 20_000 + '"': ("accepted", None),
        f"{ROW_PREFIX},1": ("malformed", None),
        f'{ROW_PREFIX},1,"open': ("malformed", None),
        f'{ROW_PREFIX},"1"2,x': ("malformed", None),
        f"{ROW_PREFIX},1e999,x": ("bad_value", "price_usd"),
        f"{ROW_PREFIX},1f,x": ("bad_value", "price_usd"),
        f"{2**63}{ROW_PREFIX[1:]},1,x": ("bad_value", "srch_id"),
        "1,NULL,3,2025-01-31 10:00:00,1,x": ("bad_value", "prop_id"),
        "1,2,3,2025-02-29 10:00:00,1,x": ("bad_value", "date_time"),
        "1,2,3,2025-02-28 24:00:00,1,x": ("bad_value", "date_time"),
        "1,2,3,2025-02-28 23:59:60,1,x": ("bad_value", "date_time"),
    }
    lines_df = made_up.make_dataframe(
        spark,
        made_up.csv_files_to_line_rows({"a.csv": list(expected)}),
        CSV_LINES_SCHEMA,
    )
    parsed_rows = parse_lines(lines_df).collect()
    assert {
        row.line_text: (row.outcome, row.bad_column) for row in parsed_rows
    } == expected


def test_published_output_is_kept_on_failure_and_archived_on_rerun(spark, tmp_path):
    def publish(name):
        with publishing(spark, str(tmp_path)) as staging_dir:
            Path(staging_dir, name).mkdir(parents=True)
            assert name != "failed"

    publish("first")
    with pytest.raises(AssertionError):
        publish("failed")
    assert (tmp_path / "current/first").exists()
    publish("second")
    assert {path.name for path in tmp_path.rglob("*")} == {
        "current",
        "second",
        "_earlier",
        "0000000001",
        "first",
    }


def test_failed_write_does_not_commit_new_version(spark, tmp_path):
    store = VersionStore(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.latest()
    with store.writing() as first_dir:
        Path(first_dir).mkdir()
    with pytest.raises(RuntimeError), store.writing() as second_dir:
        Path(second_dir).mkdir()
        raise RuntimeError("stopped halfway")
    assert store.committed() == {1: first_dir}


def test_retire_deletes_only_versions_written_by_current_run(spark, tmp_path):
    previous_store = VersionStore(spark, tmp_path)
    current_store = VersionStore(spark, tmp_path)
    version_dirs = []
    for store in (previous_store, current_store, current_store):
        with store.writing() as version_dir:
            version_dirs.append(Path(version_dir))
            version_dirs[-1].mkdir()
    current_store.retire(before=3)
    assert list(current_store.committed()) == [1, 3]
    assert [version_dir.exists() for version_dir in version_dirs] == [True, False, True]


def test_staging_and_checkpoints_use_configured_checkpoint_dir(
    spark, settings, tmp_path
):
    with settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings({"spark.checkpoint.dir": str(tmp_path)}):
            assert (
                stage(spark.range(3)).count() == checkpoint(spark.range(3)).count() == 3
            )
    (app_dir,) = tmp_path.iterdir()
    assert {path.name.split("-")[0] for path in app_dir.iterdir()} == {
        "rdd",
        "stayrank",
    }


def test_small_table_is_staged_as_single_file_without_aqe_coalescing(spark, settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        staged_df = stage(spark.range(1000).groupBy("id").count())
    assert (staged_df.count(), len(staged_df.inputFiles())) == (1000, 1)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "trial")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, settings, sample_dir):
    with settings({"spark.sql.maxMetadataStringLength": 1000}):
        plan = (
            aggregate_destination_revenue(read_labelled_log(spark, sample_dir))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "EqualTo(booking_bool,1)" in plan
    assert (
        "struct<srch_destination_id:bigint,gross_bookings_usd:double,booking_bool:int>"
        in plan
    )
