"""Reading text files in parallel while tracking each line's source file and line number."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.expressions import with_expressions, to_aliased_columns
from stayrank.operators.groups import Groups, add_running_totals
from stayrank.operators.joins import join_lookup
from stayrank.schema import CSV_LINES_SCHEMA
from stayrank.sources.storage import checkpoint, stage

# Estimated width of a split's lookup row. It is mostly the path, which file systems limit to a few thousand bytes.
_VALUES_PER_SPLIT = 512


def add_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add ``file_name``, ``line_no`` within the file and ``line_id`` across files in name order.

    ``scan_df`` must come directly from a file reader. Large files are read in splits, so a record's
    number is its position in its split plus the row counts of the preceding splits. The scan is
    materialized first because a second scan might be split differently.
    """
    split_keys = ["file_name", "_split"]
    records_df = stage(
        scan_df.selectExpr(
            "*",
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS _split",
            "monotonically_increasing_id() AS _place",
        )
    )
    splits_df = checkpoint(
        records_df.groupBy(*split_keys).agg(
            *to_aliased_columns({"n": "count(*)", "last": "max(_place)"})
        )
    )
    global_group = Groups.of(splits_df)
    file_groups = Groups.of(splits_df, ["file_name"])
    splits_df = add_running_totals(
        splits_df, global_group, split_keys, {"overall": "n"}
    )
    splits_df = add_running_totals(splits_df, file_groups, ["_split"], {"in_file": "n"})
    offsets_df = splits_df.selectExpr(
        *split_keys, "overall - last AS line_id", "in_file - last AS line_no"
    )
    line_number_exprs = {"line_id": "line_id + _place", "line_no": "line_no + _place"}
    records_df = join_lookup(
        records_df, offsets_df, split_keys, global_group.n_rows, _VALUES_PER_SPLIT
    )
    return with_expressions(records_df, line_number_exprs).drop("_split", "_place")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as a DataFrame of numbered lines; ``file_name`` is the file's full path."""
    scan_df = spark.read.text(paths, lineSep="\n")
    return (
        add_line_numbers(scan_df)
        .withColumnRenamed("value", "line_text")
        .select(*CSV_LINES_SCHEMA)
    )
