"""Exactly-once ingestion of CSV exports as they arrive, with one ledger entry per file."""

from pyspark.sql import DataFrame, SparkSession

from stayrank.functions.expressions import with_expressions, to_aliased_columns
from stayrank.session import create_small_dataframe
from stayrank.sources.csv_exports import (
    build_file_ledger,
    parse_lines,
    write_parsed_lines,
    read_parsed_lines,
)
from stayrank.sources.lines import read_lines
from stayrank.sources.storage import VersionStore
from stayrank.streaming.streams import consume, escape_glob

_LEDGER_SCHEMA = (
    "file_name string, n_accepted bigint, n_rejected bigint, n_searches bigint, n_bookings bigint,"
    " first_search_at timestamp_ntz, last_search_at timestamp_ntz, loads array<bigint>"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class ExportLoader:
    """Loads CSV exports into one directory. Each load commits its accepted rows, quarantined rows and ledger atomically."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._folder = spark, base_dir
        self._loads = VersionStore(spark, f"{base_dir}/loads")

    def ledger(self) -> DataFrame:
        """Return the ledger, with one row per loaded file."""
        return self._ledger_with_loads().drop("loads")

    def _ledger_with_loads(self) -> DataFrame:
        """Return the ledger with the ids of the loads containing each file's lines. Every load stores a full copy."""
        if not self._loads.committed():
            return create_small_dataframe(self._spark, [], _LEDGER_SCHEMA)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            f"{self._loads.latest()}/ledger"
        )

    def lines(self) -> DataFrame:
        """Return all loaded lines, for use with ``csv_exports.select_accepted`` or ``csv_exports.select_quarantined``."""
        return read_parsed_lines(
            self._spark,
            *(f"{load_dir}/lines" for load_dir in self._loads.committed().values()),
        )

    def load(self, lines_df: DataFrame) -> None:
        """Load the lines of complete files. For a previously loaded file, skip known lines and quarantine new ones as late."""
        ledger_df = self._ledger_with_loads()
        committed_loads = self._loads.committed()
        parsed_df = parse_lines(lines_df.join(ledger_df, "file_name", "left_anti"))
        load_ids_df = (
            ledger_df.join(lines_df.select("file_name").distinct(), "file_name")
            .selectExpr("explode(loads)")
            .distinct()
        )
        if overlapping_loads := committed_loads and load_ids_df.collect():
            existing_df = read_parsed_lines(
                self._spark,
                *(
                    f"{committed_loads[load_id]}/lines"
                    for (load_id,) in overlapping_loads
                ),
            )
            late_df = lines_df.join(ledger_df, "file_name", "left_semi").join(
                existing_df, ["file_name", "line_no"], "left_anti"
            )
            parsed_df = parsed_df.unionByName(
                with_expressions(late_df, {"outcome": "'late'"}),
                allowMissingColumns=True,
            )
        load_id = max(committed_loads, default=0) + 1
        with self._loads.writing(load_id) as load_dir:
            write_parsed_lines(parsed_df, f"{load_dir}/lines")
            new_entries_df = with_expressions(
                build_file_ledger(read_parsed_lines(self._spark, f"{load_dir}/lines")),
                {"loads": f"array({load_id}L)"},
            )
            agg_exprs = {
                name: f"{'sum' if name.startswith('n_') else 'max'}({name})"
                for name in ledger_df.columns[1:]
            }
            agg_exprs["loads"] = "flatten(collect_list(loads))"
            ledger_df.union(new_entries_df).groupBy("file_name").agg(
                *to_aliased_columns(agg_exprs)
            ).write.parquet(f"{load_dir}/ledger")

    def follow_lines(self, lines_df: DataFrame, every: str | None = None) -> None:
        """Load a stream of numbered lines. Each file must arrive within a single micro-batch."""
        consume(lines_df, self.load, self._folder, every)

    def follow_folder(
        self, landing_dir: str, files_per_batch: int = 1000, every: str | None = None
    ) -> None:
        """Load CSV files as they arrive in ``landing_dir``.

        The stream contains only file paths; the file contents are read in parallel splits.
        """

        def load_files(batch_df: DataFrame) -> None:
            # Deduplicate paths: Spark lists a batch's files twice when a file name contains a glob character.
            if paths := {escape_glob(row.path) for row in batch_df.collect()}:
                self.load(read_lines(self._spark, sorted(paths)))

        reader = self._spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        file_stream = reader.option("maxFilesPerTrigger", files_per_batch).load(
            str(landing_dir)
        )
        consume(file_stream.select("path"), load_files, self._folder, every)
