"""A deterministic, sharded WARC writer and the matching reader.

The output depends only on the input pages, not on partitioning, core count or task retries. Records are
range-partitioned and sorted by page id, with shard boundaries taken from a hash-based sample of the ids.
Each shard rolls over to a new file before exceeding a compressed size limit. Files are renamed into place
only when complete, and the archive exists only once its manifest is committed; readers ignore unlisted files.

Tasks access the output directory through PyArrow, so it must be on a shared mount, HDFS or an object store.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayrank.llm.batches import SLICE_BYTES, configure_text_tasks, slice_texts
from stayrank.llm.warc_records import (
    build_warcinfo_member,
    build_page_member,
    read_pages,
)
from stayrank.operators.joins import broadcast_if_small
from stayrank.sources.storage import Workspace, list_names, qualify_path

MANIFEST_SCHEMA = "file_name string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORD_SCHEMA = (
    "file_name string, page_id long, url string, date string, record_id string, record_type string, refers_to long,"
    " refers_to_record string, payload_bytes long, payload_digest string, payload binary"
)

_HEADER_BYTES = 600
_SAMPLES_PER_SHARD = 16
_MIN_SHARD_BYTES = 8 << 20
_MAX_SHARDS = 20_000


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", directory), safe=":/@")
    )


def _find_revisit_originals(
    index_df: DataFrame, min_revisit_bytes: int, workspace: Workspace
) -> DataFrame:
    """Map the (page id, digest) of each revisit record to the original page that stores the payload."""
    eligible_df = index_df.where(f"page_id IS NOT NULL AND size >= {min_revisit_bytes}")
    duplicates_df = workspace.stage(
        eligible_df.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url", "date")).alias("original"),
            F.max("page_id").alias("last_id"),
        )
        .where("original.page_id < last_id")
    )
    revisits_df = (
        eligible_df.select("page_id", "digest")
        .join(duplicates_df, "digest")
        .where("page_id > original.page_id")
    )
    revisits_df = workspace.stage(
        revisits_df.select("page_id", "digest", "original").distinct()
    )
    n_bytes = revisits_df.selectExpr(
        "coalesce(sum(128 + coalesce(octet_length(original.url), 0)), 0)"
    ).first()[0]
    return broadcast_if_small(revisits_df, n_bytes // 8)


def _compute_shard_boundaries(
    index_df: DataFrame, shard_bytes: int | None
) -> np.ndarray:
    """Return page ids that split the records into shards of similar size, using a size-weighted hash sample."""
    total_bytes = index_df.selectExpr(
        f"coalesce(sum(size + {_HEADER_BYTES}), 0)"
    ).first()[0]
    if shard_bytes is None:
        shard_bytes = max(
            _MIN_SHARD_BYTES, (total_bytes * _MIN_SHARD_BYTES / 16) ** 0.5
        )
    bytes_per_sample = max(shard_bytes, total_bytes / _MAX_SHARDS) / _SAMPLES_PER_SHARD
    # Weight each page by its size in sampling intervals, rounded up or down based on the hash of its id.
    weight = f"floor((size + {_HEADER_BYTES}) / {bytes_per_sample}D + shiftrightunsigned(xxhash64(page_id), 11) / {2**53}D)"
    sample = (
        index_df.selectExpr("page_id", f"{weight} AS weight")
        .where("page_id IS NOT NULL AND weight > 0")
        .toArrow()
    )
    page_ids = np.sort(
        np.repeat(sample["page_id"].to_numpy(), sample["weight"].to_numpy())
    )
    return np.unique(page_ids[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD])


def _assign_rolling_files(
    records: Iterable[tuple], max_file_bytes: int
) -> Iterator[tuple[str, int | None, bytes]]:
    """Assign a file name to each (shard, page id, member). Only single-record files can exceed the size limit."""
    for shard, shard_records in groupby(records, itemgetter(0)):
        file_index, file_name, file_bytes = 0, None, 0
        for _, page_id, member in shard_records:
            if file_name is None or file_bytes + len(member) > max_file_bytes:
                file_name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
                file_index = file_index + 1
                file_bytes = len(build_warcinfo_member(file_name))
            file_bytes += len(member)
            yield file_name, page_id, member


def _write_file_atomically(
    directory: str, file_name: str, records: Iterable[tuple]
) -> dict:
    """Write to a temporary path unique to this attempt, then rename. Retries are idempotent."""
    filesystem, root = _resolve_filesystem(directory)
    filesystem.create_dir(root)
    temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}.open"
    warcinfo = build_warcinfo_member(file_name)
    checksum = hashlib.sha256(warcinfo)
    entry = {"file_name": file_name, "records": 0, "bytes": len(warcinfo)}
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        output.write(warcinfo)
        for _, page_id, member in records:
            output.write(member)
            checksum.update(member)
            entry.setdefault("first_page_id", page_id)
            entry.update(
                records=entry["records"] + 1,
                bytes=entry["bytes"] + len(member),
                last_page_id=page_id,
            )
    filesystem.move(temp_path, f"{root}/{file_name}")
    return {**entry, "sha256": checksum.hexdigest()}


def write_archive(
    pages_df: DataFrame,
    path: str,
    fetched_at: str | None = None,
    max_file_bytes: int = 256 << 20,
    shard_bytes: int | None = None,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one record per row of ``pages_df`` (page_id, url, html) to ``path`` and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    is written as a response and the others as revisits of it. ``fetched_at`` names a timestamp column;
    if it is omitted or the value is null, the record date is the Unix epoch. ``shard_bytes`` is the target
    uncompressed size per task; by default, it and the shard count grow with the square root of the input size.

    Null html is written as an empty payload, and a null or empty URL as ``about:blank``. Pages with a null
    id sort first and are always responses. Duplicate rows produce duplicate records, empty input produces an
    empty manifest, and extra columns are ignored. Nothing is overwritten: ``path`` must be new or empty.
    """
    spark = pages_df.sparkSession
    configure_text_tasks(spark)
    directory = qualify_path(spark, path)
    if list_names(spark, directory):
        raise FileExistsError(f"{directory} is not empty")
    date = F.lit(None).cast("string")
    if fetched_at:
        timestamp = pages_df[fetched_at]
        if dict(pages_df.dtypes)[fetched_at] == "timestamp":
            timestamp = F.convert_timezone(None, F.lit("UTC"), timestamp)
        date = F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        date.alias("date"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    manifest_schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    with Workspace(spark) as workspace:
        index_df = workspace.stage(
            records_df.withColumn("size", F.length("payload").cast("long")).drop(
                "payload"
            )
        )
        boundaries = _compute_shard_boundaries(index_df, shard_bytes)

        def compress_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_texts(batch["payload"]):
                    page_ids = batch["page_id"][row_slice]
                    shards = np.searchsorted(
                        boundaries, page_ids.fill_null(-(2**63)).to_numpy()
                    )
                    members = pa.array(
                        [
                            build_page_member(**page)
                            for page in batch[row_slice].to_pylist()
                        ],
                        pa.binary(),
                    )
                    yield pa.record_batch(
                        [shards, page_ids, members], ["shard", "page_id", "member"]
                    )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for file_name, file_records in groupby(
                _assign_rolling_files(records, max_file_bytes), itemgetter(0)
            ):
                yield pa.RecordBatch.from_pylist(
                    [_write_file_atomically(directory, file_name, file_records)],
                    manifest_schema,
                )

        (
            records_df.join(
                _find_revisit_originals(index_df, min_revisit_bytes, workspace),
                ["page_id", "digest"],
                "left",
            )
            .drop("digest")
            .mapInArrow(compress_records, "shard long, page_id long, member binary")
            .repartitionById(len(boundaries) + 1, F.col("shard").cast("int"))
            .sortWithinPartitions("shard", "page_id", "member")
            .mapInArrow(write_partition, MANIFEST_SCHEMA)
            .write.parquet(f"{directory}/manifest")
        )
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per committed file, with its size, checksum and page id range."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Stream all page records from the files in the manifest, validating digests and record counts.

    Revisit records have the size and digest of the full payload, but a null ``payload``.
    """
    configure_text_tasks(spark)
    directory = qualify_path(spark, path)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_file(entry: dict) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(directory)
        buffer, buffered_bytes, n_records = [], 0, 0
        with filesystem.open_input_stream(
            f"{root}/{entry['file_name']}", compression=None
        ) as source:
            for n_records, page in enumerate(read_pages(source), 1):
                buffer.append({"file_name": entry["file_name"], **page})
                buffered_bytes += _HEADER_BYTES + page["payload_bytes"]
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        if n_records != entry["records"]:
            raise ValueError(
                f"{entry['file_name']} holds {n_records} records, not {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(buffer, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry)

    manifest_df = read_manifest(spark, directory)
    return manifest_df.repartition(
        min(max(manifest_df.count(), 1), _MAX_SHARDS)
    ).mapInArrow(read_partition, RECORD_SCHEMA)
