"""The landing zone, where each batch (drop) is a directory of CSV files.

A feed arrives as a single file, ``<root>/<batch_id>/<feed>.csv``, or as multiple files, ``<root>/<batch_id>/<feed>/*``.
Files are ordered by name, unless prefixed with an arrival sequence number: ``17~part.csv``.
Special characters in names are percent-encoded.

Spark can't set output file names, so files it writes go under ``<root>/drop=.../feed=.../file=.../`` instead.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import BATCH_ID, LINEAGE_SCHEMA, Feed
from tallyhouse.session import new_scratch_path, distribute_library, create_local_df
from tallyhouse.sources import filesystem, large_csv
from tallyhouse.sources.csv_records import parse_files, parse_records

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_BYTES_PER_TASK = 128 * 2**20
_FILE_NAME_PATTERN = r"/(?:(-?\d+)~)?([^/]*)\z"
_PARTITIONED_PATH_PATTERN = r"\A.*/drop=([^/]+)/feed=([^/]+)/file=([^/]+)/[^/]+\z"


@dataclass(frozen=True)
class Landing:
    """Reads and writes CSV files in the landing zone.

    Files up to ``whole_file_bytes`` are each parsed by a single task. Larger files are split across tasks, with
    identical results.
    """

    spark: SparkSession
    root: str
    whole_file_bytes: int = 32 * 2**20

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new, empty landing zone in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "landing"))

    def deliver(self, files: DataFrame) -> Self:
        """Write each row (``file_id``, ``batch_id``, ``entity``, ``file_name``, ``content``) as a new landing file.

        Writes run on the executors. Each file is written atomically, and task retries are idempotent.
        """
        root = filesystem.qualify_path(self.spark, self.root)
        if root.startswith("file:"):
            distribute_library(self.spark)
            filesystem.make_dir(self.spark, root)
            files.foreachPartition(
                partial(_write_to_mount, Path(root.removeprefix("file:")))
            )
        else:
            _write_through_spark(root, files)
        return self

    def has(self, feed: Feed, batch_id: str | None = None) -> bool:
        return bool(filesystem.glob_paths(self.spark, self._pattern(feed, batch_id)))

    def read(self, feed: Feed, batch_id: str | None = None) -> DataFrame:
        """Read a feed's records and lineage for one batch or all batches. The result is empty if no files match."""
        paths = filesystem.glob_paths(self.spark, self._pattern(feed, batch_id))
        if not paths:
            return parse_files(
                create_local_df(self.spark, [], f"content string, {LINEAGE_SCHEMA}"),
                feed,
            )
        files = self.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True
        )
        total_bytes = sum(filesystem.size(self.spark, path) for path in paths)
        large_files = (
            self._large(files) if total_bytes > self.whole_file_bytes else None
        )
        return self._records(
            self._small(files), large_files, feed, total_bytes // _BYTES_PER_TASK
        )

    def watch(self, feed: Feed) -> DataFrame:
        """Stream new files for :meth:`records_of` as ``path`` and ``content``, which is null for large files."""
        files = self._file_stream(feed)
        return self._small(files).unionByName(
            self._large(files), allowMissingColumns=True
        )

    def records_of(self, batch_df: DataFrame, feed: Feed) -> DataFrame:
        """Parse a micro-batch of files from :meth:`watch` into records."""
        return self._records(
            batch_df.filter("content IS NOT NULL"),
            batch_df.filter("content IS NULL"),
            feed,
        )

    def read_stream(self, feed: Feed) -> DataFrame:
        """Stream a feed's records. Intended for small files, since no file is split across tasks."""
        records = parse_files(
            _with_lineage(_decode_contents(self._file_stream(feed)), feed), feed
        )
        return records.coalesce(self.spark.sparkContext.defaultParallelism)

    def _records(
        self,
        small_files: DataFrame,
        large_files: DataFrame | None,
        feed: Feed,
        num_tasks: int = 0,
    ) -> DataFrame:
        # Without coalescing, Spark runs a task and writes an output file per few dozen input files, however small.
        num_tasks = max(self.spark.sparkContext.defaultParallelism, num_tasks)
        records = parse_files(_with_lineage(small_files, feed), feed).coalesce(
            num_tasks
        )
        paths = (
            []
            if large_files is None
            else [
                filesystem.escape_glob(unquote(row.path))
                for row in large_files.collect()
            ]
        )
        if not paths:
            return records
        headers, large_records = large_csv.read_headers_and_records(
            small_files.sparkSession, paths
        )
        return records.unionByName(
            parse_records(_with_lineage(headers, feed), large_records, feed)
        )

    def _small(self, files: DataFrame) -> DataFrame:
        return _decode_contents(files.filter(F.col("length") <= self.whole_file_bytes))

    def _large(self, files: DataFrame) -> DataFrame:
        return _decode_contents(
            files.filter(F.col("length") > self.whole_file_bytes)
        ).select("path")

    def _file_stream(self, feed: Feed) -> DataFrame:
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        return reader.load(self._pattern(feed), recursiveFileLookup=True)

    def _pattern(self, feed: Feed, batch_id: str | None = None) -> str:
        batch_dir, partition_value = (
            ("*", "*")
            if batch_id is None
            else (_encode_path_segment(batch_id), _partition_value(batch_id))
        )
        return f"{self.root}/{{{batch_dir}/{feed.name},{batch_dir}/{feed.name}.csv,drop={partition_value}/feed={feed.name}}}"


def _decode_contents(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "_metadata.file_path AS path", "CAST(content AS string) AS content"
    )


def _with_lineage(df: DataFrame, feed: Feed) -> DataFrame:
    """Add lineage columns parsed from the ``path`` URI: batch ID, arrival sequence number and file name."""
    decoded_path = _decode_path_segment(F.col("path"))
    logical_path = _decode_path_segment(
        F.regexp_replace(decoded_path, _PARTITIONED_PATH_PATTERN, "/$1/$2/$3")
    )
    batch_dir = F.regexp_extract(
        "_place", rf"/([^/]+)/{feed.name}(?:\.csv|/[^/]+)\z", 1
    )
    return df.withColumn(
        "_place",
        F.when(decoded_path.rlike(_PARTITIONED_PATH_PATTERN), logical_path).otherwise(
            decoded_path
        ),
    ).select(
        *df.columns,
        _decode_path_segment(batch_dir).alias(BATCH_ID),
        F.zeroifnull(
            F.regexp_extract("_place", _FILE_NAME_PATTERN, 1).try_cast("bigint")
        ).alias("_file_id"),
        _decode_path_segment(F.regexp_extract("_place", _FILE_NAME_PATTERN, 2)).alias(
            "_source_file"
        ),
    )


def _encode_path_segment(name: str) -> str:
    """Percent-encode a name as one path segment, including a leading '_' or '.', which Spark treats as hidden."""
    segment = quote(name, safe=" +@()")
    return (
        f"%{ord(name[0]):02X}{segment[1:]}" if name.startswith(("_", ".")) else segment
    )


def _partition_value(name: str) -> str:
    """Encode a name as :func:`_write_through_spark` does, then apply Spark's partition value escaping."""
    return quote(quote(name, safe="*").replace("~", "%7E"))


def _decode_path_segment(segment: Column) -> Column:
    return F.coalesce(
        F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B"))), segment
    )


def _write_to_mount(root: Path, files: Iterable[Row]) -> None:
    """Write each file atomically to a shared mount.

    The content is plain text, so extensions other than ``.csv`` are escaped to stop readers from decompressing it.
    """
    if not root.is_dir():
        raise OSError(f"{root} is not shared with the executors.")
    for file in files:
        name = re.sub(
            r"\.(?!csv$)",
            "%2E",
            _encode_path_segment(file.file_name.rsplit("/", 1)[-1]),
        )
        target = (
            root
            / _encode_path_segment(file.batch_id)
            / _encode_path_segment(file.entity).replace(".", "%2E")
            / f"{file.file_id}~{name}"
        )
        target.parent.mkdir(parents=True, exist_ok=True)
        temp_path = target.with_name(f".{uuid.uuid4().hex}")
        temp_path.write_bytes(file.content.encode())
        temp_path.replace(target)


def _write_through_spark(root: str, files: DataFrame) -> None:
    """Write files as partitioned text output, for storage that is only accessible through Spark."""

    def percent_encode(column: Column | str) -> Column:
        return F.replace(F.url_encode(column), F.lit("+"), F.lit("%20"))

    file_name = F.concat_ws(
        "~", "file_id", percent_encode(F.substring_index("file_name", "/", -1))
    )
    output_df = files.select(
        percent_encode("batch_id"), percent_encode("entity"), file_name, "content"
    )
    output_df.toDF("drop", "feed", "file", "text").write.mode("append").partitionBy(
        "drop", "feed", "file"
    ).text(root)
