"""Durable, versioned output tables on a plain file system."""

import json
import uuid
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from metercast.functions.numbers import floor_div
from metercast.sources import folders
from metercast.sources.literals import empty_frame

# Size-tiered compaction: number of directories in a tier merged into one in the next tier.
MERGE_WIDTH = 8


@dataclass
class Table:
    """A table with one Parquet directory per write and versioned manifests listing the active ones.

    A write is committed once Spark adds its ``_SUCCESS`` marker, and nothing is ever deleted. Writes
    are idempotent per token, such as a micro-batch ID. Concurrent writers are not supported.
    Earlier writes are never listed, and compaction keeps a million appends under fifty active parts.

    Attributes:
        schema: DDL schema string. If omitted, the table must be written before it can be read.
        keys: Optional upsert keys. An appended row supersedes earlier rows with the same keys.
        partition_by: Columns to partition each write by.
        period: Range partitioning as (integer column, values per partition), e.g. on a day column.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    period: tuple[str, int] | None = None

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append rows unless this token is already committed, then compact any full tiers."""
        if not self.has(token):
            self._write(df, "writes", token or uuid.uuid4().hex, self._version["parts"])
        while self.schema and len(parts := self._version["parts"]) >= MERGE_WIDTH:
            if (tier := parts[-MERGE_WIDTH][1]) != parts[-1][1]:
                break
            merged = self._merged(self.current_folders()[-MERGE_WIDTH:])
            self._write(
                merged, "merges", self._version["token"], parts[:-MERGE_WIDTH], tier + 1
            )

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Overwrite the table with ``df`` unless this token is already committed."""
        if not self.has(token):
            self._write(df, "writes", token or uuid.uuid4().hex, [])

    def compact(self) -> None:
        """Compact the table into one directory, preserving its rows and tokens."""
        if len(self.current_folders()) > 1:
            self._write(self.read(), "merges", self._version["token"], [])

    def has(self, token: str | None) -> bool:
        """Return whether a write with this token has been committed."""
        return bool(token and self._folders_of(token))

    def n_writes(self) -> int:
        """Return the number of committed writes."""
        return self._version["n_writes"]

    def recent_tokens(self) -> Iterator[str]:
        """Lazily iterate over the tokens of committed writes, newest first."""
        return (
            token
            for token, _ in groupby(manifest["token"] for manifest in self._versions())
        )

    def current_folders(self) -> list[str]:
        """Return the active data directories, for readers that don't use this class."""
        return [f"{self.path}/{part_path}" for part_path, _ in self._version["parts"]]

    def read(self, periods: Container[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        locations = self.current_folders()
        if periods is not None:
            locations = folders.partitions(self.spark, locations, "period", periods)
        return self._merged(locations)

    def stream(self) -> DataFrame:
        """Stream the written rows. A write that failed during commit may produce duplicates."""
        return self.spark.readStream.schema(self.schema).parquet(
            f"{self.path}/writes/*/*"
        )

    def read_write(self, *tokens: str) -> DataFrame:
        """Read the rows written under the given tokens."""
        return self._load(
            [path for token in tokens for path in self._folders_of(token)], self.schema
        )

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names if self.schema else ["*"]

    @cached_property
    def _n_versions(self) -> int:
        return folders.count_numbered_entries(self.spark, f"{self.path}/versions")

    @cached_property
    def _version(self) -> dict:
        return next(self._versions(), {"n_writes": 0, "parts": []})

    def _versions(self) -> Iterator[dict]:
        for version in range(self._n_versions, 0, -1):
            manifest = json.loads(
                folders.read_text(self.spark, f"{self.path}/versions/{version}")
            )
            if folders.is_complete(
                self.spark, f"{self.path}/{manifest['parts'][-1][0]}"
            ):
                yield manifest

    def _folders_of(self, token: str) -> list[str]:
        return folders.list_complete_children(self.spark, f"{self.path}/writes/{token}")

    def _merged(self, locations: list[str]) -> DataFrame:
        if not self.keys or len(locations) < 2:
            return self._load(locations, self.schema)
        grouped = self._load(locations, f"{self.schema}, write_no int").groupBy(
            *self.keys
        )
        latest_values = (
            max_by(c, "write_no").alias(c) for c in self._columns if c not in self.keys
        )
        return grouped.agg(*latest_values).select(*self._columns)

    def _write(
        self, df: DataFrame, kind: str, token: str, kept: list, size: int = 0
    ) -> None:
        version = self._n_versions + 1
        n_writes = self.n_writes() + (kind == "writes")
        part_path = f"{kind}/{token}/{version}"
        df = df.select(*self._columns)
        manifest = {
            "token": token,
            "n_writes": n_writes,
            "parts": [*kept, [part_path, size]],
        }
        folders.create_text_file(
            self.spark, f"{self.path}/versions/{version}", json.dumps(manifest)
        )
        self._n_versions = version
        if self.keys:
            df = df.withColumn("write_no", lit(version))
        if self.period:
            df = df.withColumn("period", floor_div(*self.period)).hint(
                "rebalance", "period"
            )
            df = df.sortWithinPartitions("period", self.period[0])
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        partition_columns = ["period"] if self.period else list(self.partition_by)
        writer.parquet(f"{self.path}/{part_path}", partitionBy=partition_columns)
        self._version = manifest

    def _load(self, locations: list[str], schema: str) -> DataFrame:
        if not locations:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.option("recursiveFileLookup", bool(self.period))
        return reader.load(locations, "parquet", schema)
