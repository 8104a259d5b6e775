"""Output folders with atomic commits across tables.

Overwriting files in place exposes partial writes and loses the old data if the run fails. Instead,
a run writes plain Parquet or JSON to new folders, then commits by creating a small manifest that
lists the folders making up each table:

    <output>/<table>/release=<id>/[<column>=<value>/]part-*
    <output>/_releases/<number>.json

Unchanged partitions keep referencing their existing folders. Superseded data and uncommitted writes
from failed runs are moved to `<output>/_archive`. Between runs, `<output>/<table>` therefore holds
exactly the current rows, even for readers that ignore the manifests. Nothing is ever deleted. An
output folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fibregrade.sources import files
from fibregrade.sources.scratch import scratch_folder

# Reduces rows to one per key. Must give the same result in a single pass or incrementally.
Merge = Callable[[DataFrame], DataFrame]

RELEASES, ARCHIVE = "_releases", "_archive"

# A partition is compacted into one folder once appends bring it to this many.
MAX_FOLDERS = 24
# Broadcast threshold for a delivery's keys, including a per-row overhead.
BROADCAST_KEY_BYTES = 16 << 20
_KEY_OVERHEAD = 48
_NUMBER_BYTES = 8

_WHOLE_TABLE = ""
_KEPT_RELEASES = 2
_RECEIPTS = "_delivered"
_LAST_DELIVERY = "last_delivery"


@dataclass
class Release:
    """A consistent snapshot of an output folder.

    `marks` tracks job progress, such as the last batch applied. It is committed atomically with
    the tables, so duplicate deliveries can be detected.
    """

    output: OutputFolder
    number: int
    tables: dict[str, dict]
    marks: dict[str, int | str]

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def partitions(self, table: str) -> set[str]:
        """Return the table's partition values as strings."""
        return {_parse_partition_value(folder) for folder in self._folders(table)}

    def paths(self, table: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return the table's data paths, optionally limited to the given partitions."""
        return [
            f"{self.output.path}/{table}/{folder}"
            for folder in self._folders(table)
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or selected partitions, using the schema it was written with."""
        if table not in self:
            raise LookupError(f"{self.output.path} has no published table {table!r}")
        return self._load(table, self.paths(table, partitions))

    def read_like(
        self, table: str, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of `rows` if it is missing."""
        return (
            self.read(table, partitions) if table in self else self._empty(rows.schema)
        )

    def _load(self, table: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[table]["schema"])
        if not paths:
            return self._empty(schema)
        reader = self.output.spark.read.format(self.tables[table]["format"]).schema(
            schema
        )
        return reader.load(paths, basePath=f"{self.output.path}/{table}").select(
            *schema.names
        )

    def _empty(self, schema: StructType) -> DataFrame:
        null_columns = [
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self.output.spark.range(0).select(*null_columns).limit(0)

    def _folders(self, table: str) -> list[str]:
        return self.tables[table]["folders"] if table in self else []


@dataclass
class Draft(Release):
    """An uncommitted release with read-your-writes semantics.

    Partition columns must contain non-null dates or integers.
    """

    written: dict[str, set[str]] = field(default_factory=dict)

    def replace(
        self, table: str, rows: DataFrame, fmt: str = "parquet", **options: str
    ) -> None:
        """Overwrite the table with `rows`."""
        self._record(table, rows, [self._write(table, rows, fmt, **options)], fmt)

    def append(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        merge: Merge | None = None,
    ) -> DataFrame:
        """Append `rows` to the table and return them read back from storage.

        Partitions that reach `MAX_FOLDERS` are compacted, applying `merge` if provided.
        """
        new_folders = self._write_partitions(
            table, _rebalance(rows, partition_by), partition_by
        )
        self._record(table, rows, self._folders(table) + new_folders)

        folder_counts = Counter(map(_parse_partition_value, self._folders(table)))
        if to_compact := {
            partition for partition, n in folder_counts.items() if n >= MAX_FOLDERS
        }:
            existing_df = self.read(table, to_compact)
            compacted_df = _rebalance(
                merge(existing_df) if merge else existing_df, partition_by
            )
            self._rewrite(table, compacted_df, partition_by, to_compact)
        return self._load(
            table, [f"{self.output.path}/{table}/{folder}" for folder in new_folders]
        )

    def append_missing(
        self, table: str, rows: DataFrame, partition_by: str, *keys: str
    ) -> DataFrame:
        """Insert one row per key not already in its partition and return the inserted rows."""
        new_df = rows.dropDuplicates(list(keys))
        if table in self:
            _, candidates_df, _ = self._split(table, rows, partition_by, keys)
            new_df = new_df.join(candidates_df, list(keys), "left_anti").select(
                *rows.columns
            )
        return self.append(table, new_df, partition_by)

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str,
        to_clear: Collection[str] = (),
    ) -> None:
        """Overwrite the partitions present in `rows` and drop any others listed in `to_clear`."""
        self._rewrite(table, _rebalance(rows, partition_by), partition_by, to_clear)

    def upsert(
        self,
        table: str,
        updates: DataFrame,
        partition_by: str,
        keys: Sequence[str],
        merge: Merge,
    ) -> set[str]:
        """Merge `updates` into the table on non-null `keys` and return the affected partitions.

        Other partitions are not read. In partitions with few updates, unchanged rows are rewritten
        without a shuffle.
        """
        if table not in self:
            self.replace_partitions(table, merge(updates), partition_by)
            return self.partitions(table)
        affected, candidates_df, unmatched_df = self._split(
            table, updates, partition_by, keys
        )
        merged_df = _rebalance(merge(candidates_df.unionByName(updates)), partition_by)
        self._rewrite(
            table, merged_df.unionByName(unmatched_df), partition_by, affected
        )
        return affected

    def _split(
        self, table: str, delivery: DataFrame, partition_by: str, keys: Sequence[str]
    ) -> tuple[set[str], DataFrame, DataFrame]:
        """Return the affected partitions, their rows that may match `delivery`, and the rest.

        Join keys are broadcast for as many partitions as fit the threshold, smallest key size first
        (e.g. dates that only receive late rows). In the remaining affected partitions, every
        existing row is treated as a candidate match.
        """
        partition_col = F.col(partition_by).cast("string")
        varlen_keys = [
            key
            for key, dtype in delivery.select(*keys).dtypes
            if dtype in ("string", "binary")
        ]
        fixed_bytes = _KEY_OVERHEAD + _NUMBER_BYTES * (len(keys) - len(varlen_keys))
        size = F.sum(F.octet_length(F.concat_ws("", *varlen_keys)) + fixed_bytes).alias(
            "size"
        )
        key_sizes = sorted(
            delivery.groupBy(partition_by)
            .agg(size)
            .select("size", partition_col)
            .collect()
        )
        running_totals = accumulate(size for size, _ in key_sizes)
        broadcastable = {
            name
            for (_, name), total in zip(key_sizes, running_totals)
            if total <= BROADCAST_KEY_BYTES
        }
        affected = {name for _, name in key_sizes}

        existing_df = self.read(table, broadcastable)
        keys_df = delivery.filter(partition_col.isin(broadcastable)).select(*keys)
        matched_df, unmatched_df = (
            existing_df.join(F.broadcast(keys_df), [*keys], how)
            for how in ("semi", "anti")
        )
        return (
            affected,
            self.read(table, affected - broadcastable).unionByName(matched_df),
            unmatched_df,
        )

    def _rewrite(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None,
        to_clear: Collection[str],
    ) -> None:
        new_folders = self._write_partitions(table, rows, partition_by)
        replaced = {*to_clear, *map(_parse_partition_value, new_folders)}
        retained_folders = [
            folder
            for folder in self._folders(table)
            if _parse_partition_value(folder) not in replaced
        ]
        self._record(table, rows, retained_folders + new_folders)

    def _write(
        self, table: str, rows: DataFrame, fmt: str = "parquet", **options: str
    ) -> str:
        folder = f"release={self.number}_{uuid4().hex[:12]}"
        self.written.setdefault(table, set()).add(folder)
        rows.write.save(f"{self.output.path}/{table}/{folder}", format=fmt, **options)
        return folder

    def _write_partitions(
        self, table: str, rows: DataFrame, partition_by: str | None
    ) -> list[str]:
        if not partition_by:
            return [self._write(table, rows)]
        folder = self._write(table, rows, partitionBy=partition_by)
        names = files.list_names(
            self.output.spark, f"{self.output.path}/{table}/{folder}"
        )
        return [f"{folder}/{name}" for name in names]

    def _record(
        self, table: str, rows: DataFrame, folders: list[str], fmt: str = "parquet"
    ) -> None:
        self.tables[table] = {
            "format": fmt,
            "schema": rows.schema.jsonValue(),
            "folders": folders,
        }


@dataclass(frozen=True)
class OutputFolder:
    """The root folder of a job's output tables."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> OutputFolder:
        """Create a temporary output that lasts until its scratch scope or the application ends."""
        return cls(spark, scratch_folder(spark, "output"))

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> OutputFolder:
        """Return the output at `path`, or a temporary output if no path is given."""
        return cls(spark, path) if path else cls.scratch(spark)

    def current(self) -> Release:
        """Return the latest published release, or an empty release if none exists."""
        manifest_path = files.last_match(self.spark, f"{self.path}/{RELEASES}/*.json")
        if manifest_path is None:
            return Release(self, 0, {}, {})
        return Release(self, **json.loads(files.read_text(self.spark, manifest_path)))

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table from the current release."""
        return self.current().read(table, partitions)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft of the next release and commit it only if the block succeeds."""
        current = self.current()
        draft = Draft(self, current.number + 1, current.tables, current.marks)
        try:
            yield draft
            if self.current().number >= draft.number:
                raise FileExistsError(
                    f"another run has published to {self.path} meanwhile"
                )
            manifest = {
                "number": draft.number,
                "tables": draft.tables,
                "marks": draft.marks,
            }
            path = f"{self.path}/{RELEASES}/{draft.number:010d}.json"
            files.create_text(self.spark, path, json.dumps(manifest))
        finally:
            self._archive_unused(draft)

    def publish_once(
        self, name: str, write_fn: Callable[[Draft], None], sequence: int
    ) -> bool:
        """Run `write_fn` and publish, unless the marker `name` has already reached `sequence`."""
        if self.current().marks.get(name, -1) >= sequence:
            return False
        with self.publish() as draft:
            write_fn(draft)
            draft.marks[name] = sequence
        return True

    def publish_delivery(self, name: str, write_fn: Callable[[Draft], None]) -> bool:
        """Run `write_fn` and publish, unless a delivery with this name was already published.

        The manifest records only the last delivery, which keeps its size bounded. Earlier
        deliveries are each tracked by a receipt file.
        """

        def get_receipt_path(delivery: str) -> str:
            return f"{self.path}/{_RECEIPTS}/{sha256(delivery.encode()).hexdigest()}"

        last_delivery = self.current().marks.get(_LAST_DELIVERY)
        if last_delivery is not None and not files.exists(
            self.spark, get_receipt_path(last_delivery)
        ):
            files.create_text(
                self.spark, get_receipt_path(last_delivery), last_delivery
            )
        if files.exists(self.spark, get_receipt_path(name)):
            return False
        with self.publish() as draft:
            write_fn(draft)
            draft.marks[_LAST_DELIVERY] = name
        return True

    def _archive_unused(self, draft: Draft) -> None:
        """Archive old manifests and unreferenced folders in the tables the draft wrote to.

        This also cleans up after runs that were killed before reaching this step.
        """
        current = self.current()
        old_releases = files.list_names(self.spark, f"{self.path}/{RELEASES}")[
            :-_KEPT_RELEASES
        ]
        unused = [f"{RELEASES}/{name}" for name in old_releases]
        for table, draft_folders in draft.written.items():
            in_use = set(current._folders(table))
            for name in files.list_names(self.spark, f"{self.path}/{table}"):
                match = re.fullmatch(r"release=(\d+)_[0-9a-f]{12}", name)
                is_finished = name in draft_folders or (
                    match and int(match[1]) <= current.number
                )
                if is_finished and name not in in_use:
                    children = files.list_names(
                        self.spark, f"{self.path}/{table}/{name}"
                    )
                    child_paths = {f"{name}/{child}" for child in children}
                    unreferenced = (
                        child_paths - in_use if child_paths & in_use else {name}
                    )
                    unused += [f"{table}/{folder}" for folder in unreferenced]
        archive_path = f"{self.path}/{ARCHIVE}/{draft.number:010d}_{uuid4().hex[:12]}"
        for name in unused:
            files.move(self.spark, f"{self.path}/{name}", f"{archive_path}/{name}")


def partition_values(rows: DataFrame, partition_by: str) -> set[str]:
    """Collect the distinct partition values: a few dates or buckets, regardless of row count."""
    values_df = (
        rows.select(partition_by).distinct().select(F.col(partition_by).cast("string"))
    )
    return {value for (value,) in values_df.collect()}


def _rebalance(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance so a small partition produces one file and a large one is split across tasks."""
    return rows.hint("rebalance", partition_by) if partition_by else rows


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2] if "/" in folder else _WHOLE_TABLE
