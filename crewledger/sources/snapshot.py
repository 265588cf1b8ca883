"""Immutable snapshots of tables, each table defined by its schema and Parquet paths."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, year

from crewledger.functions.columns import ColumnOrName, any_of
from crewledger.functions.dates import is_in_period
from crewledger.operators.joins import lookup, union_all
from crewledger.policy import Period
from crewledger.schema import ALL_TABLES
from crewledger.sources.files import SharedPath

Tables = Mapping[str, DataFrame]
RowFilter = Callable[[DataFrame], DataFrame]

# Partition column for month-partitioned tables. It is hidden from readers.
MONTH_PARTITION_COLUMN = "in_month"


class MissingTableError(KeyError):
    """Raised when a table required by a job is missing from its source."""


def schema_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


def month_label(day: ColumnOrName) -> Column:
    """Return the ``MONTH_PARTITION_COLUMN`` value for a date, such as 202604."""
    return year(day) * 100 + month(day)


@dataclass(frozen=True)
class Part:
    """An immutable data file or directory.

    ``supersedes`` is the upsert key: this part's rows replace all earlier rows with the same key.
    ``only`` is a SQL filter applied on read. ``base_path`` is set if the directory is partitioned,
    and ``by_month`` if it is partitioned by ``MONTH_PARTITION_COLUMN``. For an externally written
    directory, ``listing`` is the path of a text file listing the data files to read. ``rows`` and
    ``last_id`` hold the row count and maximum id, if recorded at write time.
    """

    path: str
    supersedes: str | None = None
    base_path: str | None = None
    rows: int | None = None
    last_id: int | None = None
    only: str | None = None
    by_month: bool = False
    listing: str | None = None

    def can_share_scan(self, other: Part) -> bool:
        layouts = {(part.base_path, part.by_month, part.only) for part in (self, other)}
        return len(layouts) == 1 and not (self.supersedes or other.supersedes)

    def paths(self, spark: SparkSession) -> list[str]:
        if not self.listing:
            return [self.path]
        files = SharedPath(spark, self.listing).read_text().splitlines()
        # Decode and escape the listed URIs, because the reader treats paths as glob patterns.
        return [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files]


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: column types by name, and parts in write order.

    If ``month_of`` is set, new parts are partitioned by the month of that column.
    """

    types: Mapping[str, str]
    parts: tuple[Part, ...] = ()
    month_of: str | None = None

    def read(
        self,
        spark: SparkSession,
        periods: Sequence[Period] | None = None,
        narrow: RowFilter = lambda df: df,
    ) -> DataFrame:
        """Read the table. Columns missing from a part are read as null.

        If ``periods`` is given, month partitions outside all of them may be pruned. ``narrow`` is
        applied before superseded rows are dropped, so it must filter only on the upsert key.
        """
        scan_groups: list[list[Part]] = []
        for part in self.parts:
            if scan_groups and part.can_share_scan(scan_groups[-1][0]):
                scan_groups[-1].append(part)
            else:
                scan_groups.append([part])
        if not scan_groups:
            return spark.read.schema(schema_ddl(self.types)).parquet().limit(0)

        layers = [self._scan(spark, parts, periods) for parts in scan_groups]
        keys = [parts[0].supersedes for parts in scan_groups]
        return (
            _drop_superseded_rows(layers, keys, narrow)
            if any(keys)
            else narrow(union_all(layers))
        )

    def _scan(
        self, spark: SparkSession, parts: list[Part], periods: Sequence[Period] | None
    ) -> DataFrame:
        first_part = parts[0]
        reader = spark.read.schema(schema_ddl(self.types))
        if first_part.base_path:
            reader = reader.option("basePath", first_part.base_path)
        df = reader.parquet(*(path for part in parts for path in part.paths(spark)))
        if first_part.by_month and periods is not None:
            date_ranges = ((lit(period.first), lit(period.last)) for period in periods)
            df = df.filter(
                any_of(
                    col(MONTH_PARTITION_COLUMN).between(*map(month_label, bounds))
                    for bounds in date_ranges
                )
            )
        if first_part.only:
            df = df.filter(first_part.only)
        return df.select(*self.types) if first_part.base_path else df


def _drop_superseded_rows(
    layers: list[DataFrame], keys: list[str | None], narrow: RowFilter
) -> DataFrame:
    """Union the layers, dropping rows whose key appears in a later upsert layer."""
    layers = [
        layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
    ]
    df = narrow(union_all(layers))
    # The oldest layer has nothing to supersede.
    keys = [None, *keys[1:]]
    for key in sorted(set(filter(None, keys))):
        upserts_df = union_all(
            layer
            for layer, layer_key in zip(layers, keys, strict=True)
            if layer_key == key
        )
        latest_df = (
            narrow(upserts_df).groupBy(key).agg(F.max("_layer").alias("_newest"))
        )
        df = (
            lookup(df, latest_df, key)
            .filter("_layer >= coalesce(_newest, 0)")
            .drop("_newest")
        )
    return df.drop("_layer")


class Snapshot(Tables):
    """A point-in-time mapping of table names to lazily loaded DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        stored: Mapping[str, StoredTable],
        is_delivery: bool = False,
    ) -> None:
        self.spark = spark
        self.stored = dict(stored)
        self._is_delivery = is_delivery
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of_delivery(cls, spark: SparkSession, source_dir: str) -> Snapshot:
        """Load the declared tables found as ``<table>.parquet``, using their declared schemas."""
        root = SharedPath(spark, source_dir)
        entries = set(root.names())
        stored = {
            table.name: StoredTable(
                table.types, (Part(f"{root}/{entry}"),), table.month_of
            )
            for table in ALL_TABLES
            if (entry := f"{table.name}.parquet") in entries
        }
        if not stored:
            raise FileNotFoundError(f"no workforce tables in {root}")
        return cls(spark, stored, is_delivery=True)

    @classmethod
    def from_json(cls, spark: SparkSession, metadata: Mapping[str, dict]) -> Snapshot:
        stored = {
            name: StoredTable(
                **{**table, "parts": tuple(Part(**part) for part in table["parts"])}
            )
            for name, table in metadata.items()
        }
        return cls(spark, stored)

    def pinned(self, names: Sequence[str], listing_dir: str) -> Snapshot:
        """Return a reproducible snapshot of the named tables, skipping any that do not exist.

        Source directories may gain files later, so their current files are listed in ``listing_dir``.
        """

        def pin_files(name: str) -> StoredTable:
            table = self.stored[name]
            if not (
                self._is_delivery
                and SharedPath(self.spark, table.parts[0].path).is_folder()
            ):
                return table
            path = table.parts[0].path
            listing_path = f"{listing_dir}/_{name}-{uuid4().hex}.files"
            if not (files := sorted(self[name].inputFiles())):
                return replace(table, parts=())
            SharedPath(self.spark, listing_path).create_text("\n".join(files))
            return replace(
                table, parts=(Part(path, base_path=path, listing=listing_path),)
            )

        return Snapshot(
            self.spark, {name: pin_files(name) for name in names if name in self}
        )

    def in_periods(self, name: str, periods: Sequence[Period]) -> DataFrame:
        """Read a table, pruning month partitions that overlap none of the periods."""
        if name in self and any(part.by_month for part in self.stored[name].parts):
            return self.stored[name].read(self.spark, periods)
        return self[name]

    def to_json(self) -> dict[str, dict]:
        return {name: asdict(table) for name, table in self.stored.items()}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.stored:
            raise MissingTableError(f"no table {name!r} among {sorted(self.stored)}")
        if name not in self._frames:
            self._frames[name] = self.stored[name].read(self.spark)
        return self._frames[name]

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)


def read_payments_in_periods(tables: Tables, *periods: Period) -> DataFrame:
    """Read payments dated in any of the periods, with partition pruning for warehouse tables."""
    supports_pruning = hasattr(tables, "in_periods")
    payroll_df = (
        tables.in_periods("payroll", periods) if supports_pruning else tables["payroll"]
    )
    return payroll_df.filter(
        any_of(is_in_period("payment_date", period) for period in periods)
    )
