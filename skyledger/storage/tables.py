"""Parquet tables with explicit schemas, written so that an interrupted job is safe to rerun."""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.storage.folders import Location

# Schema of Spark's ``binaryFile`` source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Spark's partition directory naming: the placeholder for null and the characters it escapes.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


class TableMismatchError(ValueError):
    """Raised when a directory contains something other than the expected table."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    null_df = spark.range(1).selectExpr(*[f"NULL AS `{name}`" for name in schema.names])
    return conform_to_schema(null_df, schema).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from ``df`` in order and cast them to the schema's types."""
    cast_exprs = [
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return df.selectExpr(*cast_exprs)


def list_partition_folders(
    folder: Location, column: str, values: Iterable | None = None
) -> dict[str | None, Location]:
    """Return existing ``column=value`` directories keyed by value, limited to ``values`` if given.

    Explicit values are looked up by path, so an hourly run avoids listing years of partitions.
    """
    prefix = f"{column}="
    if values is None:
        names = [
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        ]
    else:
        names = [
            name
            for name in map(_escape_partition_value, values)
            if (folder / (prefix + name)).exists()
        ]
    return {
        None if name == _NULL_PARTITION else unquote(name): folder / (prefix + name)
        for name in names
    }


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files, optionally partitioned by one column."""

    folder: Location
    schema: StructType
    partition_column: str | None = None

    @property
    def notes(self) -> Location:
        """The table's metadata directory, kept outside the data directory to survive overwrites."""
        parent, _, name = self.folder.uri.rstrip("/").rpartition("/")
        return Location(self.folder.spark, parent or ".") / "_tables" / name

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows.

        Raises :class:`TableMismatchError` if the directory has a different schema, or has files
        but no schema, so that writes never overwrite unrelated data.
        """
        schema_file = self.notes / "schema.json"
        stored_schema = schema_file.read_text()
        if stored_schema == self.schema.json():
            return
        if stored_schema or not self.is_empty():
            raise TableMismatchError(
                f"{self.folder} is no table of {self.schema.simpleString()}"
            )
        self.folder.make_folder()
        schema_file.write_text(self.schema.json())

    def is_empty(self) -> bool:
        """Return whether no data has been written, based only on the directory listing."""
        return all(name.startswith(("_", ".")) for name in self.folder.names())

    def read(self, partitions: Iterable | None = None, **options: str) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        if partitions is None:
            return self._read_folders(
                [] if self.is_empty() else [self.folder], **options
            )
        partition_dirs = list_partition_folders(
            self.folder, self.partition_column, partitions
        )
        return self._read_folders(list(partition_dirs.values()), **options)

    def files(self) -> DataFrame:
        """List each data file's ``path``, ``length`` and partition value without opening it."""
        listing_schema = StructType.fromDDL(BINARY_FILE_SCHEMA).add(
            self.schema[self.partition_column]
        )
        if self.is_empty():
            return create_empty_df(self.folder.spark, listing_schema).drop("content")
        reader = self.folder.spark.read.format("binaryFile").schema(listing_schema)
        return reader.load(self.folder.uri).drop("content")

    def replace_partition(
        self, value: object, df: DataFrame, **subpartitions: str
    ) -> None:
        """Overwrite one partition with ``df``, which may be empty."""
        self.create()
        (
            conform_to_schema(df, self.schema)
            .drop(self.partition_column)
            .withColumns(
                {name: F.lit(subvalue) for name, subvalue in subpartitions.items()}
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*subpartitions)
            .parquet(
                (
                    self.folder
                    / f"{self.partition_column}={_escape_partition_value(value)}"
                ).uri
            )
        )

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance for few, evenly sized files: merge small partitions and split large ones."""
        return df.hint("rebalance", *self._partition_columns())

    def _partition_columns(self) -> list[str]:
        return [self.partition_column] if self.partition_column else []

    def _read_folders(self, folders: list[Location], **options: str) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).options(
            basePath=self.folder.uri, **options
        )
        return conform_to_schema(
            reader.parquet(*[folder.uri for folder in folders]), self.schema
        )

    def _write(
        self, df: DataFrame, whole_table: bool, **subpartitions: str | Column
    ) -> None:
        self.create()
        (
            conform_to_schema(df, self.schema)
            .withColumns(
                {name: F.lit(subvalue) for name, subvalue in subpartitions.items()}
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if whole_table else "dynamic")
            .partitionBy(*self._partition_columns(), *subpartitions)
            .parquet(self.folder.uri)
        )


class DerivedTable(Table):
    """A table whose partitions can be recomputed from upstream data and are overwritten in full."""

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._write(df, whole_table=False)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(df, whole_table=True)


class AppendTable(Table):
    """A table that supports appends without rewriting existing files.

    Each append writes its own ``delivery`` subpartitions, which Spark stages in a private directory
    and moves into place whole. Plain append mode would share ``_temporary`` with earlier jobs and
    could commit files left behind by a killed job.
    """

    def append(self, df: DataFrame, delivery: str | Column | None = None) -> None:
        """Append rows, idempotently if given a ``delivery`` ID. A Column sets the ID per row."""
        delivery_id = _generate_append_id() if delivery is None else delivery
        self._write(df, whole_table=False, delivery=delivery_id)

    def replace_partition(self, value: object, df: DataFrame) -> None:
        """Overwrite one partition with ``df`` as a single ``delivery`` subpartition."""
        super().replace_partition(value, df, delivery=_generate_append_id())

    def read_delivery(self, delivery: str) -> DataFrame:
        """Read the rows for one ``delivery`` ID from an unpartitioned table."""
        delivery_dir = self.folder / f"delivery={delivery}"
        return self._read_folders([delivery_dir] if delivery_dir.exists() else [])

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(df, whole_table=True, delivery=_generate_append_id())


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table whose next snapshot is computed from the current one.

    Writes alternate between two directories, and a version is committed only once its ``_version``
    marker is written. An interrupted write therefore leaves the previous version active.
    """

    folder: Location
    schema: StructType

    def version(self) -> int:
        """Return the current version number, or -1 before the first write."""
        return self._slots()[-1][0]

    def read(self) -> DataFrame:
        """Read the current version, which remains readable during the next write."""
        version, slot = self._slots()[-1]
        if version < 0:
            return create_empty_df(self.folder.spark, self.schema)
        return DerivedTable(slot / "rows", self.schema).read()

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as the next version, or as ``version`` if newer than the current one."""
        (_, inactive_slot), (current_version, _) = self._slots()
        version = current_version + 1 if version is None else version
        if version > current_version:
            table = DerivedTable(inactive_slot / "rows", self.schema)
            table.replace_all(table.balanced(df))
            (inactive_slot / "_version").write_text(str(version))

    def _slots(self) -> list[tuple[int, Location]]:
        slots = [self.folder / "a", self.folder / "b"]
        versioned_slots = [
            (int((slot / "_version").read_text() or -1), slot) for slot in slots
        ]
        return sorted(versioned_slots, key=lambda pair: pair[0])


def _escape_partition_value(value: object) -> str:
    if value is None:
        return _NULL_PARTITION
    return _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )


def _generate_append_id() -> str:
    return f"d{uuid.uuid4().hex}"
