"""Tests for tables, the writer lease and scratch folders."""

import os
from datetime import timedelta

import pytest

from skyledger.schemas import LONG, TEXT, struct
from skyledger.storage.lease import FolderBusyError, sole_writer
from skyledger.storage.scratch import materialize, scratch_folder, get_checkpoint_folder
from skyledger.storage.tables import (
    DerivedTable,
    AppendTable,
    SnapshotTable,
    TableMismatchError,
)
from tests.compare import values
from tests.faults import stopping

ID_SCHEMA = struct(id=LONG)


def test_does_not_overwrite_folder_with_unrelated_data(spark, folder, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "precious.txt").write_text("keep")
    with pytest.raises(TableMismatchError):
        DerivedTable(folder, ID_SCHEMA).replace_all(spark.range(1))
    assert (tmp_path / "out" / "precious.txt").read_text() == "keep"


def test_create_rejects_schema_mismatch(folder):
    DerivedTable(folder, ID_SCHEMA).create()
    with pytest.raises(TableMismatchError):
        DerivedTable(folder, struct(id=TEXT)).create()


def test_reads_partitions_with_null_numeric_and_special_character_values(spark, folder):
    partition_values = [None, "007", "a b+c", "".join(map(chr, range(32, 128)))]
    table = DerivedTable(folder, struct(ID_SCHEMA, name=TEXT), "name")
    table.replace_all(
        spark.createDataFrame(list(enumerate(partition_values)), table.schema)
    )
    for row_id, partition_value in enumerate(partition_values):
        assert values(table.read([partition_value, "absent"])) == [
            (row_id, partition_value)
        ]


def test_append_is_idempotent_per_batch_id(spark, folder):
    table = AppendTable(folder, ID_SCHEMA)
    for batch_id in ("first", "first", "second"):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 2


def test_interrupted_publish_keeps_previous_snapshot(spark, folder):
    table = SnapshotTable(folder, ID_SCHEMA)
    table.publish(spark.range(1), 0)
    table.publish(spark.range(2), 1)
    with stopping(DerivedTable, "replace_all", after=True):
        table.publish(spark.range(3), 2)
    table.publish(spark.range(9), 1)
    assert (table.version(), table.read().count()) == (1, 2)


def test_second_writer_is_rejected_until_lease_is_released(folder):
    with sole_writer(folder), pytest.raises(FolderBusyError), sole_writer(folder):
        pass
    with sole_writer(folder):
        assert len((folder / "_writers").names()) == 1


def test_killed_writer_lease_expires(folder, tmp_path):
    (folder / "_writers" / "killed").write_text("")
    lease_file = tmp_path / "out" / "_writers" / "killed"
    os.utime(lease_file, (0, lease_file.stat().st_mtime - 61))
    with sole_writer(folder, term=timedelta(minutes=1)):
        assert lease_file.exists()


def test_scratch_folder_is_under_checkpoint_folder_and_deleted_on_exit(spark):
    with scratch_folder(spark, "test") as scratch:
        assert materialize(spark.range(3), scratch).count() == 3
        assert scratch.uri.startswith(get_checkpoint_folder(spark).uri)
    assert not scratch.exists()
    assert get_checkpoint_folder(spark).exists()
