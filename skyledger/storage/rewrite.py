"""Crash-safe overwrite of table partitions with rows computed from those same partitions.

New rows are first written to a staging table and recorded in a pending marker. The overwrite can
then be retried from staging, so an interruption neither loses nor duplicates rows. The caller must
be the table's only writer, and every writer must call :func:`resume_pending_rewrite` before
reading the table.
"""

import json
import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

from skyledger.storage.folders import Location
from skyledger.storage.tables import DerivedTable, Table

log = logging.getLogger(__name__)


def rewrite_partitions(
    table: Table, df: DataFrame, file_counts: Mapping[str | None, int]
) -> None:
    """Overwrite the partitions in ``file_counts`` with ``df``, coalescing each to its count."""
    if not file_counts:
        return
    rewrite_id = f"rewrite-{uuid.uuid4().hex}"
    _get_staging_table(table, rewrite_id).replace_all(df)
    _get_pending_marker(table).write_text(
        json.dumps({"copy": rewrite_id, "files": list(file_counts.items())})
    )
    _commit_rewrite(table, rewrite_id, file_counts)
    staging_dir = table.notes / rewrite_id
    staging_dir.file_system.delete(staging_dir.hadoop_path, True)


def resume_pending_rewrite(table: Table) -> None:
    """Complete an interrupted rewrite from an earlier job, if there is one."""
    if marker_json := _get_pending_marker(table).read_text():
        pending = json.loads(marker_json)
        _commit_rewrite(table, pending["copy"], dict(pending["files"]))
        log.warning(
            "finished a stopped rewrite; %s is now unused",
            table.notes / pending["copy"],
        )


def _commit_rewrite(
    table: Table, rewrite_id: str, file_counts: Mapping[str | None, int]
) -> None:
    for value, num_files in file_counts.items():
        table.replace_partition(
            value,
            _get_staging_table(table, rewrite_id).read([value]).coalesce(num_files),
        )
    _get_pending_marker(table).write_text("")


def _get_staging_table(table: Table, rewrite_id: str) -> DerivedTable:
    return DerivedTable(
        table.notes / rewrite_id / "rows", table.schema, table.partition_column
    )


def _get_pending_marker(table: Table) -> Location:
    return table.notes / "pending_rewrite.json"
