"""A byte-for-byte mirror of the raw archive, written by the executors."""

import hashlib
import logging
import posixpath
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import LONG, TEXT, struct
from skyledger.session import preferring, register_module_by_value
from skyledger.settings import MirrorSettings
from skyledger.storage.folders import Location
from skyledger.storage.scratch import materialize
from skyledger.storage.task_files import TaskFileSystemResolver

register_module_by_value(__name__)
log = logging.getLogger(__name__)

MANIFEST_SCHEMA = struct(file_path=TEXT, target_key=TEXT, byte_count=LONG, sha256=TEXT)

# File systems with real directories, where partially written files are visible to readers.
_HIERARCHICAL_FILESYSTEMS = ("local", "hdfs")
# Copying small files to a remote store is latency-bound, so each task copies several concurrently.
_REMOTE_COPIES_PER_TASK = 16
# Each row holds a whole file, so cap Arrow batches by size in bytes, regardless of row count.
_BATCH_BYTES = 4 << 20
_READ_BACK_BYTES = 1 << 20


def mirror_files(files: DataFrame, settings: MirrorSettings) -> DataFrame:
    """Copy rows of ``file_path`` and binary ``content`` to the mirror and return a manifest.

    Sizes and checksums are computed by reading each copy back. Identical existing copies are not
    rewritten, so task retries and reruns are idempotent. If the mirror is disabled, nothing is
    written and ``target_key`` is the file's path in the local archive.
    """
    if not settings.enabled:
        log.info("the mirror is switched off: files stay at their local paths")
        return files.select(
            "file_path",
            F.col("file_path").alias("target_key"),
            F.octet_length("content").cast("long").alias("byte_count"),
            F.sha2("content", 256).alias("sha256"),
        )

    root = Location(files.sparkSession, settings.root).qualified()
    prefix = settings.prefix
    arrow_schema = to_arrow_schema(MANIFEST_SCHEMA)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = TaskFileSystemResolver().resolve(root)
        copy_file = partial(_copy_file, store, base, prefix)
        num_threads = 1 if store.type_name == "local" else _REMOTE_COPIES_PER_TASK
        with ThreadPoolExecutor(num_threads) as pool:
            for batch in batches:
                contents = (content.as_buffer() for content in batch["content"])
                entries = list(
                    pool.map(copy_file, batch["file_path"].to_pylist(), contents)
                )
                yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    batch_size_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with preferring(files.sparkSession, batch_size_key, str(_BATCH_BYTES)):
        manifest = materialize(
            files.select("file_path", "content").mapInArrow(
                copy_partition, MANIFEST_SCHEMA
            )
        )
    log.info("mirrored the archive files to %s/%s", root, prefix)
    return manifest


def mirror_array_files(files: DataFrame, settings: MirrorSettings) -> DataFrame:
    """Encode ``file_text`` as UTF-8 and mirror the files with :func:`mirror_files`."""
    return mirror_files(
        files.withColumn("content", F.col("file_text").cast("binary")), settings
    )


def _copy_file(
    store: fs.FileSystem, base: str, prefix: str, file_path: str, content: pa.Buffer
) -> dict:
    key = prefix + file_path
    if ".." in key.split("/"):
        raise ValueError(f"{file_path!r} would be copied outside the mirror's root")
    target = f"{base.rstrip('/')}/{key}"
    if not store.get_file_info(target).is_file:
        _write_atomically(store, target, content)
    return {"file_path": file_path, "target_key": key} | _verify_copy(
        store, target, content
    )


def _verify_copy(store: fs.FileSystem, target: str, content: pa.Buffer) -> dict:
    """Compare ``target`` with ``content`` in chunks and return its size and checksum."""
    mismatch_message = f"{target} differs from the archived file and is not overwritten"
    digest = hashlib.sha256()
    with store.open_input_file(target) as target_file:
        size = target_file.size()
        if size != content.size:
            raise FileExistsError(mismatch_message)
        for offset in range(0, size, _READ_BACK_BYTES):
            expected = content[offset : offset + _READ_BACK_BYTES]
            chunk = target_file.read(expected.size)
            if not expected.equals(pa.py_buffer(chunk)):
                raise FileExistsError(mismatch_message)
            digest.update(chunk)
    return {"byte_count": size, "sha256": digest.hexdigest()}


def _write_atomically(store: fs.FileSystem, target: str, content: pa.Buffer) -> None:
    """Write ``content`` atomically, so a failed task leaves no partial file at ``target``."""
    write_path = target
    if store.type_name in _HIERARCHICAL_FILESYSTEMS:
        store.create_dir(posixpath.dirname(target))
        write_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.part"
    with store.open_output_stream(write_path, compression=None) as output:
        output.write(content)
    if write_path != target:
        store.move(write_path, target)
