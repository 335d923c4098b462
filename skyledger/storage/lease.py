"""Lease-based single-writer lock for a directory of tables."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from skyledger.storage.folders import Location

LEASE_DURATION = timedelta(minutes=2)


class FolderBusyError(RuntimeError):
    """Raised when another job is writing to the same tables."""


@contextmanager
def sole_writer(folder: Location, term: timedelta = LEASE_DURATION) -> Iterator[None]:
    """Acquire an exclusive write lease on ``folder``, or raise :class:`FolderBusyError`.

    Each writer creates its lease file before checking for others, so if two start concurrently, at
    least one detects the conflict and aborts. A heartbeat renews the lease while the job runs. A
    killed job's lease expires after ``term`` and needs no cleanup.
    """
    lease_dir = folder / "_writers"
    writer_id = uuid.uuid4().hex
    lease_file = lease_dir / writer_id
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(term.total_seconds() / 4):
            lease_file.write_text("")

    lease_file.write_text("")
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        expiry_cutoff = lease_file.modified_at() - term.total_seconds()
        other_leases = [
            lease_dir / name for name in lease_dir.names() if name != writer_id
        ]
        if any(
            lease.exists() and lease.modified_at() > expiry_cutoff
            for lease in other_leases
        ):
            raise FolderBusyError(
                f"another job is writing to {folder}, or was within {term}"
            )
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_file.file_system.delete(lease_file.hadoop_path, False)
