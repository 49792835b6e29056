"""A lease-based lock that allows only one run at a time to write to a warehouse."""

import logging
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JError

from touchline.sources.files import Folder
from touchline.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)


class RunInProgress(RuntimeError):
    """Another run is writing to the warehouse."""


@contextmanager
def run_lock(
    warehouse: Warehouse, lease: timedelta = timedelta(minutes=10)
) -> Iterator[None]:
    """Acquire the warehouse lock, or raise :class:`RunInProgress`.

    Each run creates its own marker before checking for others, so no atomic file operation is needed:
    if two runs start concurrently, at least one detects the other and aborts. A heartbeat thread renews
    the holder's marker. A stale marker left by a killed run is ignored once it is older than ``lease``.
    """
    lock_dir = Folder(warehouse.spark, warehouse.path("_locks"))
    marker = uuid.uuid4().hex
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease.total_seconds() / 10):
            try:
                lock_dir.touch_marker(marker)
            except Py4JError:
                log.exception(
                    "Could not renew the lock on %s; trying again shortly",
                    warehouse.location,
                )

    lock_dir.create_marker(marker)
    heartbeat_thread = threading.Thread(
        target=renew_lease, name="run-lock", daemon=True
    )
    heartbeat_thread.start()
    try:
        expiry_cutoff = time.time() - lease.total_seconds()
        if any(
            name != marker and renewed_at > expiry_cutoff
            for name, renewed_at in lock_dir.entries().items()
        ):
            raise RunInProgress(f"Another run is writing to {warehouse.location}.")
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lock_dir.remove_own_entries()
