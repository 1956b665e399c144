"""Reading the warehouse tables, conforming landing batches and writing snapshots."""

from ledgerloom.sources.snapshots import (
    SnapshotWriteError,
    new_run_dir,
    publish_run,
    stage_table,
    work_root,
    write_snapshot,
)
from ledgerloom.sources.tables import (
    FEED_DEFAULTS,
    LANDING_SCHEMA,
    conform_schema,
    read_table,
    scan_filtered,
    select_source,
    stage_landing,
    table_path,
)

__all__ = [
    "FEED_DEFAULTS",
    "LANDING_SCHEMA",
    "SnapshotWriteError",
    "conform_schema",
    "new_run_dir",
    "publish_run",
    "read_table",
    "scan_filtered",
    "select_source",
    "stage_landing",
    "stage_table",
    "table_path",
    "work_root",
    "write_snapshot",
]
