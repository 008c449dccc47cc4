"""Sources and sinks: typed table and stream readers, result writers."""

from fleetlens.sources.tables import (
    read_table,
    scan_measurements,
    ingest_requests,
    table_path,
)
