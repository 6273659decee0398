"""Sources and sinks: landed tables in, layer tables out."""

from stratum.sources.tables import (
    describe_table,
    ensure_layers,
    ensure_table,
    insert_rows,
    read_table,
    register_view,
    row_counts,
    scan_csv,
    scan_parquet,
    scan_table,
    set_column_default,
    table_detail,
    write_append,
    write_overwrite,
)

__all__ = [
    "describe_table",
    "ensure_layers",
    "ensure_table",
    "insert_rows",
    "read_table",
    "register_view",
    "row_counts",
    "scan_csv",
    "scan_parquet",
    "scan_table",
    "set_column_default",
    "table_detail",
    "write_append",
    "write_overwrite",
]
