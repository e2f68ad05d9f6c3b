"""Writers: Parquet tables, partitioned lake tables, CSV and JSON-lines files, and the warehouse catalogue."""

from starloom.sinks.files import (
    write_parquet, write_partitioned, write_csv_quoted, write_csv_gzip, write_jsonl_gzip,
    land_snapshot_once,
)
from starloom.sinks.warehouse import Warehouse, TableMissingError

__all__ = [
    "write_parquet", "write_partitioned", "write_csv_quoted", "write_csv_gzip", "write_jsonl_gzip",
    "land_snapshot_once", "Warehouse", "TableMissingError",
]
