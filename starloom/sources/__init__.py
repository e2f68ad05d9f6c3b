"""Readers for the raw inputs: landed tables, JSON trees, CSV files and lake tables."""

from starloom.sources.raw import read_table, RAW_TABLES
from starloom.sources.files import (
    read_json_tree, read_json_glob, read_json_array, read_json_by_name, read_json_paths, read_csv_files, read_csv_typed,
    read_lake_table, read_dated_slice, query_tables,
)

__all__ = [
    "read_table", "RAW_TABLES", "read_json_tree", "read_json_glob", "read_json_array", "read_json_by_name",
    "read_json_paths",
    "read_csv_files", "read_csv_typed", "read_lake_table", "read_dated_slice", "query_tables",
]
