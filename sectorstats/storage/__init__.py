"""Storage layer: atomically replaced tables, table directories, CSV exports and scratch space."""

from sectorstats.storage.folders import (
    Folder,
    checkpointed,
    ensure_checkpoint_dir,
    scratch_folder,
    scratch_scope,
    work_folder,
)
from sectorstats.storage.tables import (
    SavedTable,
    TableFolder,
    materialized,
    output_folder,
    result_of,
    scratch_table,
)

__all__ = [
    "Folder",
    "SavedTable",
    "TableFolder",
    "checkpointed",
    "ensure_checkpoint_dir",
    "materialized",
    "output_folder",
    "result_of",
    "scratch_folder",
    "scratch_scope",
    "scratch_table",
    "work_folder",
]
