"""Readers, writers and table folders."""

from ledgerwork.sources.tables import read_table
from ledgerwork.sources.workspace import workspace_root, job_path, run_path

__all__ = ["read_table", "workspace_root", "job_path", "run_path"]
