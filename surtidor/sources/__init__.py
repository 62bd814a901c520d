"""Readers for the warehouse tables and for landed capture files."""

from surtidor.sources.landing import landed_files, landing_stream
from surtidor.sources.tables import read_table, table_path

__all__ = ["landed_files", "landing_stream", "read_table", "table_path"]
