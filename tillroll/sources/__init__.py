"""Table schemas, readers (batch and streaming) and the output table store."""

from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.store import TableStore
from tillroll.sources.tables import read_table, read_tables, stream_table
from tillroll.sources.versions import VersionedTable

__all__ = ["SCHEMAS", "TableStore", "VersionedTable", "read_table", "read_tables", "stream_table"]
