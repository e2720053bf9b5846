"""Table specs, schema-declared readers and the versioned table store."""

from orderhouse.sources.specs import SPECS, TableSpec
from orderhouse.sources.tables import TableStore, read_table, read_tables

__all__ = ["SPECS", "TableSpec", "TableStore", "read_table", "read_tables"]
