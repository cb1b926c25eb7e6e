"""Reading the server's repository tables with declared schemas."""

from auditlens.sources.schemas import SCHEMAS, TABLE_NAMES
from auditlens.sources.tables import Tables, load_report, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "load_report", "read_table"]
