"""Sources and sinks: table readers, the workbook decoder and versioned writers."""

from carecost.sources.sinks import TableStore, write_jdbc, write_lines, write_mapping, write_records
from carecost.sources.tables import (
    read_catalog,
    read_code_lines,
    read_code_list,
    read_dictionary,
    read_jdbc,
    read_services,
    read_table,
    table_path,
)

__all__ = [
    "TableStore", "read_catalog", "read_code_lines", "read_code_list", "read_dictionary", "read_jdbc",
    "read_services", "read_table", "table_path", "write_jdbc", "write_lines", "write_mapping", "write_records",
]
