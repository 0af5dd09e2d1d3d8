"""Writers: tables, quarantine, single-file CSV reports and ordered text exports."""

from flatscope.sinks.files import (
    read_back,
    write_quarantine,
    write_report_csv,
    write_table,
)

__all__ = ["read_back", "write_quarantine", "write_report_csv", "write_table"]
