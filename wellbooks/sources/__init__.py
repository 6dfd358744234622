"""Table readers, session views and result writers."""

from wellbooks.sources.tables import TABLES, inline_table, load_tables, stream_path, table_path, table_scan
from wellbooks.sources.views import register_reporting_views, register_tables, register_view, run_sql

__all__ = ["TABLES", "inline_table", "load_tables", "register_reporting_views", "register_tables",
           "register_view", "run_sql", "stream_path", "table_path", "table_scan"]
