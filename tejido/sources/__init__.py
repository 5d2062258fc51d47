"""Readers for the three inputs: sales tables, landed search pages, batch lines."""

from tejido.sources.batch_lines import read_batch_files, read_batch_lines, read_layout
from tejido.sources.sales import SalesTables, read_sales_tables, typed_sales
from tejido.sources.search_pages import (
    ENVELOPE_SCHEMA,
    parse_pages,
    read_search_pages,
    scan_search_pages,
)
from tejido.sources.tables import read_table

__all__ = [
    "ENVELOPE_SCHEMA",
    "SalesTables",
    "parse_pages",
    "read_batch_files",
    "read_batch_lines",
    "read_layout",
    "read_sales_tables",
    "read_search_pages",
    "read_table",
    "scan_search_pages",
    "typed_sales",
]
