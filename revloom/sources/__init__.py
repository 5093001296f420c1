"""Readers for CRM exports, conforming to typed tables, dimensions, catalog and sinks."""
