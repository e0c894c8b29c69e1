"""Scans and sinks: extract files, warehouse tables, JDBC."""
