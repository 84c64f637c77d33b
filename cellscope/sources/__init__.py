"""Readers and writers: warehouse tables, the raw lake, exports and JDBC."""
