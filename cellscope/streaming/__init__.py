"""Structured Streaming versions of the loaders and reports.

Every job reads a folder of arriving files with a fixed schema, keeps its
progress and state in a checkpoint folder, and writes through ``foreachBatch``
into a sink keyed by batch id: a replayed batch overwrites its own output, so
a restart neither loses nor double-counts rows. Nothing is dropped for
lateness -- there is no watermark -- so state is bounded by the number of
intervals or hours seen, not by the number of rows.
"""
