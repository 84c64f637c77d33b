"""cellscope: mobile-network usage analytics on Apache Spark.

The package validates raw JSON usage lines (voice, SMS and data events), keeps
bad lines in a quarantine with every reason they failed, loads a star schema
interval by interval without duplicates, gates each interval's quality, and
answers the network and customer questions of a usage dashboard as plain
DataFrame functions under one shared :class:`~cellscope.operators.selection.Selection`.

Layout:

* ``functions``  -- column expressions: exact rounding, measures, intervals, formats.
* ``sources``    -- reading the warehouse tables, the raw lake, exports, JDBC.
* ``operators``  -- DataFrame to DataFrame building blocks (validation, star join,
  network, customer and exploration reports, load quality).
* ``plans``      -- whole jobs that write: loading intervals, backfills, upserts.
* ``streaming``  -- Structured Streaming versions of the loaders and reports.
"""

__version__ = "0.1.0"
