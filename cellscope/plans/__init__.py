"""Jobs that write: loading intervals, backfills, upserts, landing and exports."""
