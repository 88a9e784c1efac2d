"""Zero-downtime migration of a live orders table: backfill, incremental sync, reconciliation, repair and cutover."""
