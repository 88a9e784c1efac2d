"""Query plan utilities: checkpointing, size estimation, concurrent actions, and materialized and temp views."""
