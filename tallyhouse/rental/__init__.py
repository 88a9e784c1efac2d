"""Reports, materialized summaries and SQL functions for a film rental business."""
