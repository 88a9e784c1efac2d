"""Back-office reports, idempotent loads, audits and table migrations on Apache Spark."""

__version__ = "0.1.0"
