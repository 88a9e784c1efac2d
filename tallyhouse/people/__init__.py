"""People and staff reports, with CSV and JSON import and export."""
