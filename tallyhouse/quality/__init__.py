"""Data quality checks that validate the rental tables against their source database's constraints."""
