"""General-purpose calculations on large measurement tables, and seed data for testing them."""
