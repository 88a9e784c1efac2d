"""Load price bars and company fundamentals, deduplicated by ticker and timestamp with first-write-wins semantics."""
