"""Customer table maintenance: audited changes, id renumbering, deletions and duplicate account detection."""
