"""Prepare a text corpus for language-model training: extraction, filtering, deduplication, counting and packing.

Row-wise operators return their input with columns added. An added column replaces an input column of the same name,
and all others pass through. Operators that compare or aggregate rows read only the columns they specify and return a
new table.
"""
