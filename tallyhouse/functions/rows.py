"""Row-level expressions for JSON serialization and content hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    shiftleft,
    shiftright,
    to_json,
    when,
    xxhash64,
)

# Preserve null fields and microsecond precision, both of which Spark drops by default.
EXACT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

HASH_PARTS = ("hash_0", "hash_1", "hash_2", "hash_3")


def row_to_json(row: Column) -> Column:
    """Serialize a struct to compact JSON with all fields in order. Return null for a null struct."""
    return to_json(row, EXACT_JSON_OPTIONS)


def hash_parts(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit row hash as four signed 32-bit values, named after `HASH_PARTS`.

    Summing each part gives an order-independent checksum in which, unlike with XOR, duplicate rows do not cancel out.
    Spark's hash skips nulls, so each column is hashed together with a null indicator.
    """
    hash_inputs = [expr for name in columns for expr in (col(name).isNull(), col(name))]
    hashes = [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]
    parts = [
        shiftright(bits, 32)
        for value in hashes
        for bits in (value, shiftleft(value, 32))
    ]
    return [part.alias(name) for part, name in zip(parts, HASH_PARTS, strict=True)]


def digest(row_count: Column, part_sums: Sequence[Column]) -> Column:
    """Return a hex digest of the row count and summed hash parts, or 'no_data' if there are no rows."""
    return when(row_count > 0, md5(concat_ws(":", row_count, *part_sums))).otherwise(
        "no_data"
    )
