"""Pure Python reference implementations of the order-dependent jobs, applying one change at a time."""

import json
import random
from datetime import datetime, timedelta

UPDATABLE_COLUMNS = (
    "store_id",
    "first_name",
    "last_name",
    "email",
    "address_id",
    "activebool",
    "active",
)
REQUIRED_COLUMNS = ("store_id", "first_name", "last_name", "address_id", "activebool")
CUSTOMER_COLUMNS = (
    "customer_id",
    *UPDATABLE_COLUMNS[:-1],
    "create_date",
    "last_update",
    "active",
)


def deduplicate_and_sort_changes(changes):
    return [
        change
        for _, change in sorted(
            {change["change_id"]: change for change in changes}.items()
        )
    ]


def replay_statements(renters, statements):
    """Apply the statements in change_id order and return the final customer rows and the audit rows."""
    table = {renter["customer_id"]: renter for renter in renters}
    audit = []
    for change in deduplicate_and_sort_changes(statements):
        key = change["customer_id"]
        op = change["op"]
        changed_at = change["changed_at"]
        old_row = table.get(key)
        if op == "INSERT" and not old_row:
            defaults = {
                "activebool": change["activebool"] is not False,
                "create_date": changed_at.date(),
            }
            new_row = change | defaults | {"last_update": changed_at}
        elif op == "UPDATE" and old_row:
            updates = {
                name: change[name]
                for name in change["set_columns"] or []
                if name in UPDATABLE_COLUMNS
            }
            new_row = old_row | updates | {"last_update": changed_at}
        elif op == "DELETE" and old_row:
            new_row = None
        else:
            continue
        if new_row and any(new_row[name] is None for name in REQUIRED_COLUMNS):
            continue
        table[key] = new_row
        user = "batch" if change["changed_by"] is None else change["changed_by"]
        audit.append(
            (
                len(audit) + 1,
                change["change_id"],
                key,
                op,
                changed_at,
                user,
                _serialize_row_image(old_row),
                _serialize_row_image(new_row),
            )
        )
    return [
        tuple(row[name] for name in CUSTOMER_COLUMNS) for row in table.values() if row
    ], audit


def random_statements(seed, count):
    """Generate random statements for 12 customers, skewed so that about a third target customer 1."""
    rng = random.Random(seed)

    def maybe_null(value):
        return value if rng.random() < 0.95 else None

    return [
        {
            "change_id": change_id,
            "op": rng.choice(["INSERT", "DELETE", *["UPDATE"] * 8]),
            "customer_id": rng.choice([1] * 5 + list(range(1, 13))),
            "changed_at": datetime(2022, 8, 1) + timedelta(hours=rng.randrange(99)),
            "set_columns": rng.sample(UPDATABLE_COLUMNS, rng.randrange(3)),
            **{
                name: maybe_null(change_id)
                for name in ("store_id", "address_id", "active")
            },
            **{
                name: maybe_null(f"text {change_id}")
                for name in ("first_name", "last_name", "email")
            },
            "activebool": maybe_null(change_id % 2 == 0),
        }
        for change_id in range(count)
    ]


def replay_order_changes(orders, changes):
    """Apply the changes and return the final orders, each with the change_id of its latest upsert."""
    value_columns = ("customer_name", "amount", "created_at")
    table = {
        order["order_id"]: (*map(order.get, value_columns), None) for order in orders
    }
    for change in deduplicate_and_sort_changes(changes):
        key, op = change.get("order_id"), change["op"]
        if op == "TRUNCATE":
            table.clear()
        elif key is not None and op == "DELETE":
            table.pop(key, None)
        elif key is not None and op in ("INSERT", "UPDATE"):
            if op == "UPDATE":
                table.pop(change.get("old_order_id"), None)
            table[key] = (*map(change.get, value_columns), change["change_id"])
    return [(key, *row) for key, row in table.items()]


def random_order_changes(seed, count, truncate_at=None):
    """Generate random changes for 30 orders, skewed so that about a third target order 1."""
    rng = random.Random(seed)
    keys = [None, *[1] * 15, *range(30)]
    operations = ["INSERT", "UPDATE", "UPDATE", "DELETE", "NOOP"]
    return [
        {
            "change_id": change_id,
            "op": "TRUNCATE" if change_id == truncate_at else rng.choice(operations),
            "order_id": rng.choice(keys),
            "old_order_id": rng.choice(keys) if rng.random() < 0.3 else None,
            "customer_name": rng.choice([None, f"name {change_id}"]),
        }
        for change_id in range(count)
    ]


def _serialize_row_image(row):
    def to_iso_string(value):
        return (
            value.isoformat(timespec="microseconds")
            if isinstance(value, datetime)
            else value.isoformat()
        )

    if row is None:
        return None
    columns = {name: row[name] for name in CUSTOMER_COLUMNS}
    return json.dumps(
        columns, separators=(",", ":"), ensure_ascii=False, default=to_iso_string
    )
