"""Constraints for the rental schema."""

from tallyhouse.operators.constraints import Rule, in_range, one_of

# Allowed film ratings and the inclusive range of release years.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
RELEASE_YEARS = (1901, 2155)

# Each entry is (child table, key column, parent table).
FOREIGN_KEYS = (
    ("film_actor", "film_id", "film"),
    ("inventory", "film_id", "film"),
    ("rental", "inventory_id", "inventory"),
    ("rental", "customer_id", "renter"),
    ("payment", "customer_id", "renter"),
    ("payment", "rental_id", "rental"),
)

# Unique constraints that an extract can violate.
UNIQUE_KEYS = {
    "film_actor": ("actor_id", "film_id"),
    "rental": ("rental_date", "inventory_id", "customer_id"),
}


def get_column_rules(table_name: str) -> list[Rule]:
    """Return the column-level validation rules for a table."""
    return (
        [one_of("rating", RATINGS), in_range("release_year", *RELEASE_YEARS)]
        if table_name == "film"
        else []
    )
