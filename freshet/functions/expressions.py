"""Helpers for safely embedding Python values and column names in Spark SQL expressions."""

from collections.abc import Mapping
from datetime import date

# Escape dollar signs because Spark substitutes ``${name}`` even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: str | date | float) -> str:
    """Format a SQL literal. Floats are marked as doubles so they aren't parsed as decimals."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"({value!r}D)" if isinstance(value, float) else f"({value:d})"


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def map_codes(value: str, mapping: Mapping[str, str], otherwise: str) -> str:
    """Look up ``value`` in ``mapping``, falling back to the ``otherwise`` expression."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {otherwise} END"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive select expression so it is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every filter on it, but Spark can't push
    those filters through a generator.
    """
    return f"explode(array({expression}))"
