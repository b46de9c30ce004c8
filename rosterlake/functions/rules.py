"""Column constraints for the stored tables, which Parquet does not enforce."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rosterlake.model import MAX_LABEL_LENGTH, MAX_NAME_LENGTH


@dataclass(frozen=True)
class ValidationRule:
    """A named constraint on one column. ``broken`` is the SQL predicate matching invalid rows."""

    column: str
    name: str
    broken: str


def not_null(column: str) -> ValidationRule:
    """Build a rule that rejects nulls. Empty strings are allowed."""
    return ValidationRule(column, "not_null", f"{column} IS NULL")


def max_length(column: str, limit: int) -> ValidationRule:
    """Build a rule that allows at most ``limit`` characters, including trailing spaces."""
    return ValidationRule(column, "max_length", f"length({column}) > {limit}")


PAGE_RULES = tuple(
    map(not_null, ("snapshot_id", "page_no", "source", "extraction_date", "payload"))
)
ENTITY_RULES = (
    not_null("id"),
    not_null("name"),
    max_length("name", MAX_NAME_LENGTH),
    max_length("tier", MAX_LABEL_LENGTH),
    max_length("category", MAX_LABEL_LENGTH),
)
ABILITY_RULES = (
    not_null("id"),
    not_null("entity_id"),
    not_null("name"),
    max_length("name", MAX_NAME_LENGTH),
)

# The first rule an entity row violates, such as ``name_max_length``; null if the row is valid.
ENTITY_VIOLATION_SQL = "CASE {} END".format(
    " ".join(
        f"WHEN {rule.broken} THEN '{rule.column}_{rule.name}'" for rule in ENTITY_RULES
    )
)
IS_VALID_ENTITY = f"{ENTITY_VIOLATION_SQL} IS NULL"


def normalize_ability_name() -> Column:
    """Return the ability name truncated to ``MAX_NAME_LENGTH``, or an empty string if null."""
    return expr(f"left(coalesce(name, ''), {MAX_NAME_LENGTH})")
