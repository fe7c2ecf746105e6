"""Named data quality rules. A rule is a boolean column that is true for rows that violate it."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.entities import DATA_COLUMNS, OBSERVATIONS, PATIENTS
from chartlake.functions.cells import (
    any_missing,
    is_missing,
    is_sentinel,
    to_date,
    to_number,
)

Rules = Mapping[str, Column]


def standard_rules(entity: str, as_of: Column | None = None) -> dict[str, Column]:
    """Return an entity's rules, most severe first. Birthdates must not be after `as_of` (default: the `landed_at` date)."""
    rules = {
        "missing_key": is_missing("patient"),
        "missing_cell": any_missing(DATA_COLUMNS[entity]),
    }
    if entity == OBSERVATIONS:
        rules["sentinel"] = is_sentinel("value")
        rules["non_numeric"] = ~is_missing("value") & to_number("value").isNull()
    if entity == PATIENTS:
        rules["future_date"] = to_date("birthdate") > (
            F.col("landed_at") if as_of is None else as_of
        ).cast("date")
    return rules


def violates_any_rule(rules: Rules) -> Column:
    """Return whether the row violates at least one rule. A rule that evaluates to null is not a violation."""
    return F.coalesce(reduce(or_, rules.values(), F.lit(False)), F.lit(False))


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule the row violates, or null."""
    return F.coalesce(*(F.when(rule, name) for name, rule in rules.items()))


def filter_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate any rule, with the violated rule names in `violations`, in rule order."""
    violations = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in rules.items()))
    )
    return df.where(violates_any_rule(rules)).withColumn("violations", violations)
