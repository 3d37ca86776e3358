"""Row rules: keep rows that pass every rule, and report which rules each row fails.

A rule is a boolean Column where null counts as failure. ``covered_by`` names
input columns whose own not-null rule already reports a null, so the rule is not
listed again for such a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    check: Column
    covered_by: tuple[str, ...] = field(default=())

    def passes(self) -> Column:
        return F.coalesce(self.check, F.lit(False))

    def listed(self) -> Column:
        """True when the row fails this rule and no not-null rule explains it."""
        failed = ~self.passes()
        for c in self.covered_by:
            failed = failed & F.col(c).isNotNull()
        return failed


def not_null(column: str) -> Rule:
    return Rule(f"not_null_{column}", F.col(column).isNotNull())


def all_pass(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passes()
    return cond


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Array of the names of listed failures, in rule order."""
    return F.array_compact(F.array(*[F.when(r.listed(), F.lit(r.name)) for r in rules]))


def count_violations(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per named check with the number of rows for which it is true.

    All checks are counted in a single aggregation pass, then unpivoted.
    """
    counted = df.agg(*[F.count_if(c).alias(f"__c{i}") for i, (_, c) in enumerate(checks)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("constraint_name"), F.coalesce(F.col(f"__c{i}"), F.lit(0)).cast("long").alias("violations"))
        for i, (name, _) in enumerate(checks)]))
    return counted.select(stacked.alias("__v")).select("__v.*")
