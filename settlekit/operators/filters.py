"""Configured row filters: the rule chain used by multi-sheet statements and friends."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.text import quote, strip

log = logging.getLogger(__name__)

MATCH_TYPES = ("exact", "isin", "contains")


@dataclass(frozen=True)
class ColumnRule:
    """One configured rule: ``exact`` (trimmed equals), ``isin`` (trimmed value in a comma
    list) or ``contains`` (regular expression found in the text)."""

    column: str
    value: str
    match_type: str = "exact"

    def predicate(self) -> Column | None:
        c = F.col(quote(self.column))
        if self.match_type == "exact":
            return strip(c) == self.value
        if self.match_type == "isin":
            return strip(c).isin(*[v.strip() for v in self.value.split(",")])
        if self.match_type == "contains":
            return c.rlike(self.value)
        return None


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns``, each evaluated once per row even when later filters test it.

    The optimizer pushes a filter below the projection that defines a column, substituting
    the defining expression, so an expensive expression (the mixed-date reader) would run
    once in the filter and again in the projection. Columns produced by a one-row generator
    are not substituted, so later filters stay above it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def apply_rule_chain(df: DataFrame, rules: list[ColumnRule]) -> DataFrame:
    """Keep rows satisfying every rule (null never matches); each ruled column is trimmed.

    A rule naming a missing column is skipped with a warning; an unknown match type only
    trims its column.
    """
    cond = F.lit(True)
    trimmed = {}
    for rule in rules:
        if rule.column not in df.columns:
            log.warning("rule on missing column %r skipped", rule.column)
            continue
        pred = rule.predicate()
        if pred is None:
            log.warning("unknown match type %r on %r only trims", rule.match_type, rule.column)
        else:
            cond = cond & F.coalesce(pred, F.lit(False))
        trimmed[rule.column] = strip(F.col(quote(rule.column)))
    out = df.where(cond)
    if trimmed:
        out = out.withColumns(trimmed)
    return out
