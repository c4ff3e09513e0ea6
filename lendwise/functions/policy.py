"""Library lending policy as Column expressions.

The policy values are parameters of :class:`Policy`; the defaults are the rules the
library enforces: a member's tier sets how many books they may hold and how many
days a loan lasts, and a book's category sets the fine per overdue day.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, functions as F

from lendwise.functions.text import norm_key

DEFAULT_AS_OF = date(2025, 7, 1)


@dataclass(frozen=True)
class Policy:
    # (max_books, loan_days) per tier, keyed by lower-cased tier name; anything else is Silver
    tiers: dict = field(default_factory=lambda: {"gold": ("Gold", 6, 21), "platinum": ("Platinum", 10, 30)})
    default_tier: tuple = ("Silver", 3, 7)
    # daily fine per overdue day, keyed by lower-cased category; anything else pays the default
    daily_rates: dict = field(default_factory=lambda: {
        "general": 5, "fiction": 7, "history": 8, "science": 10, "reference": 20})
    default_rate: int = 5


DEFAULT_POLICY = Policy()


def _tier_lookup(tier: Column, index: int, policy: Policy, default) -> Column:
    key = norm_key(tier)
    expr = None
    for name, values in policy.tiers.items():
        expr = (F.when(key == name, F.lit(values[index])) if expr is None
                else expr.when(key == name, F.lit(values[index])))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def policy_tier(tier: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return _tier_lookup(tier, 0, policy, policy.default_tier[0])


def max_books(tier: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return _tier_lookup(tier, 1, policy, policy.default_tier[1]).cast("int")


def loan_days(tier: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return _tier_lookup(tier, 2, policy, policy.default_tier[2]).cast("int")


def daily_rate(category: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    key = norm_key(category)
    expr = None
    for name, rate in policy.daily_rates.items():
        expr = F.when(key == name, F.lit(rate)) if expr is None else expr.when(key == name, F.lit(rate))
    return (expr.otherwise(F.lit(policy.default_rate)) if expr is not None
            else F.lit(policy.default_rate)).cast("int")


def as_date(value) -> date:
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit(date(1970, 1, 1)), days)


def utc_micros(d: date) -> int:
    return (d - date(1970, 1, 1)).days * 86_400_000_000
