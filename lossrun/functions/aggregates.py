"""Aggregates shared by the claim reports. All return 0 rather than null on empty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossrun.schema import MONEY_TOTAL


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL)


def sum_counts(count: Column | str) -> Column:
    """Sum pre-aggregated counts."""
    return F.zeroifnull(F.sum(count))


def total_paid() -> Column:
    """Return the insurer's total payout: the sum of approved claim amounts."""
    return sum_money(F.expr("if(claim_status = 'Approved', claim_amount, 0)"))


def status_count(status: str) -> Column:
    """Count claims whose status exactly matches ``status``."""
    return F.expr(f"count_if(claim_status = '{status}')")


def fraud_count() -> Column:
    """Count claims labelled as fraud."""
    return F.expr("count_if(fraud_flag = 1)")
