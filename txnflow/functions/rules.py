"""Validation rules for payment events, as Spark column expressions.

Three rule sets exist and are kept apart on purpose, because they disagree:

* the *dead-letter* rule, which quarantines landed rows;
* the four *clean-table expectations*, which drop first arrivals;
* the *ingest* rule the topic consumer applies before landing.

The dead-letter rule is not the negation of the expectations: a row whose type
is null fails ``valid_type`` but is not quarantined, and an empty id passes both.
``strict=True`` closes those gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted transaction types, compared exactly (case and spaces matter).
VALID_TYPES = ("deposit", "withdrawal", "transfer")

# Error reasons in priority order: the first that applies is reported.
REASONS = (
    "missing_transaction_id",
    "missing_user_id",
    "missing_amount",
    "invalid_amount",
    "invalid_type",
)

# Named expectations of the clean table, as SQL predicates.  A row is kept only
# when every predicate is true; null counts as a failure.
EXPECTATIONS = {
    "valid_transaction_id": "transaction_id IS NOT NULL",
    "valid_user_id": "user_id IS NOT NULL",
    "valid_amount": "amount IS NOT NULL AND amount > 0 AND NOT isnan(amount)",
    "valid_type": "type IN ('deposit', 'withdrawal', 'transfer')",
}


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def expectation(name: str) -> Column:
    """True when the named expectation holds; null is treated as false."""
    return F.coalesce(F.expr(EXPECTATIONS[name]), F.lit(False))


def passes_expectations() -> Column:
    """True when a row passes all four clean-table expectations."""
    out = None
    for name in EXPECTATIONS:
        e = expectation(name)
        out = e if out is None else (out & e)
    return out


def dlq_reason(strict: bool = False) -> Column:
    """Dead-letter reason of a landed row, or null when it is not quarantined.

    Default rules: id null; user null; amount null or NaN; amount <= 0; type
    present but not one of ``VALID_TYPES``.  Empty strings count as present and a
    null type alone does not quarantine.

    Strict rules add: empty id or user, infinite amount, and null type.
    """
    tid, uid, amount, typ = (F.col("transaction_id"), F.col("user_id"),
                             F.col("amount"), F.col("type"))
    valid_type = typ.isin(*VALID_TYPES)
    if strict:
        missing_id, missing_user = _blank(tid), _blank(uid)
        bad_amount = (amount <= 0) | (amount == F.lit(float("inf")))
        bad_type = typ.isNull() | ~valid_type
    else:
        missing_id, missing_user = tid.isNull(), uid.isNull()
        bad_amount = amount <= 0
        bad_type = typ.isNotNull() & ~valid_type
    return (F.when(missing_id, F.lit(REASONS[0]))
            .when(missing_user, F.lit(REASONS[1]))
            .when(amount.isNull() | F.isnan(amount), F.lit(REASONS[2]))
            .when(bad_amount, F.lit(REASONS[3]))
            .when(bad_type, F.lit(REASONS[4])))


def ingest_reason() -> Column:
    """Reject reason the topic consumer gives an event, or null to accept it.

    First match wins: id null or empty; user null or empty; amount null or zero;
    amount negative; type null or not one of ``VALID_TYPES``.  A NaN amount passes
    both amount tests.
    """
    amount, typ = F.col("amount"), F.col("type")
    return (F.when(_blank(F.col("transaction_id")), F.lit(REASONS[0]))
            .when(_blank(F.col("user_id")), F.lit(REASONS[1]))
            .when(amount.isNull() | (amount == F.lit(0.0)), F.lit(REASONS[2]))
            .when(amount < 0, F.lit(REASONS[3]))
            .when(typ.isNull() | ~typ.isin(*VALID_TYPES), F.lit(REASONS[4])))
