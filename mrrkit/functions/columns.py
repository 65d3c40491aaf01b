"""Column expressions shared by every model.

Each function returns a ``Column`` built only from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation and is pushed down wherever
Catalyst can push it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels that replace a NULL or blank text value after cleaning.
SIN_EMAIL = "_SIN_EMAIL"
SIN_NAME = "_SIN_NAME"
SIN_COUNTRY = "_SIN_COUNTRY"
SIN_SOURCE = "_SIN_SOURCE"
SIN_PLAN = "_SIN_PLAN"
SIN_PLAN_NAME = "_SIN_PLAN_NAME"
SIN_PERIOD = "_SIN_PERIOD"
SIN_SUBSCRIPTION = "_SIN_SUBSCRIPTION"
SIN_STATUS = "_SIN_STATUS"
SIN_PAYMENT = "_SIN_PAYMENT"
SIN_EVENT = "_SIN_EVENT"
SIN_EVENT_NAME = "_SIN_EVENT_NAME"
SIN_SESSION = "_SIN_SESSION"
SIN_DEVICE = "_SIN_DEVICE"
SIN_PAGE = "_SIN_PAGE"
SIN_METHOD = "_SIN_METHOD"

# Cleaned status and period codes the reports test for.
PAID = "PAID"
FAILED = "FAILED"
REFUNDED = "REFUNDED"
ACTIVE = "ACTIVE"
CANCELED = "CANCELED"
MONTHLY = "MONTHLY"
YEARLY = "YEARLY"

USER_ID_TYPE = "decimal(38,0)"
MONEY_TYPE = "decimal(10,2)"
RATE_TYPE = "decimal(5,2)"
REPORT_MONEY_TYPE = "decimal(38,2)"
RATIO_TYPE = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str, default: str) -> Column:
    """Text with outer spaces trimmed, upper-cased; NULL or blank becomes ``default``.

    ``trim`` removes U+0020 only, so tabs and other white space survive.
    Upper-casing follows the JVM's full Unicode rules ('ß' becomes 'SS').
    """
    cleaned = F.upper(F.trim(_col(c).cast("string")))
    return F.coalesce(F.nullif(cleaned, F.lit("")), F.lit(default))


def to_id(c: Column | str) -> Column:
    """An account id as a 38-digit integer (a long is too narrow for the model)."""
    return _col(c).cast(USER_ID_TYPE)


def to_money(c: Column | str) -> Column:
    """Money in cents, at most 99,999,999.99; ANSI casts raise on overflow."""
    return _col(c).cast(MONEY_TYPE)


def to_day(c: Column | str) -> Column:
    return _col(c).cast("date")


def to_local_time(c: Column | str) -> Column:
    """A wall-clock time without a zone."""
    return _col(c).cast("timestamp_ntz")


def to_flag(c: Column | str) -> Column:
    return _col(c).cast("boolean")


def to_rate(c: Column | str) -> Column:
    """A discount as a fraction with two decimals (0.10 is 10%)."""
    return _col(c).cast(RATE_TYPE)


def to_variant(c: Column | str) -> Column:
    """Semi-structured metadata: JSON text is parsed, NULL stays NULL."""
    return F.parse_json(_col(c).cast("string"))


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex MD5 of the natural key written as text."""
    return F.md5(_col(c).cast("string"))


def month_start(c: Column | str) -> Column:
    """First day of the month as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(c).cast("date"), "month")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Signed calendar months from ``start`` to ``end``; NULL if either is NULL."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def is_successful_payment(status: Column | str) -> Column:
    """True for a PAID payment, false otherwise; never NULL."""
    return F.coalesce(_col(status) == F.lit(PAID), F.lit(False))


def is_active_subscription(status: Column | str, cancel_date: Column | str) -> Column:
    """ACTIVE with no cancel date; a future cancel date already gives false."""
    return F.coalesce((_col(status) == F.lit(ACTIVE)) & _col(cancel_date).isNull(), F.lit(False))


def net_amount(amount: Column | str, discount: Column | str) -> Column:
    """Amount less discount, a decimal(11,2); NULL spreads."""
    return _col(amount) - _col(discount)


def total_amount(amount: Column | str, discount: Column | str, tax: Column | str) -> Column:
    """Net plus tax, a decimal(12,2); NULL spreads."""
    return _col(amount) - _col(discount) + _col(tax)


def monthly_price(period: Column | str, price: Column | str) -> Column:
    """The plan's price per month: MONTHLY as is, YEARLY a twelfth rounded
    half-up to six decimals, any other period NULL."""
    p = _col(price)
    return (
        F.when(_col(period) == F.lit(MONTHLY), p.cast("decimal(14,6)"))
        .when(_col(period) == F.lit(YEARLY), (p / F.lit(12)).cast("decimal(14,6)"))
    )


def apply_discount(x: Column | str, rate: Column | str) -> Column:
    """Takes a fractional discount off; NULL means no discount, above 1 goes negative."""
    return _col(x) * (F.lit(1) - F.coalesce(_col(rate), F.lit(0)))


def round_money(x: Column | str) -> Column:
    """Round half away from zero to cents, typed as report money."""
    return F.round(_col(x), 2).cast(REPORT_MONEY_TYPE)


def zero_fill(x: Column | str) -> Column:
    return F.coalesce(_col(x), F.lit(0))


def safe_ratio(total: Column | str, n: Column | str) -> Column:
    """``total / n`` rounded half-up to six decimals, 0 when ``n`` is 0 or NULL."""
    t, d = _col(total), _col(n)
    return F.when(d > 0, (t.cast(REPORT_MONEY_TYPE) / d).cast(RATIO_TYPE)).otherwise(
        F.lit(0).cast(RATIO_TYPE)
    )


def sum_money(x: Column | str) -> Column:
    """Decimal sum typed as report money; NULL terms skipped, NULL if all are."""
    return F.sum(_col(x)).cast(REPORT_MONEY_TYPE)


def sum_when(cond: Column, x: Column | str) -> Column:
    """Sum of ``x`` where ``cond`` holds and 0 elsewhere (so never NULL unless
    every matching term is NULL and no other row exists)."""
    return F.sum(F.when(cond, _col(x)).otherwise(F.lit(0))).cast(REPORT_MONEY_TYPE)
