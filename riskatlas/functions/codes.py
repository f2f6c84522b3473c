"""Column expressions that harmonise codes and measures.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskatlas import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c: Column | str, mapping: Mapping, default=None) -> Column:
    """Exact-match code lookup; unmatched and NULL codes give ``default``."""
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(value)) if expr is None else expr.when(
            c == F.lit(key), F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def sex_from_code(c: Column | str, mapping: Mapping = rules.CODED_SEX) -> Column:
    """Coded sex to M/F/B by exact text; anything else is NULL."""
    return lookup(c, mapping)


def sex_from_text(c: Column | str) -> Column:
    """Free sex text: upper-cased text containing FEMALE is F, MALE is M, else B.

    NULL text stays NULL.  'Total', 'both' or 'Männlich' fall through to B.
    """
    c = _col(c)
    u = F.upper(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(u.contains("FEMALE"), F.lit("F"))
            .when(u.contains("MALE"), F.lit("M"))
            .otherwise(F.lit("B")))


def age_from_code(c: Column | str, mapping: Mapping = rules.CODED_AGE) -> Column:
    """Detailed coded age ids to the four bands by exact text."""
    return lookup(c, mapping)


def age_from_label(c: Column | str, mapping: Mapping = rules.LABELLED_AGE,
                   all_marker: str = rules.ALL_AGES_MARKER) -> Column:
    """Exact age labels to bands; other labels containing 'all ages' (any case) are ALL."""
    c = _col(c)
    return F.coalesce(lookup(c, mapping),
                      F.when(F.lower(c).contains(all_marker), F.lit(rules.AGE_ALL)))


def age_from_range_text(c: Column | str, starts=rules.AGE_RANGE_STARTS,
                        last_band: str = rules.AGE_RANGE_LAST_BAND) -> Column:
    """Band free text that starts with ``a-b`` by the first number ``a``.

    Text is trimmed and upper-cased first; texts that do not start with
    digits, a hyphen and digits give NULL.
    """
    text = F.upper(strip(_col(c)))
    start = F.regexp_extract(text, r"^([0-9]+)-[0-9]+", 1)
    a = F.when(start != "", start.try_cast("bigint"))
    expr = None
    for bound, band in starts:
        expr = F.when(a < bound, F.lit(band)) if expr is None else expr.when(a < bound, F.lit(band))
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(last_band)))


def age_from_id_range(c: Column | str, ranges=rules.AGE_ID_RANGES) -> Column:
    """Band numeric age ids by fixed inclusive id ranges; other text gives NULL."""
    n = strip(_col(c)).try_cast("int")
    expr = None
    for low, high, band in ranges:
        cond = n.between(low, high)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.otherwise(F.lit(None).cast("string"))


def strip(c: Column) -> Column:
    """Text without white space of any kind at either end."""
    return F.btrim(c, F.lit(" \t\n\r\f\v\u00a0"))


def number_or_null(c: Column | str) -> Column:
    """A number held as text: NULL, the text NULL and empty text are NULL; other text must be a number."""
    c = _col(c)
    return F.when((c != "NULL") & (c != ""), c.cast("double"))


def null_to_zero(c: Column | str) -> Column:
    """A measure held as text: NULL, the text NULL and empty text are 0.0.

    Any other text is cast to double under ANSI rules, so text that is not a
    number fails the job instead of silently becoming 0.
    """
    c = _col(c)
    return (F.when(c.isNull() | (c == "NULL") | (c == ""), F.lit(0.0))
            .otherwise(c.cast("double")))


def measure_or_zero(c: Column | str) -> Column:
    """A numeric measure where NULL counts as 0."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))


def round_half_away(x: Column | str, scale: int = 2, precision: int = 15) -> Column:
    """Round a double to ``decimal(precision, scale)``, halves away from zero.

    The tie is decided on the exact binary value of the double, not on its
    shortest text: 2806.505 (stored as 2806.50500000000010...) gives 2806.51
    while 1.005 (stored as 1.00499999999999989...) gives 1.00.  Values too
    large for the column fail the job (ANSI cast) instead of turning NULL.

    Spark's own decimal cast rounds the shortest decimal text of the double,
    which differs from the exact value only when that text is itself a tie.
    In that case the sign of ``x - tie`` is computed exactly with Dekker's
    error-free product, using plain double arithmetic.
    """
    x = _col(x).cast("double")
    factor = 2 * 10 ** scale                   # the tie times factor is an odd integer
    half_step = F.lit(Decimal(5).scaleb(-(scale + 1)))
    d = x.cast(T.DecimalType(38 - 8, scale + 6))  # shortest text, a few extra digits
    scaled = d * F.lit(factor)
    is_tie = (scaled == F.floor(scaled)) & (F.pmod(scaled, F.lit(2)) == 1)
    a = scaled.cast("double")
    p = x * F.lit(float(factor))
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(float(factor)) - p) + lo * F.lit(float(factor))
    diff = (p - a) + err                        # sign of (factor * x - a), exactly
    away = (diff == 0) | ((diff > 0) & (a > 0)) | ((diff < 0) & (a < 0))
    tie_value = F.when(away == (d > 0), d + half_step).otherwise(d - half_step)
    rounded = F.when(is_tie, tie_value).otherwise(F.round(d, scale))
    return rounded.cast(T.DecimalType(precision, scale))

