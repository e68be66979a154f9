"""Column expressions that turn landed text into keys and typed values.

Every function here returns a ``pyspark.sql.Column`` built only from Spark's
built-in expressions, so it stays inside whole-stage code generation and never
ships a row to Python.  Bad text never raises: it parses to NULL, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Landed dates are month/day/year with one- or two-digit month and day and a
# four-digit year, with nothing around them.
DATE_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DATE_FORMAT = "M/d/yyyy"
# An integer field: optional sign, digits, optional fraction ('.' alone is 0).
INT_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]*)$"
MONEY_TYPE = "decimal(18,2)"
# Every character that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: ColumnOrName) -> Column:
    """Removes leading and trailing white space (any Unicode white space)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def hash_key(*parts: ColumnOrName, null_safe: bool = False) -> Column:
    """Signed 64-bit surrogate key of one or more natural-key parts.

    Starts from seed 42 and folds XXH64 over the UTF-8 bytes of each non-NULL
    part, each part's hash seeding the next; NULL parts are skipped, so
    ``('a', NULL)`` and ``(NULL, 'a')`` share a key and an all-NULL key is 42.
    Case and spaces matter.  With ``null_safe=True`` each part's NULL flag is
    hashed too, so NULL positions keep keys apart.
    """
    cols = [_col(p).cast("string") for p in parts]
    if null_safe:
        cols = [c for p in cols for c in (p.isNull(), p)]
    return F.xxhash64(*cols)


def text_digest(*parts: ColumnOrName) -> Column:
    """SHA-256 of several texts, 32 bytes: equal only if all parts are, NULL being equal to NULL alone.

    The length of every part goes in before the texts, so no two lists of parts are written alike.
    """
    cols = [_col(p) for p in parts]
    lengths = [F.coalesce(F.octet_length(c).cast("string"), F.lit("-")) for c in cols]
    return F.unhex(F.sha2(F.concat(F.concat_ws(",", *lengths), F.lit(";"), F.concat_ws("", *cols)), 256))


def parse_date(c: ColumnOrName) -> Column:
    """``M/d/yyyy`` text to a date; other shapes and impossible days give NULL."""
    text = _col(c)
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.try_to_date(text, DATE_FORMAT))


DOUBLE_TEXT_PATTERN = r"^(?i:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[df]?|nan)$"


def _written_plainly(text: ColumnOrName, number: Column) -> Column:
    """True where text is just as Spark writes the number, so that no trimming or pattern is needed to accept it."""
    return number.cast("string") == _col(text)


def parse_int(c: ColumnOrName) -> Column:
    """Integer text to an int, truncating a fraction toward zero.

    Surrounding white space and a sign are allowed; ``'.'`` is 0.  Exponents,
    other text and values beyond 32 bits give NULL.
    """
    text = trim_space(c)
    whole = F.substring_index(text, ".", 1)
    number = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    plain = _col(c).try_cast("int")
    return F.when(_written_plainly(c, plain), plain).otherwise(F.when(text.rlike(INT_TEXT_PATTERN), number))


def parse_decimal(c: ColumnOrName) -> Column:
    """Money text to ``decimal(18,2)``, rounding half away from zero.

    Plain and exponent notation are accepted; currency signs, decimal commas
    and values too large for 18 digits give NULL.
    """
    return trim_space(c).try_cast(MONEY_TYPE)


def parse_double(c: ColumnOrName) -> Column:
    """Decimal or exponent notation with an optional ``d`` or ``f`` suffix, or ``NaN``, to a double, else NULL.

    Hexadecimal numbers, infinities and numbers beyond the range give NULL.
    """
    text = trim_space(c)
    value = F.when(text.rlike(DOUBLE_TEXT_PATTERN), text.try_cast("double"))
    finite = F.when(F.isnan(value) | (F.abs(value) < float("inf")), value)
    plain = _col(c).try_cast("double")
    return F.when(_written_plainly(c, plain) & (F.abs(plain) < float("inf")), plain).otherwise(finite)


def parse_failed(text: ColumnOrName, parsed: Column) -> Column:
    """True where text is present but does not parse."""
    return _col(text).isNotNull() & parsed.isNull()


def date_key(d: ColumnOrName) -> Column:
    """Integer ``yyyyMMdd`` key of a date; NULL for a NULL date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def null_default(c: ColumnOrName, value: str = "") -> Column:
    """Replaces NULL with a constant."""
    return F.coalesce(_col(c), F.lit(value))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """``first + ' ' + last`` with NULL parts as empty text; the space always stays."""
    return F.concat(null_default(first), F.lit(" "), null_default(last))


def avg_money(c: ColumnOrName) -> Column:
    """Mean of money values as ``decimal(18,2)``.

    ``avg`` of a ``decimal(18,2)`` is exact at six decimals (rounded half up),
    and the cast rounds half up again to cents; money never passes through a
    double.
    """
    return F.avg(_col(c)).cast(MONEY_TYPE)


def sum_money(c: ColumnOrName) -> Column:
    """Exact sum of money values as ``decimal(18,2)``; NULLs skipped, all-NULL gives NULL."""
    return F.sum(_col(c)).cast(MONEY_TYPE)


def normal_text(c: ColumnOrName) -> Column:
    """Trimmed, lower-cased text, for case- and space-blind comparison."""
    return F.lower(trim_space(c))
