"""Column expressions for turning raw extract text into typed values.

Every helper returns a Spark ``Column`` built from built-in functions, so the
work stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers of delivered CSV extracts. A field whose text equals one
# of these exactly (case and white space included) is treated as missing.
NA_TOKENS = (
    "", "N/A", "n/a", "NA", "<NA>", "#N/A", "#N/A N/A", "#NA", "NULL", "null",
    "NaN", "-NaN", "nan", "-nan", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Characters with the Unicode White_Space property, as a Java regex class body.
WHITE_SPACE_CLASS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# The same characters as a plain string, for trimming without a regular expression.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# All patterns end in \z: unlike $, it does not match before a final line break.
# Plain decimal text: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Plain decimal text with at most a minus sign, as the dashboard reader accepts.
PLAIN_DECIMAL_MINUS = r"^-?[0-9]+(\.[0-9]+)?\z"
# Whole number text, optionally with a zero fraction such as ``47.0``.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?\z"
# Unsigned whole number text, optionally with a zero fraction such as ``30.0``.
UNSIGNED_WHOLE_NUMBER = r"^[0-9]+(\.0+)?\z"
# ISO calendar date text.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MONEY = "decimal(10,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The marker list as one SQL list, so a column's marker test is a single expression.
_NA_LIST = ", ".join(_sql_text(t) for t in NA_TOKENS)


def null_markers(c: str | Column) -> Column:
    """The text, or null when it is exactly one of the missing-value markers."""
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN CAST({name} AS STRING) IN ({_NA_LIST}) THEN NULL ELSE CAST({name} AS STRING) END")
    return F.when(~c.isin(*NA_TOKENS), c)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (``str.strip`` semantics)."""
    return F.btrim(col(c), F.lit(WHITE_SPACE_CHARS))


def upper_strip(c: str | Column) -> Column:
    return F.upper(strip(c))


def is_plain_decimal(c: str | Column, pattern: str = PLAIN_DECIMAL) -> Column:
    return col(c).rlike(pattern)


def money_or_null(c: str | Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """decimal(10,2) for plain decimal text that fits, else null."""
    c = col(c)
    return F.when(c.rlike(pattern), c.try_cast(MONEY))


def money_or_zero(c: str | Column) -> Column:
    """Amount parsing of the cleansing step.

    Plain decimal text gives its value (negatives stay); missing or unparseable
    text gives 0; a number too large for decimal(10,2) gives null so that the
    overflow stays visible to the type-bound checks instead of turning into 0.
    """
    c = col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(MONEY)).otherwise(F.lit(0).cast(MONEY))


def truncated_int(c: str | Column, default: int | None, dtype: str = "smallint") -> Column:
    """Integer part of plain decimal text (truncation toward zero).

    The integer digits are cut from the text itself, so the result is exact for
    any number of digits. ``default`` replaces missing or unparseable text; a
    value outside ``dtype`` gives null.
    """
    c = col(c)
    # Once the text is known to be a plain decimal, its integer part is everything before the point.
    whole = F.substring_index(c, ".", 1).try_cast(dtype)
    if default is None:
        return F.when(c.rlike(PLAIN_DECIMAL), whole)
    return F.when(c.rlike(PLAIN_DECIMAL), whole).otherwise(F.lit(default).cast(dtype))


def whole_number(c: str | Column, pattern: str = WHOLE_NUMBER, dtype: str = "smallint") -> Column:
    """The integer for whole-number text (``47`` or ``47.0``), else null."""
    c = col(c)
    return F.when(c.rlike(pattern), F.substring_index(c, ".", 1).try_cast(dtype))


def iso_date_or_null(c: str | Column) -> Column:
    """The date for valid ``yyyy-MM-dd`` text, else null (``2023-02-30`` gives null)."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def iso_date_strict(c: str | Column, what: str) -> Column:
    """The date for ``yyyy-MM-dd`` text; null stays null; anything else fails the job."""
    c = col(c)
    parsed = iso_date_or_null(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid {what}: "), c)).cast("date"))
    )


def failing_on_date(c: str | Column, what: str, label: Column) -> Column:
    """``label``, but the job fails on a row whose date is neither null nor valid, whatever else is wrong with it."""
    c = col(c)
    invalid = c.isNotNull() & iso_date_or_null(c).isNull()
    return F.when(invalid, F.raise_error(F.concat(F.lit(f"invalid {what}: "), c)).cast("string")).otherwise(label)


def raw_number(c: str | Column) -> Column:
    """The value of plain decimal text as a double, for range checks on raw input."""
    c = col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
