"""Column expressions that read numbers out of delivered text cells.

Feed files carry prices as text. These expressions decide, inside the JVM and
without any Python round trip, which cells spell a number and what it is.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a cell before it is read as a number.
_OUTER_SPACE = r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+$"

# A plain decimal: optional sign, digits, optional dot and digits.
# Leading zeros are allowed; a comma decimal point, units and exponents are not.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A whole number: optional sign and digits.
WHOLE_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(cell: Column | str) -> Column:
    """The cell without spaces, tabs and line breaks at either end."""
    return F.regexp_replace(_col(cell), _OUTER_SPACE, "")


def is_decimal_text(cell: Column | str) -> Column:
    """True when the trimmed cell spells a plain decimal number."""
    return trimmed(cell).rlike(DECIMAL_TEXT)


def decimal_from_text(cell: Column | str) -> Column:
    """The DOUBLE a cell spells as a plain decimal, else NULL.

    Never raises, whatever the session's ANSI setting: text such as ``abc``,
    ``12 EUR``, ``1,5`` or an empty cell gives NULL.
    """
    t = trimmed(cell)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def whole_from_text(cell: Column | str) -> Column:
    """The BIGINT a cell spells as a whole number, else NULL (also on overflow)."""
    t = trimmed(cell)
    return F.when(t.rlike(WHOLE_TEXT), t.try_cast("bigint"))


def bad_number_text(cell: Column | str) -> Column:
    """True when the trimmed cell is not empty and does not spell a number."""
    t = trimmed(cell)
    return F.coalesce((t != F.lit("")) & ~t.rlike(DECIMAL_TEXT), F.lit(False))


def decimal_with_any_mark(cell: Column | str) -> Column:
    """The DOUBLE a cell spells with a comma or a dot as decimal mark (``12,50`` is 12.5), else NULL."""
    t = trimmed(cell)
    return F.when(t.rlike(r"^[+-]?[0-9]+([.,][0-9]+)?$"), F.replace(t, F.lit(","), F.lit(".")).try_cast("double"))


# Every character with the Unicode property White_Space.
UNICODE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def canonical_text(text: Column | str) -> Column:
    """The text in Unicode's NFKC form and language-neutral lower case, without outer white space.

    A Python function on Arrow batches, since Spark can't normalise text: use it on distinct values.
    """

    def canonical(texts: pa.Array) -> pa.Array:
        forms = (None if t is None else unicodedata.normalize("NFKC", t).lower().strip(UNICODE_SPACE) for t in texts.to_pylist())
        return pa.array(forms, pa.string())

    return F.arrow_udf(canonical, "string")(_col(text))
