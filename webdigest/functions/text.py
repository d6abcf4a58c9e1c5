"""Text helpers that keep Python's notion of white space on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points for which Python's str.isspace() is true; str.strip()
# removes exactly these from both ends.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove Python white space from both ends, as ``str.strip()`` does."""
    return F.btrim(col, F.lit(PY_WHITESPACE))


def ellipsize(col: Column, width: int = 20) -> Column:
    """Cut a value longer than ``width`` code points to ``width - 3`` plus ``...``.

    This is how a console table preview shortens long cells.
    """
    return F.when(F.char_length(col) > width, F.concat(F.substring(col, 1, width - 3), F.lit("..."))).otherwise(col)
