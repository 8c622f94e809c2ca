"""Sort keys for record order.

Default order: text by its UTF-8 bytes (Spark's binary string order, no
locale), then num as a signed number, then the whole line by bytes, so that
records with equal keys but different lines (`7. a`, `007. a`) still have a
fixed order.

Compat order matches files sorted by older single-machine sorters, which
compared each string together with its terminating LF, so a string holding
a byte below LF sorts before its own prefix (`a<TAB>b` before `a`), and
read numbers as 32-bit unsigned values, so -1 sorts as 4294967295.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UINT32_RANGE = 4294967296


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_key(num="num", text="text", line="line", compat=False) -> list[Column]:
    """Key columns for ascending record order; `compat` may be a Column."""
    n, t, ln = _col(num), _col(text), _col(line)
    if isinstance(compat, bool):
        if not compat:
            return [t, n, ln]
        return [F.concat(t, F.lit("\n")), F.pmod(n, F.lit(UINT32_RANGE)), ln]
    return [F.when(compat, F.concat(t, F.lit("\n"))).otherwise(t),
            F.when(compat, F.pmod(n, F.lit(UINT32_RANGE))).otherwise(n),
            ln]


def key_struct(num="num", text="text", line="line", compat=False) -> Column:
    """The sort key as one comparable struct (fields compare in order)."""
    k = sort_key(num, text, line, compat)
    return F.struct(k[0].alias("k1"), k[1].alias("k2"), k[2].alias("k3"))
