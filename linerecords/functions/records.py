"""Column expressions for `Number. String` record lines.

A record line is `<number>. <string>`: the number is read like C's `atoi`
(leading white space, an optional sign, the longest run of digits, 0 when
there are none), and the string is everything after the first dot except
the one character right after that dot. All expressions here are built-in
Spark SQL functions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading white space that `atoi` skips: space, tab, CR, vertical tab, form feed.
NUMBER_PATTERN = r"^[ \t\r\x0B\f]*([+-]?[0-9]+)"

NO_DOT = "no_dot"
NOTHING_AFTER_DOT = "nothing_after_dot"
NUMBER_OVERFLOW = "number_overflow"

BOM = "\ufeff"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_bytes(line="line") -> Column:
    """Size of a line in its file: its UTF-8 bytes plus one LF."""
    return F.octet_length(_col(line)).cast("long") + F.lit(1)


def number_digits(line="line") -> Column:
    return F.regexp_extract(_col(line), NUMBER_PATTERN, 1)


def parse_num(line="line") -> Column:
    """The record's number; NULL only when its digits overflow 64 bits."""
    digits = number_digits(line)
    return F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))


def parse_text(line="line") -> Column:
    """Everything after the first dot, minus the one character after it."""
    ln = _col(line)
    return F.substr(ln, F.instr(ln, ".") + F.lit(2))


def malformed_reason(line="line") -> Column:
    """Why a line cannot be parsed, or NULL when it is well formed."""
    ln = _col(line)
    dot = F.instr(ln, ".")
    digits = number_digits(ln)
    return (F.when(dot == 0, F.lit(NO_DOT))
            .when(dot == F.char_length(ln), F.lit(NOTHING_AFTER_DOT))
            .when((digits != "") & digits.try_cast("long").isNull(), F.lit(NUMBER_OVERFLOW)))


def format_line(num="num", text="text") -> Column:
    """`<num>. <text>` with the number in plain decimal."""
    return F.concat(_col(num).cast("string"), F.lit(". "), _col(text))


def format_guard(num="num", text="text", what: str = "record") -> Column:
    """True for a row that can be formatted; raises for NULL or an LF.

    Used as a filter so the check runs even when later steps drop the columns.
    """
    n, t = _col(num), _col(text)
    bad = n.isNull() | t.isNull() | (F.instr(t, "\n") > 0)
    return F.when(bad, F.raise_error(F.concat(
        F.lit(f"cannot format {what}: NULL field or LF in text; num="),
        F.coalesce(n.cast("string"), F.lit("NULL"))))).otherwise(F.lit(True))


def strip_bom(line="line", line_no="line_no") -> Column:
    """Drop one U+FEFF at the very start of a file (line 1 only)."""
    ln = _col(line)
    return F.when((_col(line_no) == 1) & ln.startswith(BOM), F.substr(ln, F.lit(2))).otherwise(ln)
