"""Expressions over CSV lines held as text: field counts, splitting, unquoting.

Lines stay in a string column and are taken apart with Java regular
expressions, so validation runs on the executors inside generated code and
does not depend on which columns a later step happens to read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loops are possessive, so that a long field does not use up the stack.
# A comma and the field after it, in which commas between two quotes don't count.
_NEXT_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'
# A quoted section where a backslash escapes the next character; an
# unterminated section runs to the end of the line.
_QUOTED_BACKSLASH = r'"(?:[^"\\]++|\\.)*+(?:"|\\?$)'


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def strip_bom(line: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(line, "^\ufeff", "")


def trim_space(line: Column) -> Column:
    """Trim leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(line, r"(?U)^\s+|\s+$", "")


def is_blank(line: Column) -> Column:
    return line.rlike(r"(?U)^\s*$")


def split_fields(line: Column) -> Column:
    """Standard CSV fields of a line: quoted commas stay inside, quotes are removed,
    doubled quotes become one.  An empty cell is ''."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_NEXT_FIELD), F.lit(1))
    return F.transform(raw, lambda f: F.when(
        f.rlike(r'^"(?:[^"]++|"")*+"$'),
        F.regexp_replace(F.regexp_extract(f, r'(?s)^"(.*)"$', 1), '""', '"')).otherwise(f))


def count_fields_backslash_quotes(line: Column) -> Column:
    """Field count counting commas outside quotes; inside quotes a backslash
    escapes the next character."""
    outside = F.regexp_replace(line, _QUOTED_BACKSLASH, "")
    return (F.length(outside) - F.length(F.regexp_replace(outside, ",", "")) + 1).cast("int")


def count_fields(line: Column) -> Column:
    """Field count of standard CSV: commas between quotes don't count, doubled quotes stand for one."""
    return F.regexp_count(F.concat(F.lit(","), line), F.lit(_NEXT_FIELD))


def count_fields_naive(line: Column) -> Column:
    """One plus the number of commas, quoted or not."""
    return (F.length(line) - F.length(F.regexp_replace(line, ",", "")) + 1).cast("int")
