"""Typed transactions rebuilt from the CSV parts of the feed, for when the topic no longer holds them.

In these parts a quote inside a quoted field is written as \\" and a backslash
as \\\\, and a quoted field may hold line ends.  Whether a line begins inside
quotes depends on all lines before it.  No task reads a file from its start for
that: each line tells how it ends in either case, and these answers are put
together first within blocks of lines and then from block to block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardstream.functions.csv_text import is_blank, trim_space
from cardstream.operators.extract import committed_parts
from cardstream.schema import ENRICHED_SCHEMA

BLOCK_LINES = 65_536

_INSIDE = r'(?:[^"\\]++|\\(?s:.)?+)*+'
#: Fields up to one that a quote opens and nothing closes.
_OPEN_AT_END = rf'^\s*+(?:(?:"{_INSIDE}"[^,]*+|[^",][^,]*+)?+,)*+"{_INSIDE}$'
_FIELD = rf'(?:"{_INSIDE}"(?=,|\z)|(?!")[^,]*+)'

_INTEGER = r"^-?[0-9]+$"
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
_FORMS = {"int": _INTEGER, "double": _NUMBER, "timestamp": _TIMESTAMP}


def _open_before(rows: DataFrame, before: WindowSpec, name: str, start: Column) -> DataFrame:
    """Whether quotes are open (1) or not (0) where each row begins.

    ``plain`` and ``quoted`` say whether they are open at a row's end if they
    were closed or open at its beginning.  A row with two equal answers settles
    the matter for those after it; one with the answers 1 and 0 turns it round.
    """
    turns = F.when((F.col("plain") == 1) & (F.col("quoted") == 0), 1).otherwise(0)
    rows = rows.withColumn("_turns", F.coalesce(F.sum(turns).over(before), F.lit(0)))
    settled = F.when(F.col("plain") == F.col("quoted"), F.col("plain") + F.col("_turns"))
    return (rows.withColumn("_settled", F.last(settled, ignorenulls=True).over(before))
            .withColumn(name, (F.coalesce("_settled", start) + F.col("_turns")) % 2).drop("_settled", "_turns"))


def feed_records(part_lines: DataFrame, sink_log: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(file_name, line_no, record) of the committed parts, without headers and blank records.

    ``line_no`` is the record's first line.  A quote that is never closed takes
    the rest of its file into one record.
    """
    text = F.coalesce("line_text", F.lit(""))
    lines = (part_lines.join(committed_parts(sink_log), "file_name", "left_semi").where(F.col("line_no") > 1)
             .select("file_name", "line_no", text.alias("line_text"),
                     F.floor(F.col("line_no") / block_lines).alias("block"),
                     text.rlike(_OPEN_AT_END).cast("int").alias("plain"),
                     F.concat(F.lit('"'), text).rlike(_OPEN_AT_END).cast("int").alias("quoted")))
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    # How a block ends follows from its last line, for both ways in which the block can begin.
    for case, start in (("_closed", 0), ("_opened", 1)):
        lines = _open_before(lines, before, case, F.lit(start))

    def end(case: str) -> Column:
        return F.max_by(F.when(F.col(case) == 1, F.col("quoted")).otherwise(F.col("plain")), "line_no")

    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block").agg(
        end("_closed").alias("plain"), end("_opened").alias("quoted"),
        F.max(F.when(F.col("_closed") == 0, F.col("line_no"))).alias("_last_if_closed"),
        F.max(F.when(F.col("_opened") == 0, F.col("line_no"))).alias("_last_if_opened"))
    blocks = _open_before(blocks, earlier, "_begins", F.lit(0))
    last = F.when(F.col("_begins") == 1, F.col("_last_if_opened")).otherwise(F.col("_last_if_closed"))
    blocks = blocks.select("file_name", "block", "_begins", F.max(last).over(earlier).alias("_carried"))
    placed = (lines.join(blocks, ["file_name", "block"])
              .withColumn("_open", F.when(F.col("_begins") == 1, F.col("_opened")).otherwise(F.col("_closed"))))
    first = F.max(F.when(F.col("_open") == 0, F.col("line_no"))).over(in_block)
    placed = placed.withColumn("_first", F.coalesce(first, "_carried"))
    single = (F.col("_open") == 0) & (F.col("plain") == 0)
    pieces = F.array_sort(F.collect_list(F.struct("line_no", "line_text")))
    joined = (placed.where(~single).groupBy("file_name", F.col("_first").alias("line_no"))
              .agg(F.array_join(pieces["line_text"], "\n").alias("record")))
    records = placed.where(single).select("file_name", "line_no", F.col("line_text").alias("record")).unionByName(joined)
    return records.withColumn("record", trim_space(F.col("record"))).where(~is_blank(F.col("record")))


def _is_valid() -> Column:
    return F.col("record").rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{len(ENRICHED_SCHEMA) - 1}}}\z")


def rejected_records(records: DataFrame) -> DataFrame:
    """Records with another number of fields, an unclosed quote or text after a closing one."""
    return records.where(~_is_valid())


def restored_transactions(records: DataFrame) -> DataFrame:
    """The other records in the columns of the feed, after file_name and line_no; repeats are kept.

    An empty field is null and an empty quoted one is ''.  Text in a field of
    another type that does not have its form gives null.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(f",({_FIELD})"), F.lit(1))
    fields = F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), r'\\(["\\])', "$1"))
        .when(f != "", f))
    rows = records.where(_is_valid()).select("file_name", "line_no", F.explode(F.array(fields)).alias("f"))

    def typed(i: int, kind: str) -> Column:
        value = F.col("f")[i]
        return value if kind == "string" else F.when(value.rlike(_FORMS[kind]), value.try_cast(kind))

    return rows.select("file_name", "line_no", *[typed(i, f.dataType.simpleString()).alias(f.name)
                                                 for i, f in enumerate(ENRICHED_SCHEMA)])
