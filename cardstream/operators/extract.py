"""Consolidate a streaming CSV sink's committed parts into one BI extract.

Input is the sink folder read as lines (``file_name, line_no, line_text``)
and its commit log (one row per committed file).  Only committed files named
``part-*.csv`` count, so parts a failed batch left behind never reach the
extract.  The extract takes its header from the first committed part with a
non-blank first line; line 1 of every part is dropped; other lines are
trimmed, blank ones skipped, and a line is kept when its field count equals
the header's.  Validation runs on the executors; only the final single-file
write is one task.
"""

from __future__ import annotations

import datetime
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.functions.csv_text import (count_fields, count_fields_backslash_quotes, count_fields_naive,
                                           is_blank, trim_space)

log = logging.getLogger(__name__)

PART_NAME = r"^part-.*\.csv$"


def committed_parts(sink_log: DataFrame) -> DataFrame:
    """Committed files that are CSV parts, with the batch that wrote them."""
    return (sink_log.where(F.col("file_name").rlike(PART_NAME))
            .groupBy("file_name").agg(F.min("batch_id").alias("batch_id")))


def _counter(naive: bool, standard: bool):
    return count_fields if standard else count_fields_naive if naive else count_fields_backslash_quotes


def _committed_lines(part_lines: DataFrame, sink_log: DataFrame, standard: bool) -> DataFrame:
    text = F.col("line_text")
    return part_lines.join(committed_parts(sink_log), "file_name", "inner").withColumn(
        "_trimmed", text if standard else trim_space(text))


def _header(lines: DataFrame) -> Column:
    """Trimmed line 1 of the first committed part (by batch, then name) where it is not blank."""
    first = (lines.where((F.col("line_no") == 1) & ~is_blank(F.col("_trimmed")))
             .select(F.min(F.struct("batch_id", "file_name", "_trimmed"))["_trimmed"].alias("h")))
    return first.select("h").scalar()


def classified_lines(part_lines: DataFrame, sink_log: DataFrame, *, naive: bool = False,
                     standard: bool = False) -> DataFrame:
    """Every line of a committed part with its role: header, blank, kept or rejected.

    ``standard`` is for parts in standard CSV, as our own feed writes them: a
    quote inside is doubled, a backslash is text, and outer spaces belong to
    the fields.
    """
    lines = _committed_lines(part_lines, sink_log, standard)
    count = _counter(naive, standard)
    header_fields = count(_header(lines))
    n = count(F.col("_trimmed"))
    role = (F.when(F.col("line_no") == 1, F.lit("header"))
            .when(is_blank(F.col("_trimmed")), F.lit("blank"))
            .when(n == header_fields, F.lit("kept"))
            .otherwise(F.lit("rejected")))
    return lines.select("file_name", "batch_id", "line_no",
                        F.col("_trimmed").alias("line_text"),
                        n.alias("field_count"), header_fields.alias("header_fields"),
                        role.alias("role"))


def extract_rows(part_lines: DataFrame, sink_log: DataFrame, *, naive: bool = False) -> DataFrame:
    """Lines that go into the extract, repeats kept."""
    return (classified_lines(part_lines, sink_log, naive=naive)
            .where(F.col("role") == "kept").select("file_name", "line_no", "line_text"))


def extract_rejects(part_lines: DataFrame, sink_log: DataFrame, *, naive: bool = False) -> DataFrame:
    """Non-blank data lines dropped for a wrong field count."""
    return (classified_lines(part_lines, sink_log, naive=naive)
            .where(F.col("role") == "rejected")
            .select("file_name", "line_no", "line_text", "field_count", "header_fields"))


def extract_report(part_lines: DataFrame, sink_log: DataFrame, *, naive: bool = False) -> DataFrame:
    """Per committed part: lines, blank lines, rows kept and rows rejected."""
    lines = classified_lines(part_lines, sink_log, naive=naive)
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("role") == "blank").alias("blank_lines"),
        F.count_if(F.col("role") == "kept").alias("data_rows"),
        F.count_if(F.col("role") == "rejected").alias("rejected_rows"),
    )
    parts = committed_parts(sink_log)
    zero = F.lit(0).cast("long")
    return parts.join(per_file, "file_name", "left").select(
        "file_name", "batch_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("lines", "blank_lines", "data_rows",
                                                          "rejected_rows")])


def refresh_extract(spark: SparkSession, part_lines: DataFrame, sink_log: DataFrame, target: str, *,
                    standard: bool = False) -> bool:
    """Bring the extract file ``target`` up to date with the committed parts of a feed.

    The file is written elsewhere and takes its lasting name when it is
    complete, so a reader finds either the old extract or the new one.  False,
    and no change, when the feed has no rows.  Fails if ``target`` is a file of
    another kind.
    """
    version = write_extract(spark, part_lines, sink_log, f"{target.rpartition('/')[0]}/versions", standard=standard)
    if version is None:
        return False
    publish_file(spark, f"{version}/data", target)
    return True


def publish_file(spark: SparkSession, folder: str, target: str) -> None:
    """Give the one text file in ``folder`` the name ``target``, in one step.

    A file of that name is replaced if it begins with the same line.
    """
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = fs.globStatus(Path(f"{folder}/part-*"))[0].getPath()
    if fs.exists(Path(target)):
        old, new = (spark.read.text(str(p)).first() for p in (target, finished.toString()))
        if old != new:
            raise FileExistsError(f"{target} is not an extract with the columns of the new one")
    rename = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(finished, fs.makeQualified(Path(target)), options)


def write_extract(spark: SparkSession, part_lines: DataFrame, sink_log: DataFrame, out_dir: str, *,
                  naive: bool = False, standard: bool = False, single_file: bool = True) -> str | None:
    """Write a new extract version as CSV text: the header once, then the kept lines.

    Each run writes a new folder ``<out_dir>/extract-<UTC time>-<id>`` and never
    touches earlier ones; readers take the newest.  Nothing is written when no
    line is kept, so the previous extract stays current.  With
    ``single_file`` the lines are sorted by (batch, file, line) across the
    cluster and streamed out by one writer, as a BI tool wants one file;
    otherwise every task writes its own part.  Rejected lines are written
    beside the extract as a log.  Returns the new folder, or None.
    """
    classified = classified_lines(part_lines, sink_log, naive=naive, standard=standard)
    kept = classified.where(F.col("role") == "kept")
    if kept.isEmpty():
        log.info("no valid rows in committed parts; previous extract left in place")
        return None
    header = _header(_committed_lines(part_lines, sink_log, standard))
    head = spark.range(1).select(F.lit(-1).cast("long").alias("batch_id"), F.lit("").alias("file_name"),
                                 F.lit(0).alias("line_no"), header.alias("line_text"))
    body = kept.select("batch_id", "file_name", "line_no", "line_text")
    ordered = head.unionByName(body).orderBy("batch_id", "file_name", "line_no")
    if single_file:
        ordered = ordered.coalesce(1)
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    target = f"{out_dir.rstrip('/')}/extract-{stamp}-{uuid.uuid4().hex[:8]}"
    ordered.select("line_text").write.text(f"{target}/data")
    rejected = classified.where(F.col("role") == "rejected").select(
        "file_name", "line_no", "line_text", "field_count", "header_fields")
    rejected.write.json(f"{target}/rejected_lines")
    log.info("extract written to %s/data; rejected lines logged in %s/rejected_lines", target, target)
    return target
