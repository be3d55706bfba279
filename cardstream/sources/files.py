"""Text files as line tables, and a streaming file sink's folder with its commit log.

``read_lines`` turns a folder of text files into one row per line
(``line_id, file_name, line_no, line_text``), the input of CSV ingestion and
of the BI extract.  Line numbers are exact without gathering a file in one
task: a file is read as splits, each split keeps its lines in order, so a
line's number is the lines of the earlier splits of its file plus its
position in its own split.  Only a per-split summary (one row per split) is
aggregated and joined back.

``read_records`` gives one row per CSV record instead, which a line break inside
quotes does not end.  A file need not be read from its start for that: only
lines with an odd number of quotes open or close such a record, and these few
are paired off in the order of the file.

``read_sink_folder`` reads what a Structured Streaming file sink wrote: its
part files as lines and its commit log (``_spark_metadata``) as one row per
committed file, so consumers can skip parts a failed batch left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Lines of a file that are matched to its multi-line records in one group.
LINES_TOGETHER = 1024

_LOG_ENTRY = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("modificationTime", T.LongType()),
    T.StructField("action", T.StringType()),
])


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per line of the text files under ``path``, numbered from 1 per file.

    Line ends (``\\n``, ``\\r\\n``, ``\\r``) are removed; a byte-order mark stays
    on line 1 for the parser to handle.
    """
    return _numbered_lines(spark, path, glob).select("line_id", "file_name", "line_no", "line_text")


def _numbered_lines(spark: SparkSession, path: str, glob: str | None, **options: str) -> DataFrame:
    """Lines with their number and the path of their file."""
    reader = spark.read.options(**options)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    # Ids are consecutive inside a split's run of rows, so the first id and
    # the row count of each split place every line.
    splits = raw.groupBy("_path", "_block").agg(F.min("line_id").alias("_first_id"),
                                                F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_lines_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(splits, ["_path", "_block"])
    line_no = (F.col("_lines_before") + F.col("line_id") - F.col("_first_id") + 1).cast("int")
    return numbered.select("line_id", "_path", "file_name", line_no.alias("line_no"), "line_text")


def read_records(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per record of the CSV files under ``path``, in the columns of ``read_lines``.

    ``line_no`` is the record's first line and ``line_text`` all of its text.
    Quotes inside a quoted field are doubled.  A carriage return before a line's
    end stays.  A quote that is never closed takes the rest of the file into
    one record, as in any CSV reader.
    """
    lines = _numbered_lines(spark, path, glob, lineSep="\n")
    odd = lines.where(F.regexp_count("line_text", F.lit('"')) % 2 == 1)
    in_file = Window.partitionBy("_path").orderBy("line_no")
    bucket = F.floor(F.col("line_no") / LINES_TOGETHER)
    last = F.coalesce(F.col("_next"), F.col("line_no"))
    spans = (odd.select("_path", "line_no", F.lead("line_no").over(in_file).alias("_next"),
                        F.row_number().over(in_file).alias("_n")).where(F.col("_n") % 2 == 1)
             .select(F.col("_path").alias("_in"), F.col("line_no").alias("_first"), last.alias("_last"),
                     F.explode(F.sequence(bucket, F.floor(last / LINES_TOGETHER))).alias("_bucket")))
    placed = lines.join(spans, (F.col("_path") == F.col("_in")) & (bucket == F.col("_bucket"))
                        & F.col("line_no").between(F.col("_first"), F.col("_last")), "left")
    pieces = F.array_sort(F.collect_list(F.struct("line_no", "line_text")))
    joined = (placed.where(F.col("_first").isNotNull()).groupBy("_path", "file_name", "_first")
              .agg(F.min("line_id").alias("line_id"), pieces.alias("_pieces"))
              .select("line_id", "file_name", F.col("_first").alias("line_no"),
                      F.array_join("_pieces.line_text", "\n").alias("line_text")))
    return placed.where(F.col("_first").isNull()).select(*joined.columns).unionByName(joined)


def read_commit_log(spark: SparkSession, sink_path: str) -> DataFrame:
    """Committed files of a file sink: ``file_name, batch_id, file_size, modified_ts, action``.

    Each log file ``_spark_metadata/<batch>`` lists the files that batch added.
    Compacted log files carry the entries of earlier batches under the
    compaction batch's number.  Files whose last entry is a delete are left out.
    """
    log_dir = f"{sink_path.rstrip('/')}/_spark_metadata"
    # File sources skip paths whose names start with '_', so the log files
    # (small: one per batch) are matched by name and read whole here.
    logs = spark.sparkContext.wholeTextFiles(f"{log_dir}/[0-9]*").toDF(["_file", "_text"])
    lines = logs.select(F.explode(F.split("_text", "\n")).alias("value"),
                        F.regexp_extract("_file", r"([^/]+)$", 1).alias("_log"))
    entries = (lines.where(F.col("value").startswith("{"))
               .select(F.from_json("value", _LOG_ENTRY).alias("e"),
                       F.regexp_extract("_log", r"^([0-9]+)", 1).cast("long").alias("batch_id")))
    latest = entries.groupBy(F.col("e.path").alias("path")).agg(
        F.max_by(F.struct("e", "batch_id"), "batch_id").alias("last"))
    return (latest.where(F.col("last.e.action") == "add")
            .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                    F.col("last.batch_id").alias("batch_id"),
                    F.col("last.e.size").alias("file_size"),
                    F.timestamp_millis(F.col("last.e.modificationTime")).alias("modified_ts"),
                    F.col("last.e.action").alias("action")))


def read_sink_folder(spark: SparkSession, sink_path: str) -> tuple[DataFrame, DataFrame]:
    """(records of the files in the sink folder, commit log of the sink)."""
    return read_records(spark, sink_path), read_commit_log(spark, sink_path)
