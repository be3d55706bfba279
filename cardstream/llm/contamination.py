"""Benchmark questions that leaked into documents, also with other numbers, names or units.

Texts become templates: numbers, units after a number and capitalised names
inside a sentence turn into typed placeholders, and punctuation goes.  A name
of several words is one placeholder.  All windows of benchmark and document
templates are hashed.  An item's windows are so short that any place where
enough of its words agree must share some of them, and the least number is
known.  Where that many match, the whole item is laid over the document and
compared word by word.
Slots are checked for consistency: a value of the item may stay, or become one
other value throughout, also one that another value becomes.  If it stays in
some places only, the others count as wrong words.  If it becomes several new
values and stays nowhere, the likeness is taken for an accident.

Everything is built from DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm.tables import among, id_texts, stored
from cardstream.session import read_table

#: Longer windows than this are not needed to tell texts apart.
LONGEST_WINDOW = 4
#: Share of an item's words that must stand in their places in the document.
LEAST_PERCENT = 80
UNITS = ("mm cm m km in ft yd mi mg g kg oz lb ml l s sec min h hr hours days weeks months years "
         "usd eur gbp dollars euros pounds percent degrees mph kmh watts volts")
#: Private-use characters that mark a name, a slot of a template, and where a name's words were joined.
_NAME_MARK, _SLOT_MARK, _JOINT = "", "", ""


def marked_words(text: Column) -> Column:
    """The text's words, one space after each, with names marked and joined, and other punctuation removed."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{_NAME_MARK}{_SLOT_MARK}{_JOINT}]", " ")
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", _NAME_MARK)
    text = F.regexp_replace(text, rf"({_NAME_MARK}[\p{{L}}\p{{N}}]++) (?={_NAME_MARK})", f"$1{_JOINT}")
    inside = r"(?<=[0-9])[.,](?=[0-9])"
    text = F.regexp_replace(text, rf"(?:(?!{inside})[^\p{{L}}\p{{N}}{_NAME_MARK}{_JOINT}])+", " ")
    return F.concat(F.ltrim(F.rtrim(text)), F.lit(" "))


def template(words: Column) -> Column:
    """Marked words in lower case, with a typed placeholder for each number, unit and name."""
    text = F.regexp_replace(words, rf"{_NAME_MARK}[^ ]+", f"{_SLOT_MARK}name")
    text = F.regexp_replace(F.lower(text), r"(?<![^ ])[0-9][^ ]*+", f"{_SLOT_MARK}number")
    return F.regexp_replace(text, rf"(?<={_SLOT_MARK}number )(?:{UNITS.replace(' ', '|')})(?= )", f"{_SLOT_MARK}unit")


def _array(words: Column) -> Column:
    return F.split(F.rtrim(words), " ")


def _window_hashes(length: str) -> Column:
    """Hash of each run of `length` words of the template in column form."""
    return F.expr(f"transform(sequence(1, size(form) - {length} + 1), i -> xxhash64(slice(form, i, {length})))")


def _windows(items: DataFrame, percent: int) -> DataFrame:
    """(item, size, length, least, offset, hash) of all windows of the items.

    If at most `misses` of an item's words are wrong, they leave a run of size
    div (misses + 1) right words somewhere, and each spoils at most `length`
    windows; `least` windows stay.
    """
    return (items.select("item", "form", F.size("form").alias("size"))
            .withColumn("misses", F.expr(f"cast(size * {100 - percent} div 100 as int)"))
            .withColumn("length", F.expr(f"cast(least({LONGEST_WINDOW}, size div (misses + 1)) as int)"))
            .select("item", "size", "length", F.expr("size + 1 - (misses + 1) * length").alias("least"),
                    F.posexplode(_window_hashes("length")).alias("offset", "hash")))


def _hits(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, item, size, start): where an item may begin in a document, in template words."""
    lengths = F.array(*[F.lit(r["length"]) for r in windows.select("length").distinct().collect()]).cast("array<int>")
    return (texts.select("doc_id", _array(template(marked_words(F.col("text")))).alias("form"))
            .select("doc_id", "form", F.explode(lengths).alias("length")).where("size(form) >= length")
            .select("doc_id", F.posexplode(_window_hashes("length")).alias("place", "hash")).join(windows, "hash")
            .groupBy("doc_id", "item", "size", "least", (F.col("place") - F.col("offset")).alias("start")).count()
            .where("count >= least").select("doc_id", "item", "size", "start"))


def contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """(doc_id, item_id, first_word, percent, new_values): the items found in docs (doc_id, text).

    `percent` of the item's words stand in the document from word `first_word`
    on; `new_values` says whether any slot was filled differently.  An item
    found at several places is reported at the best, the first among equals.
    An item that consists of numbers and names only is found with its own values only.
    Null and empty texts on either side match nothing, nor do rows without a
    doc_id.  Repeated rows give one result.  Other columns are not read.
    """
    items = benchmark.select(F.col("item_id"), marked_words(F.col("text").cast("string")).alias("words")).distinct()
    items = stored(items.select("item_id", F.xxhash64("item_id", "words").alias("item"), _array("words").alias("raw"),
                                _array(template(F.col("words"))).alias("form"))
                   .where("form[0] <> ''"), "benchmark_items")
    windows = stored(_windows(items, percent), "benchmark_windows")
    texts = id_texts(docs).where("doc_id is not null")
    hits = stored(_hits(texts, windows), "benchmark_hits")
    by_document = hits.groupBy("doc_id").agg(F.collect_list(F.struct("item", "size", "start")).alias("hits"))
    # Only the words under an item go on from here, not the whole document once for each hit.
    places = (among(texts, hits).join(by_document, "doc_id").select("doc_id", "hits", marked_words(F.col("text")).alias("words"))
              .select("doc_id", "hits", _array("words").alias("raw"), _array(template(F.col("words"))).alias("form"))
              .select("doc_id", "raw", "form", F.explode("hits").alias("hit"))
              .select("doc_id", "hit.item", "hit.start", F.expr("greatest(hit.start, 0)").alias("first"),
                      F.expr("slice(form, greatest(hit.start, 0) + 1, hit.size)").alias("doc_form"),
                      F.expr("slice(raw, greatest(hit.start, 0) + 1, hit.size)").alias("doc_raw"),
                      F.expr("size(split(array_join(slice(raw, 1, greatest(hit.start, 0)), ' '),"
                             f" '{_JOINT}')) - 1").alias("joints"))
              .join(items, "item"))
    # Position i of the item lies on word start + i of the document, if there is one.
    places = places.withColumn("pairs", F.expr(
        "transform(form, (w, i) -> struct(w as item, raw[i] as item_value,"
        " get(doc_form, start - first + i) as doc, get(doc_raw, start - first + i) as doc_value))"))
    places = places.withColumn("slots", F.expr(
        f"array_distinct(transform(filter(pairs, p -> p.item <=> p.doc and p.item like '{_SLOT_MARK}%'),"
        " p -> struct(p.item_value, p.doc_value)))"))
    places = places.withColumn("unchanged", F.expr("filter(slots, s -> s.item_value = s.doc_value).item_value"))
    places = places.withColumn("replaced", F.expr(
        "filter(slots, s -> not array_contains(unchanged, s.item_value)).item_value"))
    wrong = f"p.item like '{_SLOT_MARK}%' and p.item_value <> p.doc_value and array_contains(unchanged, p.item_value)"
    places = places.select(
        "doc_id", "item_id", (F.col("first") + F.col("joints")).alias("first_word"), "slots", "replaced",
        F.expr(f"exists(form, w -> w not like '{_SLOT_MARK}%')").alias("has_words"),
        F.expr("100 * size(filter(pairs, p -> p.item <=> p.doc and"
               f" not ({wrong}))) / size(pairs)").alias("percent"))
    places = places.withColumn("new_values", F.expr("exists(slots, s -> s.item_value <> s.doc_value)"))
    return (places.where((F.col("percent") >= percent) & F.expr(
        "size(replaced) = size(array_distinct(replaced)) and (has_words or not new_values)"))
            .groupBy("doc_id", "item_id")
            .agg(F.min_by(F.struct("first_word", "percent",
                                   "new_values"),
                          F.struct(-F.col("percent"), "first_word")).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
