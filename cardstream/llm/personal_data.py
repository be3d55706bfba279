"""Personal data in texts: fixed patterns, and identifiers learned from their context.

Four kinds have a form of their own: e-mail addresses, IP addresses, payment
cards and phone numbers.  Other identifiers (account numbers, badge codes) do
not, but they stand in the same contexts.  The entities found by form are the
seeds.  The two words before an entity are a lexical pattern; patterns and the
values they introduce form a graph.  A pattern is as good as the share of its
distinct values that are known, a value as good as its best pattern, and
values that become trusted support further patterns in the next round.
Values introduced by a trusted pattern are reported with the pattern's kind.

Everything is built from DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.llm.tables import id_texts, stored
from cardstream.session import read_table

ROUNDS = 3
#: A pattern is trusted from this score and this many distinct known values on.
LEAST_SCORE = 0.6
LEAST_VALUES = 5

KINDS = ["email", "ip", "card", "phone"]
#: Possessive loops and starts at the edge of a run keep long runs of one character linear;
#: \G is the end of the match before.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Anything else that could be an identifier: six characters or more with at least four digits.
IDENTIFIER = r"(?<![\p{L}\p{N}_-])(?=[\p{L}_-]*+[0-9][\p{L}_-]*+[0-9][\p{L}_-]*+[0-9][\p{L}_-]*+[0-9])[\p{L}\p{N}_-]{6,}+"
SPAN = "struct<kind: int, start: int, end: int, value: string, before: string>"
#: Matches of a text are handled in blocks of this size, so that a text may hold any number of them.
BLOCK = 256


def _with(value: str, name: str, then: str) -> str:
    """SQL that computes ``value`` once and uses it as ``name``."""
    return f"transform(array({value}), {name} -> {then})[0]"


def _blocks(items: str) -> str:
    return f"transform(sequence(0, greatest(size({items}) - 1, 0) div {BLOCK}), i -> slice({items}, i * {BLOCK} + 1, {BLOCK}))"


def matches(text: str, pattern: str, kind: int) -> str:
    """SQL for the spans of a pattern in a column, with the two words before each.

    The gaps between matches come from splitting at the pattern, and their
    lengths give the positions.  The words are read backwards from the match.
    """
    quoted = pattern.replace("\\", "\\\\")
    found, gaps = f"regexp_extract_all({text}, '{quoted}', 0)", f"split({text}, '{quoted}', -1)"
    pairs = f"filter(zip_with({found}, {gaps}, (v, g) -> struct(v as value, g as gap)), m -> m.value is not null)"
    words = r"lower(reverse(regexp_extract(reverse(m.gap), '^\\s*+(\\S++\\s++\\S++)', 1)))"
    spans = f"""aggregate(block, struct(done.at as at, cast(array() as array<{SPAN}>) as spans),
        (part, m) -> struct(part.at + length(m.gap) + length(m.value) as at,
            concat(part.spans, array(struct({kind} as kind, part.at + length(m.gap) as start,
                part.at + length(m.gap) + length(m.value) as end, m.value as value, {words} as before))) as spans))"""
    every = f"""aggregate({_blocks('pairs')}, struct(0 as at, cast(array() as array<array<{SPAN}>>) as spans),
        (done, block) -> {_with(spans, 'part', 'struct(part.at as at, concat(done.spans, array(part.spans)) as spans)')},
        done -> flatten(done.spans))"""
    return f"if({text} rlike '{quoted}', {_with(pairs, 'pairs', every)}, cast(array() as array<{SPAN}>))"


_DIGITS = "regexp_replace(s.value, '[^0-9]', '')"
#: Luhn sum: from the right, every second digit is doubled and its digits added.
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (sum, i) -> sum + int(substr({_DIGITS}, -i, 1))
    * if(i % 2 = 0, 2, 1) - if(i % 2 = 0 and int(substr({_DIGITS}, -i, 1)) > 4, 9, 0)) % 10 = 0"""
VALID = {
    "email": "true",
    "ip": "forall(split(s.value, '[.]'), p -> length(ltrim('0', p)) <= 3 and int(concat('0', right(p, 3))) <= 255)",
    "card": f"length({_DIGITS}) between 14 and 19 and {_LUHN}",
    "phone": f"length({_DIGITS}) between 10 and 15",
}


def entities(text: str = "text") -> Column:
    """Spans of the four fixed kinds, by start and then kind."""
    parts = [f"filter({matches(text, PATTERNS[k], i)}, s -> {VALID[k]})" for i, k in enumerate(KINDS)]
    return F.expr(f"array_sort(concat({', '.join(parts)}), (a, b) -> case when a.start <> b.start"
                  " then a.start - b.start else a.kind - b.kind end)")


def _spans_text(spans: str) -> Column:
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')")


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """(pattern, kind) learned from edges (pattern, value, kind), where kind is null if the value is no seed."""
    edges = stored(edges.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern_graph")
    values = edges.groupBy("value").agg(F.max("kind").alias("kind"))
    values = values.withColumn("score", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    for _ in range(ROUNDS):
        scored = edges.select("pattern", "value").join(values, "value")
        patterns = stored(
            scored.groupBy("pattern").agg(F.avg("score").alias("pattern_score"), F.sum("score").alias("known"),
                                          F.mode("kind", True).alias("pattern_kind"))
            .where((F.col("pattern_score") >= LEAST_SCORE) & (F.col("known") >= LEAST_VALUES)), "patterns")
        values = (edges.join(patterns, "pattern", "left").groupBy("value")
                  .agg(F.max("kind").alias("seed"), F.max("pattern_score").alias("best"),
                       F.max_by("pattern_kind", F.struct("pattern_score", "pattern_kind")).alias("learned"))
                  .select("value", F.coalesce("seed", "learned").alias("kind"),
                          F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))
    return patterns.select("pattern", F.col("pattern_kind").alias("kind"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Entities of every row of docs (doc_id, text); a null text counts as empty.

    Returns doc_id, the count of each fixed kind, base_sha256 (hash of the
    fixed kinds' spans), spans (all of them and the learned ones, as
    kind:start:end in characters) and n_learned.  Repeated rows each get a
    result.  A row without a doc_id gets its fixed kinds only.  A pattern whose
    known values are of several kinds takes the most frequent one, the first in
    ``KINDS`` if there are more; a value with several equally good patterns takes
    the last in ``KINDS``.  Other columns are not read.
    """
    overlap = ("exists(base_blocks, k -> k.start < s.end and s.start < k.end"
               " and exists(k.spans, b -> b.start < s.end and s.start < b.end))")
    blocks = f"transform({_blocks('base')}, b -> struct(array_min(b.start) as start, array_max(b.end) as end, b as spans))"
    others = f"filter({matches('text', IDENTIFIER, -1)}, s -> not coalesce({overlap}, false))"
    found = (id_texts(docs).withColumn("text", F.coalesce("text", F.lit("")))
             .withColumn("base", entities())
             .withColumn("others", F.expr(_with(blocks, "base_blocks", others))))
    found = stored(found.select("doc_id", "base", "others"), "entities")
    seen = (found.where("doc_id is not null and (size(base) > 0 or size(others) > 0)")
            .select("doc_id", F.explode(F.concat("base", "others")).alias("s"))
            .select("doc_id", F.nullif(F.col("s.kind"), F.lit(-1)).alias("kind"), "s.start", "s.end", "s.value",
                    F.col("s.before").alias("pattern")).where("pattern <> ''"))
    patterns = trusted_patterns(seen.select("pattern", "value", "kind"))
    learned = (seen.where("kind is null").select("doc_id", "start", "end", "pattern").distinct()
               .join(patterns, "pattern").groupBy("doc_id")
               .agg(F.collect_list(F.struct("kind", "start", "end")).alias("learned")))
    every = ("array_sort(concat(transform(base, s -> struct(s.start, s.kind, s.end)),"
             " transform(coalesce(learned, array()), s -> struct(s.start, s.kind, s.end))))")
    return (found.drop("others").join(learned, "doc_id", "left").withColumn("every", F.expr(every))
            .select("doc_id", *[F.expr(f"cast(size(filter(base, s -> s.kind = {i})) as long)").alias(f"n_{k}")
                                for i, k in enumerate(KINDS)],
                    F.sha2(_spans_text("base"), 256).alias("base_sha256"), _spans_text("every").alias("spans"),
                    F.expr("cast(coalesce(size(learned), 0) as long)").alias("n_learned")))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, data_dir, "documents"))
