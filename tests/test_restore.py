"""Transactions rebuilt from feed parts against a reader that goes character by character.  All lines are made up."""

from __future__ import annotations

import random

import pytest

from cardstream.operators.restore import feed_records, rejected_records, restored_transactions
from cardstream.plans import files
from cardstream.schema import ENRICHED_SCHEMA

WIDTH = len(ENRICHED_SCHEMA)


def tables(spark, parts):
    lines = [(name, i, line) for name, text in parts.items() for i, line in enumerate(text.split("\n"), 1)]
    return (spark.createDataFrame(lines, "file_name string, line_no int, line_text string"),
            spark.createDataFrame([(name, 0) for name in parts], "file_name string, batch_id long"))


def plain_records(text):
    """(first line, text) of each record after the header."""
    text = text.partition("\n")[2] + "\n"
    line = first = 2
    record, opened, at_start, escaped = "", False, True, False
    for i, c in enumerate(text):
        if c == "\n" and (not opened or i == len(text) - 1):
            if record.strip():
                yield first, record.strip()
            record, opened, at_start = "", False, True
            first = line + 1
        else:
            record += c
            if opened:
                opened = escaped or c != '"'
                escaped = c == "\\" and not escaped
            elif c == '"' and at_start:
                opened, escaped = True, False
            at_start = not opened and (c == "," or at_start and not record.strip())
        line += c == "\n"


@pytest.mark.parametrize("block_lines", [3, 1000])
def test_records_equal_a_plain_reader(spark, block_lines):
    rng = random.Random(block_lines)
    pieces = ['"', '"', ",", ",", "a", " ", "\n", "\n", "\\\\", '\\"', ',"', '",']
    parts = {f"part-{k}.csv": "head\n" + "".join(rng.choices(pieces, k=rng.randrange(80))) for k in range(300)}
    got = feed_records(*tables(spark, parts), block_lines).collect()
    want = {(name, *r) for name, text in parts.items() for r in plain_records(text)}
    assert {(r.file_name, r.line_no, r.record) for r in got} == want and len(got) == len(want)


def test_fields_come_back_typed_and_whole(spark):
    names = ENRICHED_SCHEMA.names

    def line(**values):
        return ",".join(values.get(n, "") for n in names)

    rows = [line(merchant_name='"The \\"Old\\"\n\nShop, \\\\ x"', amount="-1.5E3", year="2024", user_id='""',
                 kafka_timestamp="2024-01-05T10:11:12.345Z"), line(year="2024.0", amount="NaN", merchant_name=' a"b '),
            "a,b", line(merchant_name='"a" b'), "   ", line(merchant_name='"never closed')]
    records = feed_records(*tables(spark, {"part-1.csv": "\n".join(["head", *rows])}))
    first, second = restored_transactions(records).orderBy("line_no").collect()
    assert (first.line_no, first.merchant_name, first.amount, first.year, first.user_id, first.card_number) == (
        2, 'The "Old"\n\nShop, \\ x', -1500.0, 2024, "", None)
    assert first.kafka_timestamp.microsecond == 345_000
    assert (second.line_no, second.merchant_name, second.amount, second.year) == (5, ' a"b ', None, None)
    assert [r.line_no for r in rejected_records(records).orderBy("line_no").collect()] == [6, 7, 9]


def test_restored_table_has_the_rows_of_the_parts(spark, sf0001):
    rows = files.bronze_restore_from_feed(spark, sf0001)
    assert rows.columns == ["file_name", "line_no", *ENRICHED_SCHEMA.names]
    kept = files.bi_extract_report(spark, sf0001).agg({"data_rows": "sum"}).first()[0]
    assert 0.9 * kept < rows.count() <= kept
