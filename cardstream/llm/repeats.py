"""Finding every window of a corpus that also starts in an earlier document.

A document is a sequence of symbols (bytes, or words), a window a fixed number
of them.  Equal windows must meet in one task although no task sees all texts:

1. Each window has an anchor, the gram inside it with the smallest hash, so
   equal windows have equal anchors.  Consecutive windows mostly share one;
   about one anchor in sixteen positions covers a text.
2. Anchor hashes are dealt into buckets.  A task finds the anchors of its
   buckets that several documents have; all other text is settled.
3. Around each repeated anchor, the segment of text that its windows span goes
   to the task for that anchor, once per slice of the input however often it
   occurs there.  An index over the task's segments finds, for each window,
   the smallest document that has it.

Identical documents are settled before by a digest.  The indexes are in
``repeated_bytes`` and ``repeated_words``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardstream.llm.tables import among, discard, stored, without
from cardstream.llm.words import Texts, find_words, mix, prefix_hashes, slices

#: Segment text that one index covers at most, unless a single anchor has more.
INDEX_BYTES = 16_000_000
_PLACE_BITS = np.uint64(24)
_CHUNK = 1 << 23


class Unit(NamedTuple):
    """What a window consists of: `length` symbols, anchored by grams of `gram` symbols."""

    length: int
    gram: int
    words: bool


class Segments(NamedTuple):
    """Segments of one index, their documents, and how many symbols stand before the anchor."""

    texts: Texts
    documents: np.ndarray
    before_anchor: np.ndarray


#: Smallest document of each window of each segment, one after the other, and where each segment's begin.
Index = Callable[[Segments, Unit], tuple[np.ndarray, np.ndarray]]


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor: symbol numbers, and hashes."""

    first: np.ndarray
    last: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    segment: np.ndarray


def symbols(texts: Texts, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start byte, end byte and hash of each symbol, and the number of the first symbol of each text."""
    if unit.words:
        words = find_words(texts)
        return words.start, words.end, words.hash, np.searchsorted(words.text, np.arange(len(texts.bounds)))
    places = np.arange(len(texts.data) + 1)
    return places[:-1], places[1:], mix(np.arange(1, 257, dtype=np.uint64))[texts.data], texts.bounds


def window_runs(texts: Texts, unit: Unit) -> Runs:
    start, end, hashes, firsts = symbols(texts, unit)
    sums, inverse = prefix_hashes(hashes)
    windows = len(start) - unit.length + 1
    found = [np.zeros((4, 0), np.int64)]
    for low in range(0, max(0, windows), _CHUNK):
        count = min(_CHUNK, windows - low)
        grams = np.arange(low, low + count + unit.length - unit.gram)
        hashes = (sums[grams + unit.gram] - sums[grams]) * inverse[grams]
        # The smallest hash in each window, the leftmost among equals: the place fills the low bits.
        least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        width, span = 1, unit.length - unit.gram + 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:len(least) - step], least[step:])
            width += step
        place = (least & np.uint64((1 << 24) - 1)).astype(np.int64) + low
        window = np.arange(low, low + count)
        text = _owners(firsts, low, count)
        inside = window + unit.length <= firsts[text + 1]
        window, place, text = window[inside], place[inside], text[inside]
        if not len(window):
            continue
        new = np.flatnonzero(np.append(True, (np.diff(window) != 1) | (np.diff(place) != 0)))
        last = np.append(new[1:], len(window)) - 1
        found.append(np.stack([window[new], window[last], place[new], text[new]]))
    first, last, at, text = np.concatenate(found, axis=1)
    begin, stop = start[first], end[last + unit.length - 1] if len(last) else last
    anchor = mix((sums[at + unit.gram] - sums[at]) * inverse[at])
    return Runs(first - firsts[text], last - firsts[text], at - firsts[text], anchor, text, begin, stop,
                mix((sums[last + unit.length] - sums[first]) * inverse[first]))


def _owners(firsts: np.ndarray, low: int, count: int) -> np.ndarray:
    """Text of each symbol low..low+count, from the number of each text's first symbol."""
    marks = np.bincount(np.clip(firsts[1:-1] - low, 0, count), minlength=count + 1)[:count]
    return np.cumsum(marks)


def _packed(numbers: np.ndarray) -> bytes:
    """Integers as steps of the smallest width that holds them; ids of neighbours take a byte each."""
    steps = np.diff(numbers, prepend=0)
    low, high = steps[1:].min(initial=0), steps[1:].max(initial=0)
    kind = next(k for k in "bhiq" if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
    return kind.encode() + steps[:1].tobytes() + steps[1:].astype(kind).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.append(np.frombuffer(data, np.int64, 1, 1), np.frombuffer(data[9:], data[:1].decode())))


def _bucket(anchor: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and the low half of the hash, in one number."""
    return ((anchor >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (anchor & np.uint64(0xFFFFFFFF))


def _anchors(unit: Unit, buckets: int):
    def run(batches):
        for batch, texts in slices(batches, "body"):
            runs = window_runs(texts, unit)
            ids = batch.column("doc_id").to_numpy()[runs.text]
            keys = _bucket(runs.anchor, buckets)
            bucket = (keys >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
            ids, keys, bucket = ids[order], keys[order].astype(np.uint32), bucket[order]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = [*cuts[1:], len(bucket)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts]), pa.array([_packed(ids[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
                 pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())],
                ["bucket", "ids", "anchors"])
    return run


def _shared(table: pa.Table) -> pa.Table:
    """Anchors of one bucket that at least two documents have, listed by document."""
    ids = np.concatenate([_unpacked(x.as_py()) for x in table.column("ids")])
    anchors = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table.column("anchors")])
    order = np.argsort(anchors, kind="stable")
    ids, anchors = ids[order], anchors[order]
    cuts = np.flatnonzero(np.diff(anchors.astype(np.int64), prepend=-1))
    several = np.minimum.reduceat(ids, cuts) < np.maximum.reduceat(ids, cuts)
    kept = np.repeat(several, np.diff(cuts, append=len(ids)))
    ids, anchors = ids[kept], anchors[kept].astype(np.int64) | (table.column("bucket")[0].as_py() << 32)
    order = np.argsort(ids, kind="stable")
    ids, anchors = ids[order], anchors[order]
    cuts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    return pa.table({"doc_id": ids[cuts], "anchors": pa.ListArray.from_arrays(
        pa.array(np.append(cuts, len(ids)).astype(np.int32)), pa.array(anchors))})


def _segments(unit: Unit, buckets: int):
    def run(batches):
        for batch, texts in slices(batches, "body"):
            runs = window_runs(texts, unit)
            lists = batch.column("anchors")
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            spread = np.uint64(0x9E3779B97F4A7C15)
            known = np.sort(lists.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64) * spread)
            keys = _bucket(runs.anchor, buckets) + runs.text.astype(np.uint64) * spread
            place = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
            runs = Runs(*[x[known[place] == keys] for x in runs]) if len(known) else Runs(*[x[:0] for x in runs])
            ids = batch.column("doc_id").to_numpy()[runs.text]
            # One copy of each segment is enough for the index: that of the smallest document here.
            order = np.lexsort((ids, runs.segment))
            segment = runs.segment[order]
            new = np.append(True, segment[1:] != segment[:-1])[:len(segment)]
            sizes = np.diff(np.flatnonzero(new), append=len(segment))
            alone = np.zeros(len(ids), bool)
            alone[order] = np.repeat(sizes == 1, sizes)
            first = np.zeros(len(ids), bool)
            first[order] = new
            text = texts.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(runs.first), pa.array((runs.last - runs.first + 1).astype(np.int16)),
                 pa.array(runs.anchor.view(np.int64)), pa.array(runs.segment.view(np.int64)),
                 pa.array((runs.anchor_at - runs.first).astype(np.int16)), pa.array(~alone),
                 pa.array([text[a:b] if f else None for a, b, f in zip(runs.start.tolist(), runs.end.tolist(), first)],
                          pa.binary())],
                ["doc_id", "place", "windows", "anchor", "segment", "before_anchor", "several", "content"])
    return run


SEGMENT = ("doc_id long, place long, windows short, anchor long, segment long, before_anchor short,"
           " several boolean, content binary")


def _chunks(batches) -> Iterator[pa.Table]:
    """Rows sorted by anchor, cut between anchors into parts of bounded size."""
    kept, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        kept.append(batch)
        size += batch.nbytes
        if size >= INDEX_BYTES:
            table = pa.Table.from_batches(kept)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield table.slice(0, cut)
                kept = table.slice(cut).combine_chunks().to_batches()
                size = sum(b.nbytes for b in kept)
    if kept:
        yield pa.Table.from_batches(kept)


def _searched(unit: Unit, index: Index):
    def run(batches):
        for table in _chunks(batches):
            content = table.column("content").combine_chunks().cast(pa.large_binary())
            bounds = np.frombuffer(content.buffers()[1], np.int64)[content.offset:content.offset + len(content) + 1]
            data = np.frombuffer(content.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
            ids = table.column("doc_id").to_numpy()
            owners, cuts = index(Segments(Texts(data, bounds - bounds[0]), ids,
                                          table.column("before_anchor").to_numpy().astype(np.int64)), unit)
            window = np.arange(len(owners)) - np.repeat(cuts[:-1], np.diff(cuts))
            earlier = (owners < np.repeat(ids, np.diff(cuts))).astype(np.int64) << window
            yield pa.RecordBatch.from_arrays(
                [table.column("anchor").combine_chunks(), table.column("segment").combine_chunks(), pa.array(ids),
                 pa.array(np.bitwise_or.reduceat(earlier, cuts[:-1])), table.column("several").combine_chunks()],
                ["anchor", "segment", "first_id", "earlier", "several"])
    return run


def repeated_windows(bodies: DataFrame, unit: Unit, index: Index) -> tuple[DataFrame, DataFrame]:
    """For bodies (doc_id, body, digest): the documents that copy an earlier one whole, and the others' repeats.

    Returns (doc_id) of the copies, and (doc_id, body, repeats) where repeats
    lists pairs of a symbol number and a bit mask: bit k is set if the window
    that starts k symbols later also starts in a smaller document.
    """
    spark = bodies.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    digests = bodies.select("doc_id", "digest")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = stored(digests.join(first, "digest").where("doc_id > first").select("doc_id").distinct(), "copies")

    # What a copy holds stands in its original as well.
    bodies = bodies.select("doc_id", "body")
    texts = without(bodies, copies)
    shared = (texts.mapInArrow(_anchors(unit, buckets), "bucket long, ids binary, anchors binary")
              .groupBy("bucket").applyInArrow(_shared, "doc_id long, anchors array<long>")
              .groupBy("doc_id").agg(F.flatten(F.collect_list("anchors")).alias("anchors")))
    candidates = stored(texts.join(shared, "doc_id"), "repeat_candidates")
    segments = stored(candidates.mapInArrow(_segments(unit, buckets), SEGMENT), "segments")
    discard(candidates)
    found = (segments.where("content is not null")
             .select("anchor", "segment", "doc_id", "before_anchor", "several", "content")
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
                 _searched(unit, index),
                 "anchor long, segment long, first_id long, earlier long, several boolean")
             .groupBy("anchor", "segment")
             .agg(F.min("first_id").alias("first_id"), F.min_by("earlier", "first_id").alias("earlier"),
                  (F.max("several") | (F.count("*") > 1)).alias("several"))
             .where("several or earlier <> 0"))
    found = stored(found, "repeated_segments")
    repeats = stored(segments.select("doc_id", "place", "windows", "anchor", "segment")
                     .join(found, ["anchor", "segment"])
                     .select("doc_id", "place", F.expr(
                         "if(doc_id > first_id, shiftleft(1L, windows) - 1, earlier)").alias("mask"))
                     .where("mask <> 0").groupBy("doc_id")
                     .agg(F.collect_set(F.struct("place", "mask")).alias("repeats")), "repeats")
    discard(segments)
    discard(found)
    return copies, among(bodies, repeats).join(repeats, "doc_id")


def covered(count: int, repeats: list, length: int) -> np.ndarray:
    """Which of a text's symbols lie in a repeated window."""
    place = np.array([r["place"] for r in repeats], np.int64)
    mask = np.array([r["mask"] for r in repeats], np.int64)
    edges = np.zeros(count + 1, np.int64)
    for bit in range(64):
        hit = place[(mask >> bit) & 1 == 1] + bit
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + length, -1)
    return np.cumsum(edges[:-1]) > 0


def digest_of(body: Column) -> Column:
    return F.unhex(F.sha2(body, 256))
