"""Remove every passage of 100 bytes or more that occurs earlier in the corpus.

Equal passages are brought together by anchors: of the 20-byte strings in a
100-byte window, the one with the least hash. Windows in a row with the same
anchor form a fragment. Digests of the fragments are dealt out by anchor first:
they find fragments that are repeated as a whole. Only where an anchor has
different fragments, their bytes follow. Each task splits them into shards,
sorts the suffixes of each shard into a Burrows-Wheeler transform, and merges
the transforms by refining their interleaving one character at a time. After 100
steps the blocks of the merged order are the intervals of suffixes that share
100 bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.common import blocks, read, stored, whole_groups

PASSAGE = 100
ANCHOR = 20
SLOT_BITS = 27
MIX = np.uint64(0x9E3779B97F4A7C15)
BUFFER = 1 << 20
SHARD = 1 << 20
HOT_SHARE = 10_000


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from every position."""
    def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mixed = (a ^ (a >> np.uint64(31))) * MIX
        return mixed[:len(b)] + b

    one = (data.astype(np.uint64) + np.uint64(1)) * MIX
    two = pair(one, one[1:])
    four = pair(two, two[2:])
    eight = pair(four, four[4:])
    sixteen = pair(eight, eight[8:])
    whole = pair(sixteen, four[16:])
    whole ^= whole >> np.uint64(32)
    whole *= MIX
    return whole ^ (whole >> np.uint64(29))


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def fragments(data: np.ndarray, ends: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first window, last window, anchor, anchor hash) of the fragments in joined texts.

    ``ends`` are the ends of the texts. Anchors in a ``hot`` slot are taken only
    where a window has no other, so that no task gets the surroundings of a
    phrase that is everywhere.
    """
    if len(data) < PASSAGE:
        return (np.zeros(0, np.int64),) * 4
    hashes = gram_hashes(data)
    rank = hashes >> np.uint64(1)
    if len(hot):
        # A small table rules out most places before the slots are looked up.
        slot, coarse = slots(hashes), np.zeros(1 << 20, bool)
        coarse[hot >> (SLOT_BITS - 20)] = True
        near = np.flatnonzero(coarse[slot >> (SLOT_BITS - 20)])
        rank[near[np.isin(slot[near], hot, kind="sort")]] |= np.uint64(1 << 63)
    # The position in the low bits makes the leftmost of equal anchors win.
    least = rank & ~np.uint64((1 << 24) - 1) | np.arange(len(rank), dtype=np.uint64)
    span, width = 1, PASSAGE - ANCHOR + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    start = np.arange(len(anchor))
    inside = start + PASSAGE <= np.repeat(ends, np.diff(ends, prepend=0))[:len(start)]
    start, anchor = start[inside], anchor[inside]
    new = np.append(True, (np.diff(anchor) != 0) | (np.diff(start) != 1))[:len(start)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    return start[first], start[last], anchor[first], hashes[anchor[first]]


def buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts joined to buffers: bytes, ends of the texts, their doc_id and offset in the document.

    Longer documents are cut into buffers that overlap by all but one byte of a window.
    """
    def joined(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
        doc, offset, parts = zip(*held)
        return (np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]),
                np.array(doc, np.int64), np.array(offset, np.int64))

    held, size = [], 0
    for batch in blocks(batches, limit=BUFFER):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for doc, text in zip(batch.column("doc_id").to_pylist(), texts):
            for at in range(0, max(len(text or b"") - PASSAGE + 1, 0), BUFFER):
                part = text[at:at + BUFFER + PASSAGE - 1]
                held.append((doc, at, part))
                size += len(part)
                if size >= BUFFER:
                    yield joined(held)
                    held, size = [], 0
    if held:
        yield joined(held)


def shard_transform(text: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted suffixes, characters before them) of distinct strings, each read as a ring.

    The strings lie one after the other in ``text`` and end with a 0.
    """
    of = np.repeat(np.arange(len(start)), size)
    base, ring = start[of] - start[0], size[of]
    offset = np.arange(len(text)) - base
    rank = text.astype(np.int64)
    span = 1
    while True:
        after = rank[base + (offset + span) % ring]
        key = rank * (int(rank.max()) + 1) + after
        order = np.argsort(key.astype(np.min_scalar_type(key.max())), kind="stable")  # short keys sort faster
        new = np.diff(key[order], prepend=-1) != 0
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(new) - 1
        span *= 2
        if new.all() or span > size.max():
            return order, text[base[order] + (offset[order] - 1) % ring[order]]


def shared_prefixes(strings: list[bytes], length: int = PASSAGE, shard: int = SHARD) -> tuple[np.ndarray, ...]:
    """(string, offset, interval) of all suffixes of distinct strings, in merged order.

    Suffixes of the same interval begin with the same ``length`` bytes.
    """
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint16)
    size = np.array([len(s) + 1 for s in strings])
    start = np.cumsum(size) - size
    # Bytes move up by one, so that only the ends are 0.
    text = text + np.uint16(1)
    text[start + size - 1] = 0
    if text.max() < 256:  # always so in UTF-8; single bytes sort faster
        text = text.astype(np.uint8)
    part = (start // shard).astype(np.uint16)
    suffixes, before, source = [], [], []
    for k in np.unique(part):
        mine = np.flatnonzero(part == k)
        low, high = start[mine[0]], start[mine[-1]] + size[mine[-1]]
        order, characters = shard_transform(text[low:high], start[mine], size[mine])
        suffixes.append(order + low)
        before.append(characters)
        source.append(np.full(high - low, k, np.uint16))
    suffixes, before, mix = map(np.concatenate, (suffixes, before, source))
    # mix tells which shard the next suffix comes from; it is sorted by ever longer prefixes.
    interval = np.zeros(len(mix), np.int32)
    for step in range(length):
        if step == 0 or part[-1]:  # a single shard has nothing to interleave, so its order stays
            place = np.argsort(mix, kind="stable")
            character = np.empty_like(before)
            character[place] = before
            order = np.argsort(character, kind="stable")
            mix, character = mix[order], character[order]
            other = character[1:] != character[:-1]
        moved = interval[order]
        np.cumsum(other | (moved[1:] != moved[:-1]), out=interval[1:])
    merged = np.empty(len(mix), np.int64)
    merged[np.argsort(mix, kind="stable")] = suffixes
    string = np.repeat(np.arange(len(size)), size)[merged]
    return string, merged - start[string], interval


def overlapping(content: list[bytes], anchor: list[int]) -> np.ndarray:
    """Which of the distinct fragments may share a window with another one.

    A window holds its anchor and 80 more bytes. For one of eight ways to divide
    70 bytes between both sides of the anchor, it holds all of that part, so
    fragments that share none of these parts share no window.
    """
    room = PASSAGE - ANCHOR - 10
    parts = [{(left, text[at - left:at + ANCHOR + room - left]) for left in range(0, room + 1, 10)
              if at >= left and at + ANCHOR + room - left <= len(text)} for text, at in zip(content, anchor)]
    seen = Counter(chain.from_iterable(parts))
    return np.array([any(seen[p] > 1 for p in each) for each in parts], bool)


def repeated_spans(doc: np.ndarray, start: np.ndarray, content: list[bytes], anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """(doc, from, to) of the bytes in fragments that also occur earlier.

    ``anchor`` is the place of each fragment's anchor in its content.
    """
    order = np.lexsort((start, doc))
    first: dict[bytes, int] = {}
    spans = []
    for i in order.tolist():
        k = first.setdefault(content[i], i)
        if doc[k] != doc[i] or start[k] != start[i]:  # every window of the first copy starts earlier
            spans.append((doc[i], start[i], start[i] + len(content[i])))
    rows = np.array(list(first.values()), np.int64)
    rows = rows[overlapping(list(first), anchor[rows].tolist())]
    if len(rows):
        string, offset, interval = shared_prefixes([content[i] for i in rows])
        length = np.array([len(content[i]) for i in rows])
        whole = offset + PASSAGE <= length[string]
        string, offset, interval = string[whole], offset[whole], interval[whole]
        place = start[rows[string]] + offset
        order = np.lexsort((place, doc[rows[string]], interval))
        string, offset, interval, place = string[order], offset[order], interval[order], place[order]
        # The first window of each interval stays, also where its row comes twice.
        lead = np.maximum.accumulate(np.where(np.diff(interval, prepend=-1) != 0, np.arange(len(place)), 0))
        later = np.flatnonzero((place != place[lead]) | (doc[rows[string]] != doc[rows[string[lead]]]))
        later = later[np.lexsort((offset[later], string[later]))]
        string, place = string[later], place[later]
        if len(later):
            low = np.flatnonzero(np.append(True, (np.diff(string) != 0) | (np.diff(place) != 1)))
            high = np.append(low[1:], len(later)) - 1
            spans += zip(doc[rows[string[low]]], place[low], place[high] + PASSAGE)
    return tuple(np.array(c, np.int64) for c in zip(*spans)) if spans else (np.zeros(0, np.int64),) * 3


def placed_fragments(batches: Iterator[pa.RecordBatch], hot: np.ndarray,
                     among: np.ndarray | None = None) -> Iterator[tuple[np.ndarray | list[bytes], ...]]:
    """(anchor hash, doc_id, start, anchor's place in the fragment, content) of the fragments of each buffer.

    ``among`` has a bit for each slot; fragments in slots without it are left out.
    """
    for data, ends, doc, offset in buffers(batches):
        first, last, at, anchor = fragments(data, ends, hot)
        if among is not None:
            slot = slots(anchor.astype(np.uint64))
            keep = np.flatnonzero(among[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)
            first, last, at, anchor = first[keep], last[keep], at[keep], anchor[keep]
        text = np.searchsorted(ends, first, "right")
        start = first - np.append(0, ends[:-1])[text] + offset[text]
        whole = data.tobytes()
        content = [whole[a:b] for a, b in zip(first.tolist(), (last + PASSAGE).tolist())]
        yield anchor.astype(np.uint64).view(np.int64), doc[text], start, at - first, content


def hot_slots(texts: DataFrame) -> np.ndarray:
    """Hash slots that hold a large share of all anchors, at most 2 * HOT_SHARE of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, ends, _, _ in buffers(batches):
            slot, n = np.unique(slots(fragments(data, ends, np.zeros(0, np.int64))[3].astype(np.uint64)), return_counts=True)
            # What a hot slot lacks by this is less than half its share.
            many = n > n.sum() / (2 * HOT_SHARE)
            many &= n > 1
            yield pa.record_batch({"slot": np.append(-1, slot[many]).astype(np.int32), "n": np.append(n.sum(), n[many])})

    counts = stored(texts.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")), "passages")
    total = counts.where("slot = -1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    many = counts.where((F.col("slot") >= 0) & (F.col("n") > total / (2 * HOT_SHARE)) & (F.col("n") > 100))
    return many.select("slot").toArrow().column("slot").to_numpy().astype(np.int64)


def later_copies(digests: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which fragments have the digest of one that starts earlier.

    The first copy is none of them, also where its row comes twice.
    """
    order = np.lexsort((place, doc, digests))
    digests, doc, place = digests[order], doc[order], place[order]
    new = np.append(True, digests[1:] != digests[:-1])[:len(order)]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = np.empty(len(order), bool)
    later[order] = (doc != doc[lead]) | (place != place[lead])
    return later


def whole_repeats(texts: DataFrame, hot: Broadcast) -> DataFrame:
    """(doc_id, start, end) of fragments repeated as a whole, and the ``slot`` of anchors with different fragments.

    Each row has either a span or a slot.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, doc, start, _, content in placed_fragments(batches, hot.value):
            digests = np.fromiter(map(xxhash.xxh3_64_intdigest, content), np.uint64, len(content))
            # Fragments have fewer than 256 bytes.
            place = start << 8 | np.fromiter(map(len, content), np.int64, len(content))
            # Copies of a fragment met here need no comparison, so they may go to any task.
            known = later_copies(digests, doc, place)
            yield pa.record_batch({"bucket": np.where(known, place ^ doc, anchor), "known": known,
                                   "digest": digests.view(np.int64), "doc_id": doc, "place": place})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            bucket, known, digests, doc, place = (c.to_numpy() for c in table.columns)
            later = known | later_copies(digests, doc, place)
            start = place[later] >> 8
            yield pa.record_batch({"doc_id": doc[later], "start": start, "end": start + (place[later] & 255),
                                   "slot": pa.nulls(len(start), pa.int32())})
            bucket, digests = bucket[~known], digests[~known]
            first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
            mixed = np.minimum.reduceat(digests, first) != np.maximum.reduceat(digests, first)
            slot = np.unique(slots(bucket[first[mixed]].view(np.uint64))).astype(np.int32)
            none = pa.nulls(len(slot), pa.int64())
            yield pa.record_batch({"doc_id": none, "start": none, "end": none, "slot": slot})

    return (texts.mapInArrow(digest, "bucket long, known boolean, digest long, doc_id long, place long")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "doc_id long, start long, end long, slot int"))


def slot_bits(found: DataFrame) -> np.ndarray:
    """One bit for each slot, whatever the corpus: set for those in ``found``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "page"):
            page, bit = table.column("page").to_numpy(), table.column("bit").to_numpy()
            for p in np.unique(page):
                bits = np.zeros(65536, bool)
                bits[bit[page == p]] = True
                yield pa.record_batch({"page": pa.array([p], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()])})

    places = found.select((F.col("slot") / 65536).cast("int").alias("page"), (F.col("slot") % 65536).alias("bit"))
    pages = places.repartition("page").sortWithinPartitions("page").mapInArrow(pack, "page int, bits binary").toArrow()
    table = np.zeros((1 << (SLOT_BITS - 16), 8192), np.uint8)
    for page, bits in zip(pages.column("page").to_pylist(), pages.column("bits").to_pylist()):
        table[page] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def different_fragments(texts: DataFrame, hot: Broadcast, mixed: Broadcast) -> DataFrame:
    """(bucket, doc_id, start, anchor, content) of the fragments in ``mixed`` slots.

    Most copies of a fragment are left out, but never the first one.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, tuple[int, int]] = {}  # where this task's first copy of a fragment lies
        for bucket, doc, start, anchor, content in placed_fragments(batches, hot.value, mixed.value):
            new = []
            for i, (part, place) in enumerate(zip(content, zip(doc.tolist(), start.tolist()))):
                key = xxhash.xxh3_128_digest(part)
                if key not in sent or place < sent[key]:
                    sent[key] = place
                    new.append(i)
            if len(sent) > 200_000:  # copies of forgotten fragments are sent again
                sent.clear()
            rows = np.array(new, np.int64)
            yield pa.record_batch({"bucket": bucket[rows], "doc_id": doc[rows], "start": start[rows],
                                   "anchor": anchor[rows], "content": pa.array([content[i] for i in new], pa.binary())})

    return texts.mapInArrow(deal, "bucket long, doc_id long, start long, anchor long, content binary")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, start, end) of bytes in passages that start earlier in the corpus.

    Spans may touch or overlap. Rows without doc_id take no part. Rows that repeat a
    doc_id and text count as one document.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    hot = context.broadcast(hot_slots(texts))
    repeats = stored(whole_repeats(texts, hot), "passages")
    mixed = context.broadcast(slot_bits(repeats.where("slot is not null")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, least=5000):  # most of these fit one shard
            doc, start, anchor = (table.column(c).to_numpy() for c in ("doc_id", "start", "anchor"))
            a, b, c = repeated_spans(doc, start, table.column("content").to_pylist(), anchor)
            yield pa.record_batch({"doc_id": a, "start": b, "end": c})

    found = (different_fragments(texts, hot, mixed).repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(search, "doc_id long, start long, end long"))
    return found.union(repeats.where("slot is null").select("doc_id", "start", "end"))


def join_spans(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap."""
    spans: list[list[int]] = []
    for a, b in sorted(zip(start.tolist(), end.tolist())):
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(b, spans[-1][1])
        else:
            spans.append([a, b])
    return [tuple(s) for s in spans]


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, text, kept, n_spans): the bytes left of each document.

    A cut may fall inside a character, so ``kept`` is binary. Null texts are empty.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "doc_id"):
            doc, start, end = (c.to_numpy() for c in table.columns)
            cuts = np.flatnonzero(np.append(True, np.diff(doc) != 0))
            spans = [join_spans(start[a:b], end[a:b]) for a, b in zip(cuts, [*cuts[1:], len(doc)])]
            yield pa.record_batch({"doc_id": doc[cuts], "spans": pa.array(
                [[x for s in each for x in s] for each in spans], pa.list_(pa.int64()))})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            kept, count = [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                text, cuts = text or b"", [0, *(spans or []), None]
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                count.append(len(spans or []) // 2)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": batch.column("text"),
                                   "kept": pa.array(kept, pa.binary()), "n_spans": pa.array(count, pa.int64())})

    spans = stored(repeated_passages(documents).repartition("doc_id").sortWithinPartitions("doc_id")
                   .mapInArrow(merge, "doc_id long, spans array<long>"), "passages")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(spans, "doc_id", "left").mapInArrow(remove, "doc_id long, text string, kept binary, n_spans long")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as sizes and a digest."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
