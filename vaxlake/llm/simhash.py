"""Near-duplicate documents by SimHash, searched with a hierarchical Gray-order index.

Each distinct fingerprint goes to one bucket for each of four bit blocks; two
fingerprints that differ in at most three bits share at least one of them.
Within a bucket the fingerprints are sorted by Gray rank, so that neighbours
share most bits, and a tree is built over them: every node holds the bits on
which all fingerprints below agree, less those already held higher up. A search
adds up the differences on its way down and leaves whole groups as soon as the
sum is too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.common import blocks, components, local_forest, read, stored, whole_groups

FANOUT = 8
FRONTIER = 1 << 20
BUCKET_ROWS = 50_000


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """SimHash of the text's word shingles; a text without words has 0."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(42)))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fp): the fingerprint of each row's text as a signed long."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fp": prints})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        of, "doc_id long, fp long")


def gray_rank(code: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in Gray order."""
    rank = code.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_pairs(bucket: np.ndarray, code: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of codes of the same bucket that differ in at most ``distance`` bits.

    Yields arrays of pairs; each pair of rows comes once.
    """
    order = np.lexsort((gray_rank(code), bucket))
    bucket, code = bucket[order], code[order]
    # Levels from the rows up: first row of each node, bits agreed on, their values.
    first = np.arange(len(code))
    levels = [(first, np.full(len(code), ~np.uint64(0)), code)]
    while True:
        start = np.flatnonzero(np.diff(bucket[first], prepend=bucket[0] - 1 if len(bucket) else 0))
        if len(start) == len(first):
            break
        place = np.arange(len(first)) - np.repeat(start, np.diff([*start, len(first)]))
        first = first[place % FANOUT == 0]
        ones, any_ = np.bitwise_and.reduceat(code, first), np.bitwise_or.reduceat(code, first)
        levels.append((first, ~(ones ^ any_), ones))
    ends = [np.append(f[1:], len(code)) for f, _, _ in levels]

    def descend(level: int, query: np.ndarray, node: np.ndarray, apart: np.ndarray, above: np.ndarray):
        """Compare queries with nodes; ``above`` are the bits compared before."""
        _, agreed, value = levels[level]
        apart = apart + np.bitwise_count((code[query] ^ value[node]) & agreed[node] & ~above)
        near = (apart <= distance) & (ends[level][node] > query + 1)
        query, node, apart = query[near], node[near], apart[near]
        if not level:
            yield query, node
            return
        low = np.searchsorted(levels[level - 1][0], levels[level][0][node])
        count = np.searchsorted(levels[level - 1][0], ends[level][node]) - low
        for at in range(0, len(query), FRONTIER // FANOUT):
            part = slice(at, at + FRONTIER // FANOUT)
            n = count[part]
            child = np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield from descend(level - 1, np.repeat(query[part], n), child,
                               np.repeat(apart[part], n), np.repeat(agreed[node[part]], n))

    top = len(levels) - 1
    root = np.searchsorted(levels[top][0], np.arange(len(code)), "right") - 1
    for at in range(0, len(code), FRONTIER // FANOUT):
        rows = np.arange(at, min(len(code), at + FRONTIER // FANOUT))
        zero = np.zeros(len(rows), np.uint64)
        for a, b in descend(top, rows, root[rows], np.zeros(len(rows), np.int64), zero):
            new = b > a
            if new.any():
                yield code[a[new]], code[b[new]]


def split_bits(mask: int, parts: int) -> list[int]:
    """Masks that share out the bits not in ``mask``, each with ``mask`` added."""
    free = [i for i in range(64) if not mask >> i & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[a:z]) for a, z in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def buckets(codes: DataFrame, distance: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(bucket, fp): near fingerprints share a bucket of at most ``bucket_rows`` rows.

    A fuller bucket is dealt again by the bits that its members need not share,
    until it is small or all bits are used.
    """
    spark = codes.sparkSession
    masks = split_bits(0, distance + 1)
    level = codes.select("fp", F.explode(F.array(*map(F.lit, map(_signed, masks)))).alias("mask"))
    done = None
    while True:
        level = level.withColumn("bucket", F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("mask"))))
        full = level.groupBy("bucket").count().where(F.col("count") > bucket_rows).select("bucket")
        full = stored(full, "simhash")
        last = full.isEmpty()
        fit = level if last else level.join(full, "bucket", "left_anti")
        fit = fit.select("bucket", "fp")
        done = fit if done is None else done.union(fit)
        if last:
            return done
        finer = [(_signed(m), _signed(s)) for m in masks for s in split_bits(m, distance + 1) if m != s]
        masks = sorted({s % (1 << 64) for _, s in finer})
        table = spark.createDataFrame(finer, "mask long, finer long")
        level = stored(level.join(full, "bucket", "left_semi").join(F.broadcast(table), "mask")
                       .select("fp", F.col("finer").alias("mask")), "simhash")


def link(prints: DataFrame, distance: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add component_id to rows of (doc_id, fp).

    It is the least doc_id reachable over fingerprints that differ in at most
    ``distance`` bits; equal fingerprints always belong together. Rows without
    doc_id get the component of their fingerprint, null if no member has an id.
    """
    codes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            bucket, fp = (table.column(c).to_numpy() for c in ("bucket", "fp"))
            for a, b in near_pairs(bucket, fp.view(np.uint64), distance):
                a, b = local_forest(a.view(np.int64), b.view(np.int64))
                yield pa.record_batch({"a": a, "b": b})

    dealt = buckets(codes, distance, bucket_rows).repartition("bucket").sortWithinPartitions("bucket")
    joined = components(dealt.mapInArrow(search, "a long, b long"), "simhash")
    root = codes.join(joined, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("component_id", "fp").alias("root"))
    root = stored(root, "simhash")
    first = root.groupBy("root").agg(F.min("least").alias("component_id"))
    places = stored(root.join(first, "root").select("fp", "component_id"), "simhash")
    return prints.join(places, "fp")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the least id of its near-duplicate group."""
    prints = stored(fingerprints(read(spark, folder, "documents")), "simhash")
    text = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return link(prints).select("doc_id", text.alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group.

    Rows without doc_id cannot be told apart and are kept.
    """
    linked = link(stored(fingerprints(documents, words), "simhash"), distance)
    gone = stored(linked.where("doc_id <> component_id").select("doc_id").distinct(), "simhash")
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
