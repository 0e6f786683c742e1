"""Ranked lexical search over all documents with a K2-treap for each block of them.

A block of documents is a grid with a row for each term asked for and a column for each
document. A quadtree divides the grid; each cell keeps the greatest impact of a term on a
document within it and a mask of the quarters that are not empty. An item goes down the
tree along the rows of all its terms at once: the weighted maxima of its cells bound the
score of every document in a range, and the ranges with the best bounds are opened first.
Ranges that cannot reach the best documents found so far are never opened.

Counts over the corpus come first, because weights need them: documents are read once
into stored blocks of postings, and the items are then searched in these.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.llm.common import blocks, read, stored

# Term characters are 0-9, A-Z, a-z and everything beyond ASCII; A-Z become a-z.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TO_TERMS = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
MASK_BITS = 1 << 20
ITEM_TERMS = 1 << 20  # of the items searched at once
OPENED = 256  # ranges opened together
INDEX = ("doc_id array<long>, length array<long>, term array<long>, held array<int>, place array<int>, "
         "times array<int>, filled long, total long")


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term) of each item, once each; rows with the same item_id are one item."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(F.col("text").cast("string"), upper, upper.lower())
    term = F.explode(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))
    return items.select(F.col("item_id").cast("long"), term.alias("term")).select(
        "item_id", F.xxhash64("term").alias("term")).distinct()


class Asked(dict):
    """Numbers for the terms that may be asked for, in order of appearance; -1 for all others."""

    def __init__(self, mask: np.ndarray):
        self.mask, self.keys = mask, []

    def __missing__(self, term: bytes) -> int:
        key = xxhash.xxh64_intdigest(term, 42)
        self[term] = number = len(self.keys) if self.mask[key % MASK_BITS] else -1
        if number >= 0:
            self.keys.append(key - (key >> 63 << 64))
        return number


def index_documents(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Blocks of documents with the postings of ``terms`` and the length of each document.

    Tasks know the terms by a mask of fixed size, so a few others slip in; no item asks for them.
    """
    # At most MASK_BITS small numbers reach the driver, however many terms there are.
    bits = [r[0] for r in terms.select(F.pmod("term", F.lit(MASK_BITS)).alias("bit")).distinct().collect()]
    mask = np.zeros(MASK_BITS, bool)
    mask[bits] = True
    packed = np.packbits(mask)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = np.unpackbits(packed)
        for batch in blocks(batches):
            asked = Asked(mask)
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = [(t or b"").translate(TO_TERMS).split() for t in texts]
            length = np.fromiter(map(len, found), np.int64, len(found))
            number = np.fromiter(map(asked.__getitem__, chain.from_iterable(found)), np.int64, length.sum())
            place = np.repeat(np.arange(len(found)), length)[number >= 0]
            posting, times = np.unique(number[number >= 0] * len(found) + place, return_counts=True)
            term, place = np.divmod(posting, len(found))
            row = {"doc_id": batch.column("doc_id").to_pylist(), "length": length,
                   "term": np.array(asked.keys, np.int64), "held": np.bincount(term, minlength=len(asked.keys)),
                   "place": place, "times": times, "filled": int((length > 0).sum()), "total": int(length.sum())}
            types = [pa.list_(pa.int64())] * 3 + [pa.list_(pa.int32())] * 3 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(of, INDEX)


class Treap:
    """Quadtree over a grid of impacts; cell 0 stands for every empty cell."""

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray, rows: int, columns: int):
        self.depth = max(rows - 1, columns - 1, 1).bit_length()
        code = np.zeros(len(row), np.int64)
        for bit in range(self.depth):
            code |= (column >> bit & 1) << (2 * bit) | (row >> bit & 1) << (2 * bit + 1)
        order = np.argsort(code)
        levels = [(code[order], impact[order], np.zeros(len(code), np.uint8), np.zeros(len(code), np.int64))]
        for _ in range(self.depth):
            code, most = levels[-1][:2]
            first = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            quarters = np.left_shift(1, code & 3).astype(np.uint8)
            levels.append((code[first] >> 2, np.maximum.reduceat(most, first),
                           np.bitwise_or.reduceat(quarters, first), first))
        levels.reverse()
        ends = np.cumsum([1, *(len(x[0]) for x in levels)])
        self.most = np.concatenate([[0], *(x[1] for x in levels)])
        self.quarters = np.concatenate([[0], *(x[2] for x in levels)]).astype(np.uint8)
        self.first = np.concatenate([[0], *(x[3] + end for x, end in zip(levels, ends[1:]))])

    def below(self, cell: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The given quarter of each cell, 0 if empty."""
        bit = np.left_shift(1, quarter).astype(np.uint8)
        held = self.quarters[cell]
        return np.where(held & bit, self.first[cell] + np.bitwise_count(held & (bit - np.uint8(1))), 0)

    def best(self, row: np.ndarray, weight: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(column, score) of columns that may be among the ``top`` best, none scoring below ``least``."""
        cell = np.ones((1, len(row)), np.int64)
        bound, level, column = np.array([np.iinfo(np.int64).max]), np.zeros(1, np.int64), np.zeros(1, np.int64)
        found, scores = [], np.zeros(0, np.int64)
        while len(bound):
            if len(bound) > OPENED:
                order = np.argpartition(-bound, OPENED)
                now, later = order[:OPENED], order[OPENED:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            half = (row >> (self.depth - 1 - level[now])[:, None] & 1) * 2
            opened = np.concatenate([self.below(cell[now], half + side) for side in (0, 1)])
            sums = self.most[opened] @ weight
            deeper = np.tile(level[now] + 1, 2)
            place = np.concatenate([column[now] * 2, column[now] * 2 + 1])
            ended = (deeper == self.depth) & (sums >= least)
            if ended.any():
                found.append((place[ended], sums[ended]))
                scores = np.concatenate([scores, sums[ended]])
                if len(scores) >= top:
                    scores = np.partition(scores, len(scores) - top)[-top:]
                    least = max(least, int(scores[0]))
            go, stay = (deeper < self.depth) & (sums >= least), later[bound[later] >= least]
            cell = np.concatenate([cell[stay], opened[go]])
            bound, level, column = (np.concatenate([old[stay], new[go]]) for old, new in
                                    ((bound, sums), (level, deeper), (column, place)))
        places, sums = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return places[sums >= least], sums[sums >= least]


def search_blocks(index: DataFrame, items: list[tuple], documents: int, total: int, top: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents for items (item_id, terms, weights)."""
    terms = np.unique(np.concatenate([t for _, t, _ in items]))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = {i: (none, none, none) for i in range(len(items))}  # score, id for the order, 1 if it has an id
        for batch in batches:
            for block in range(batch.num_rows):
                ids, length, term, held, place, times = (batch.column(c)[block].values for c in range(6))
                known, length = ids.is_valid().to_numpy(zero_copy_only=False), length.to_numpy()
                ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
                term = term.to_numpy()
                at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                asked = np.repeat(terms[at] == term, held.to_numpy())
                if not asked.any():
                    continue
                row = np.repeat(at, held.to_numpy())[asked]
                place, times = place.to_numpy()[asked].astype(np.int64), times.to_numpy()[asked].astype(np.int64)
                m = 50 + 50 * length[place] * documents // total
                tree = Treap(row, place, 1_000_000_000 * times // (1000 * times + 20 * m), len(terms), len(ids))
                for i, (_, wanted, weight) in enumerate(items):
                    score, doc, has = best[i]
                    least = max(1, score[-1]) if len(score) == top else 1
                    column, new = tree.best(np.searchsorted(terms, wanted), weight, top, least)
                    score, doc = np.concatenate([score, new]), np.concatenate([doc, ids[column]])
                    has = np.concatenate([has, known[column]])
                    order = np.lexsort((doc, -score))[:top]
                    best[i] = score[order], doc[order], has[order]
        for i, (score, doc, has) in best.items():
            yield pa.record_batch({"item_id": pa.array([items[i][0]] * len(doc), pa.int64()),
                                   "doc_id": pa.array(doc, mask=has == 0), "score": score})

    return index.select("doc_id", "length", "term", "held", "place", "times").mapInArrow(
        of, "item_id long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best documents (item_id, rank, doc_id, score) for each item.

    A term that stands in few documents weighs more; repeats within a document count
    less and less, and less in long documents. Equal scores are ranked by doc_id, rows
    without doc_id last. Null text has no terms, and items without terms or matching
    documents have no rows. Every row of ``documents`` is a document of its own.
    """
    terms = stored(item_terms(items), "search")
    index = stored(index_documents(documents, terms), "search")
    filled, total = index.agg(F.sum("filled"), F.sum("total")).first()
    df = (index.select(F.explode(F.arrays_zip("term", "held")).alias("t")).groupBy(F.col("t.term").alias("term"))
          .agg(F.sum("t.held").alias("df")))
    weight = F.floor(1000 * F.log((2.0 * (filled or 0) + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = stored(terms.join(df, "term").select("item_id", "term", weight.alias("weight"))
                      .groupBy("item_id").agg(F.collect_list("term"), F.collect_list("weight")), "search")
    found, block, size = None, [], 0
    for item in chain(weighted.toLocalIterator(), [None]):  # a bounded block of items at a time
        if item is not None:
            block.append((item[0], np.array(item[1], np.int64), np.array(item[2], np.int64)))
            size += len(item[1])
        if block and (item is None or size >= ITEM_TERMS):
            part = search_blocks(index, block, filled, total, top)
            found, block, size = part if found is None else found.union(part), [], 0
    if found is None:
        found = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
