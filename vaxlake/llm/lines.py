"""Remove lines that repeat an earlier line up to a few edits.

A line is cut into one segment more than the edits allowed, so a near copy keeps
at least one segment unchanged. Each line is filed under its own segments and
under the substrings that could be a segment of a line of similar length; lines
filed together are compared by banded bit-parallel edit distance. In lines of a few
words two edits can make another statement, so those only match exact copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.common import blocks, components, read, stored, whole_groups

EDITS = 2
LEAST = 30  # characters from which edits are allowed
BUCKET_ROWS = 2000
PAIRS = 1 << 16
BLOCK = 4 << 20  # bytes of text whose lines a task holds at once; each gets many keys


def line_key(line: str) -> int:
    """A signed 64-bit key for the line's text; keys stand for lines throughout."""
    value = xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace"))
    return value - (value >> 63 << 64)


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and end of edits + 1 segments whose lengths differ by one at most."""
    cuts = [length * i // (edits + 1) for i in range(edits + 2)]
    return list(zip(cuts, cuts[1:]))


def filings(line: str, edits: int = EDITS, within: int = 0) -> set[tuple[int, int, int]]:
    """(key, start, end) of the substrings under which a line is filed.

    For each length from ``edits`` below the line's own up to it, only those
    shifts of a segment are taken that leave enough edits for the text on both
    sides. ``within`` keeps filings of different groups apart.
    """
    found = {}
    for length in range(max(len(line) - edits, edits + 1), len(line) + 1):
        longer = len(line) - length
        for i, (start, end) in enumerate(segments(length, edits)):
            low = max(start - i, start + longer - (edits - i))
            high = min(start + i, start + longer + (edits - i))
            for at in range(max(low, 0), min(high, len(line) - end + start) + 1):
                text = line[at:at + end - start].encode("utf-8", "replace")
                key = xxhash.xxh64_intdigest(text, (within + length * 64 + i) % (1 << 64))
                found.setdefault(key - (key >> 63 << 64), (at, at + end - start))
    return {(k, *v) for k, v in found.items()}


def parities(lines: list[str]) -> np.ndarray:
    """A 64-bit word per line: for each class of characters, whether their number is odd.

    An edit changes at most two bits, so lines whose words differ in more than
    two bits per edit need no comparison.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4") % 64
    row = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
    odd = np.bincount(row * 64 + codes, minlength=64 * len(lines)) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, 64), axis=1).view(np.uint64).ravel()


def within_edits(a: list[str], b: list[str], edits: int) -> np.ndarray:
    """For each pair of lines, whether at most ``edits`` edits turn one into the other.

    All pairs advance together, one character of ``b`` at a time. A word per
    pair holds the band of 2 * edits + 1 cells around the diagonal as vertical
    steps; ``apart`` is the distance at the band's lower edge.
    """
    n, m = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    result = np.zeros(len(a), bool)
    alive = np.flatnonzero(np.abs(n - m) <= edits)
    result[alive] = m[alive] == 0
    alive = alive[m[alive] > 0]
    if not len(alive):
        return result
    width = max(n.max(), m.max()) + 2 * edits + 1
    left, right = np.zeros((2, len(a), width), np.uint32)
    for i in alive:
        left[i, edits:edits + n[i]] = np.frombuffer(a[i].encode("utf-32-le", "surrogatepass"), "<u4") + 1
        right[i, :m[i]] = np.frombuffer(b[i].encode("utf-32-le", "surrogatepass"), "<u4") + 1
    full = np.uint32((1 << (2 * edits + 1)) - 1)
    up = np.full(len(alive), full & ~np.uint32((1 << edits) - 1), np.uint32)
    down = np.zeros(len(alive), np.uint32)
    apart = np.full(len(alive), edits)
    one = np.uint32(1)
    for j in range(int(m[alive].max())):
        same = np.zeros(len(alive), np.uint32)
        for k in range(2 * edits + 1):
            same |= (left[alive, j + k] == right[alive, j]).astype(np.uint32) << np.uint32(k)
        diagonal = ((((same & up) + up) ^ up) | same | down) & full
        more, less = (down | ~(diagonal | up)) & full, diagonal & up
        apart = apart + 1 - (diagonal >> np.uint32(2 * edits)).astype(int)
        up, down = (less | ~((diagonal >> one) | more)) & full, (diagonal >> one) & more
        ended = m[alive] == j + 1
        if ended.any():
            at = alive[ended]
            distance = apart[ended]
            for k in range(2 * edits):  # climb from the band's lower edge to the last row
                below = (k >= n[at] - m[at] + edits).astype(int)
                distance -= below * ((up[ended] >> np.uint32(k) & one).astype(int)
                                     - (down[ended] >> np.uint32(k) & one).astype(int))
            result[at] = distance <= edits
        keep = ~ended & (apart <= 2 * edits + m[alive] - n[alive])
        if not keep.all():
            alive, up, down, apart = alive[keep], up[keep], down[keep], apart[keep]
            if not len(alive):
                break
    return result


def occurrences(documents: DataFrame) -> DataFrame:
    """(line, doc_id, line_no) of every line that is not empty."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=BLOCK):
            rows = [(line_key(x), doc, i)
                    for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for i, x in enumerate((text or "").split("\n")) if x]
            line, doc, no = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch({"line": pa.array(line, pa.int64()), "doc_id": pa.array(doc, pa.int64()),
                                   "line_no": pa.array(no, pa.int32())})

    return _texts(documents).mapInArrow(of, "line long, doc_id long, line_no int")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _distinct_lines(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[dict[int, str]]:
    """Lines by key, each once per task."""
    seen: set[int] = set()
    for batch in blocks(batches, limit=BLOCK):
        new = {line_key(x): x for text in batch.column("text").to_pylist()
               for x in (text or "").split("\n") if len(x) >= least}
        for key in seen.intersection(new):
            del new[key]
        if len(seen) < 2_000_000:  # beyond that, some lines come again and are merged later
            seen.update(new)
        yield new


def alike(bucket: np.ndarray, word: np.ndarray, bits: int, most: int = 64) -> np.ndarray:
    """Rows with another row of their bucket whose word differs in few enough bits.

    Buckets of more than ``most`` rows are kept whole.
    """
    found = np.zeros(len(bucket), bool)
    for step in range(1, most + 1):
        same = bucket[step:] == bucket[:-step]
        if not same.any():
            break
        if step < most:
            same &= np.bitwise_count(word[step:] ^ word[:-step]) <= bits
            found[step:] |= same
            found[:-step] |= same
        else:
            found |= np.isin(bucket, bucket[step:][same])
    return found


def near_lines(documents: DataFrame, edits: int = EDITS, least: int = LEAST,
               bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Pairs (a, b), a < b, of keys of different lines within ``edits`` edits.

    Both lines have at least ``least`` characters.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _distinct_lines(batches, least):
            filed = [[k for k, _, _ in filings(line, edits)] for line in lines.values()]
            n = list(map(len, filed))
            yield pa.record_batch({
                "bucket": np.fromiter(chain.from_iterable(filed), np.int64, sum(n)),
                "line": np.repeat(np.fromiter(lines, np.int64, len(lines)), n),
                "word": np.repeat(parities(list(lines.values())).view(np.int64), n)})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            bucket, line, word = (c.to_numpy() for c in table.columns)
            new = np.append(True, (bucket[1:] != bucket[:-1]) | (line[1:] != line[:-1]))
            bucket, line, word = bucket[new], line[new], word[new]
            keep = alike(bucket, word.view(np.uint64), 2 * edits)
            yield pa.record_batch({"bucket": bucket[keep], "line": line[keep]})

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _distinct_lines(batches, least):
            yield pa.record_batch({"line": pa.array(lines.keys(), pa.int64()),
                                   "text": pa.array(lines.values(), pa.string())})

    def refile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for bucket, line, text, rest in zip(*(c.to_pylist() for c in batch.columns)):
                for key, start, end in filings(rest, edits, bucket * 7919):
                    rows.append((key, line, text, rest[:start] + "\n" + rest[end:]))
            columns = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                names=["bucket", "line", "text", "rest"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, least=5000):
            bucket, line = (table.column(c).to_numpy() for c in ("bucket", "line"))
            text = table.column("text").to_pylist()
            size, word = np.array([len(t) for t in text]), parities(text)
            end = np.searchsorted(bucket, bucket, "right")
            row = 0
            while row < len(line):
                # As many rows as give about PAIRS pairs with the rows after them.
                counts = np.cumsum(end[row:] - np.arange(row, len(line)) - 1)
                stop = row + max(1, int(np.searchsorted(counts, PAIRS)))
                n = end[row:stop] - np.arange(row, stop) - 1
                a = np.repeat(np.arange(row, stop), n)
                b = a + 1 + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                row = stop
                fit = ((np.abs(size[a] - size[b]) <= edits) & (line[a] != line[b])
                       & (np.bitwise_count(word[a] ^ word[b]) <= 2 * edits))
                a, b = a[fit], b[fit]
                step = max(1, (1 << 24) // int(size.max() + 1))
                for at in range(0, len(a), step):
                    x, y = a[at:at + step], b[at:at + step]
                    near = within_edits([text[i] for i in x], [text[i] for i in y], edits)
                    x, y = line[x[near]], line[y[near]]
                    yield pa.record_batch({"a": np.minimum(x, y), "b": np.maximum(x, y)})

    texts = _texts(documents)
    filed = (texts.mapInArrow(file, "bucket long, line long, word long").repartition("bucket")
             .sortWithinPartitions("bucket", "line").mapInArrow(shared, "bucket long, line long"))
    filed = stored(filed, "lines")
    wanted = stored(filed.select("line").distinct(), "lines")
    kept = texts.mapInArrow(lines_of, "line long, text string").join(wanted, "line").dropDuplicates(["line"])
    kept = stored(kept, "lines")
    level = filed.join(kept, "line").select("bucket", "line", "text", F.col("text").alias("rest"))
    pairs = None
    for again in (True, False):
        # Near lines of a crowded bucket also agree elsewhere: file them once more by what is
        # left of them. Buckets still crowded then hold lines that are mostly alike.
        full = stored(level.groupBy("bucket").agg(F.count("*").alias("n"), F.max(F.length("rest")).alias("rest"))
                      .where((F.col("n") > bucket_rows) & (F.col("rest") > 4 * edits)).select("bucket"), "lines")
        last = not again or full.isEmpty()
        fit = level if last else level.join(full, "bucket", "left_anti")
        found = (fit.select("bucket", "line", "text").repartition("bucket").sortWithinPartitions("bucket")
                 .mapInArrow(compare, "a long, b long").distinct())
        pairs = found if pairs is None else pairs.union(found)
        if last:
            break
        level = stored(level.join(full, "bucket", "left_semi").mapInArrow(
            refile, "bucket long, line long, text string, rest string").dropDuplicates(["bucket", "line"]), "lines")
    return stored(pairs.distinct(), "lines")


def line_classes(documents: DataFrame, edits: int = EDITS, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """All occurrences of lines, and one row per distinct line with its class.

    The second frame has line, doc_id and line_no of its first occurrence,
    n_rows (occurrences), n_links (other lines within ``edits``), and
    class_doc_id and class_line_no, the first occurrence of any line that is
    linked with it directly or through others. Lines of fewer than ``least``
    characters have no links.
    """
    all_lines = stored(occurrences(documents), "lines")
    first = F.min(F.struct("doc_id", "line_no")).alias("first")
    each = stored(all_lines.groupBy("line").agg(first, F.count("*").alias("n_rows")), "lines")
    pairs = near_lines(documents, edits, least)
    links = (pairs.select(F.col("a").alias("line")).union(pairs.select(F.col("b").alias("line")))
             .groupBy("line").agg(F.count("*").alias("n_links")))
    member = components(pairs, "lines").withColumnRenamed("node", "line")
    rooted = stored(each.join(links, "line", "left").join(member, "line", "left")
                    .withColumn("root", F.coalesce("component_id", "line")), "lines")
    classes = rooted.groupBy("root").agg(F.min("first").alias("kept"))
    return all_lines, rooted.join(classes, "root").select(
        "line", "first.doc_id", "first.line_no", "n_rows", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("kept.doc_id").alias("class_doc_id"), F.col("kept.line_no").alias("class_line_no"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct line of the documents with its near copies and their first place."""
    return line_classes(read(spark, folder, "documents"))[1]


def drop_repeated_lines(documents: DataFrame, edits: int = EDITS, least: int = LEAST) -> DataFrame:
    """Keep only the first line of each class; all rows and columns stay.

    Lines of fewer than ``least`` characters go only as exact copies. Empty lines
    stay, as do all lines of rows without doc_id. Rows that repeat a doc_id lose
    the same line numbers.
    """
    all_lines, classes = line_classes(documents.where("doc_id is not null"), edits, least)
    kept = stored(classes.select("line", "class_doc_id", "class_line_no"), "lines")
    gone = (all_lines.join(kept, "line").where("doc_id <> class_doc_id or line_no <> class_line_no")
            .groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone")))
    lines = F.split("text", "\n")
    left = F.filter(F.transform(lines, lambda x, i: F.when(F.array_contains("_gone", i), None).otherwise(x)),
                    lambda x: x.isNotNull())
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return documents.join(stored(gone, "lines"), "doc_id", "left").withColumn("text", text).select(*documents.columns)
