"""Groups spelling variants: words one character apart, led to the most frequent form.

A word becomes a vector of letter counts, and one edit moves it by a squared distance
of two at most. Words are dealt into blocks by how many of their letters fall into each
of a few classes, which fixes their length, too. An edit leads to the same or to a
neighbouring block of the same or the next length, so each word is also sent to those
blocks. There one matrix product gives all squared distances; pairs at most two apart
are then checked for a single edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.llm.common import stored, whole_groups

LETTERS = "[A-Za-zÀ-ÿ]+"
CLASSES = 5
BINS = 32
TILE_ROWS = 4096
CELLS = 1 << 22
# One odd number per class: a block's key is their sum over the letters of a word.
WEIGHTS = np.random.default_rng(11).integers(1, 1 << 62, CLASSES) * 2 + 1


def runs(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for each maximal run of letters, A to Z in lower case."""
    found = F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return documents.select("doc_id", found.alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower()))


def count_words(occurrences: DataFrame, length: int = 7, times: int = 2) -> DataFrame:
    """(word, n) of words with at least ``length`` characters and ``times`` occurrences."""
    return (occurrences.where(F.length("word") >= length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= times))


def letter_counts(words: list[str], bins: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All characters in a row, the length of each word, and its characters counted in bins."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    size = np.fromiter(map(len, words), np.int64, len(words))
    row = np.repeat(np.arange(len(words)), size)
    counts = np.bincount(row * bins + codes % bins, minlength=bins * len(words))
    return codes, size, counts.reshape(-1, bins)


def blocks_of(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(word number, block, part): where each word goes.

    Part 0 waits in its own block for visitors. Part 1 visits the own block. Part 2
    visits those reached by taking a letter away or by exchanging two classes; an
    exchange is tried in one direction only, so two words meet once.
    """
    counts = letter_counts(words, CLASSES)[2]
    every = np.arange(len(words))
    own = counts @ WEIGHTS
    yield every, own, 0
    yield every, own, 1
    for i in range(CLASSES):
        has = counts[:, i] > 0
        yield every[has], own[has] - WEIGHTS[i], 2
    for i, j in combinations(range(CLASSES), 2):
        has = counts[:, j] > 0
        yield every[has], own[has] + WEIGHTS[i] - WEIGHTS[j], 2


def one_edit(codes: np.ndarray, start: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of different words, ``b`` as long as ``a`` or one longer: whether one edit suffices."""
    found = np.zeros(len(a), bool)
    for extra in (0, 1):
        pairs = np.flatnonzero(size[b] - size[a] == extra)
        for length in np.unique(size[a[pairs]]):
            of = pairs[size[a[pairs]] == length]
            step = max(1, CELLS // int(length))
            for part in np.split(of, range(step, len(of), step)):
                at = np.arange(length)
                left, right = start[a[part], None] + at, start[b[part], None] + at
                head = codes[left] == codes[right]
                if extra:
                    tail = codes[left] == codes[right + 1]
                    ahead = np.logical_and.accumulate(head, 1).sum(1)
                    behind = np.logical_and.accumulate(tail[:, ::-1], 1).sum(1)
                    found[part] = ahead + behind >= length
                else:
                    found[part] = (~head).sum(1) == 1
    return found


def close_pairs(counts: np.ndarray, home: np.ndarray, guest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose letter counts have a squared distance of two at most."""
    x, y = counts[home], counts[guest]
    xx, yy = (x * x).sum(1), (y * y).sum(1)
    exact = np.float32 if max(xx.max(), yy.max()) < 1 << 22 else np.float64
    left = np.column_stack([x, xx, np.ones_like(xx)]).astype(exact)
    right = np.column_stack([-2 * y, np.ones_like(yy), yy]).astype(exact).T
    step = max(1, CELLS // max(1, len(guest)))
    for at in range(0, len(home), step):
        i, j = np.divmod(np.flatnonzero(left[at:at + step] @ right < 2.5), len(guest))
        yield home[at + i], guest[j]


def near_words(words: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(word, near, near_n): each word of (word, n) with the words one edit away.

    A block of more than ``tile_rows`` words is split into tiles, and visitors go to each.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for row, block, part in blocks_of(batch.column("word").to_pylist()):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block), pa.array(np.full(len(row), part, np.int8)), *batch.take(row).columns],
                        names=["block", "part", "word", "n", "id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            word = table.column("word").combine_chunks()
            bucket, part, n, key = (table.column(c).to_numpy() for c in ("bucket", "part", "n", "id"))
            codes, size, counts = letter_counts(word.to_pylist(), BINS)
            start = np.cumsum(size) - size
            cuts = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1))
            for first, end in zip(cuts, [*cuts[1:], len(bucket)]):
                home = first + np.flatnonzero(part[first:end] == 0)
                guest = first + np.flatnonzero(part[first:end] > 0)
                if not len(home) or not len(guest):
                    continue
                for a, b in close_pairs(counts, home, guest):
                    once = (part[b] == 2) | (key[a] < key[b])
                    a, b = a[once], b[once]
                    near = one_edit(codes, start, size, a, b)
                    x, y = np.concatenate([a[near], b[near]]), np.concatenate([b[near], a[near]])
                    yield pa.RecordBatch.from_arrays([word.take(x), word.take(y), pa.array(n[y])],
                                                     names=["word", "near", "near_n"])

    placed = words.select("word", "n", F.xxhash64("word").alias("id")).mapInArrow(
        place, "block long, part byte, word string, n long, id long")
    crowded = stored(placed.where("part = 0").groupBy("block").count().where(F.col("count") > tile_rows)
                     .select("block", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles")), "spelling")
    tiles = F.coalesce("tiles", F.lit(1))
    tile = F.when(F.col("part") == 0, F.array(F.pmod("id", tiles).cast("int"))).otherwise(
        F.sequence(F.lit(0), tiles - 1))
    dealt = (placed.join(crowded, "block", "left").withColumn("tile", F.explode(tile))
             .select(F.xxhash64("block", "tile").alias("bucket"), "part", "word", "n", "id"))
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that starts at each word ends.

    Each step doubles the length of the chains followed. A form occurs several times
    as often as its word, so chains are short and have no cycles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "spelling")


def group_variants(occurrences: DataFrame, length: int = 7, times: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of ``occurrences``, one row per occurrence in column ``word``.

    Returns word, form (the most frequent word one edit away if it is at least ``ratio``
    times as frequent, the first in code-point order among equals, else null), root
    (where following the forms ends), n, n_near and form_n. Null and short words are
    left out; no words give no rows.
    """
    words = stored(count_words(occurrences, length, times), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form = -F.col("best.n") >= ratio * F.col("n")
    each = stored(words.join(near, "word", "left").select(
        "word", F.when(form, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form, -F.col("best.n")).alias("form_n")), "spelling")
    return each.join(last_forms(each.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
