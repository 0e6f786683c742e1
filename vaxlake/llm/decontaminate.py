"""Find benchmark questions in documents, also when their numbers and names were changed.

Texts become templates: numbers, names and units of measure turn into typed
placeholders, other words are lower-cased. Windows of template words are looked
up in a hash table of the benchmark's windows. Matching windows in a row form a
passage, and it counts only as far as the replaced values correspond: wherever
the question repeats a value, the document must repeat its own, and the reverse.
A question too short for a window counts where it stands alone, word for word.
In scripts written without spaces each letter is a token of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.llm.common import blocks, read

WINDOW = 5
PASSAGE = 13
BLOCK_WORDS = 1_000_000
NUMBER, NAME, UNIT = 1, 2, 3
# Words that name a unit of measure or a currency.
UNITS = frozenset("""mm cm m km in inch inches ft feet foot yd yards mi mile miles g kg mg lb lbs oz
pounds grams kilograms l ml litre litres liter liters gallon gallons s sec seconds min minute minutes
h hr hour hours day days week weeks month months year years meter meters metre metres kilometers
kilometres usd eur gbp dollar dollars cent cents euro euros percent""".split())
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese kana, Chinese characters.
UNSPACED = "\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"
UNSPACED_LETTER = re.compile(rf"(?=[{UNSPACED}])[^\W\d_]")
# A token after a sentence end comes with it: the capital of a word there says nothing.
TOKEN = re.compile(r"(?:(?:^|[.!?:\n\u3002\uFF01\uFF1F])[\s\"'(]*)?"
                   rf"(?:[^\W\d_{UNSPACED}]+|{UNSPACED_LETTER.pattern}|\d+(?:[.,]\d+)*)")
STEP = np.uint64(0x9E3779B97F4A7C15)


def classify(token: str) -> tuple[int, int]:
    """Template code of a token and its type: 0 for ordinary words."""
    if token[-1].isdecimal():
        return NUMBER, NUMBER
    inner = token[0].isalpha()
    word = re.search(r"[^\W\d_]+$", token)[0]
    low = word.lower()
    if low in UNITS:
        return UNIT, UNIT
    if inner and word[0].isupper() and not word.isupper():
        return NAME, NAME
    return xxhash.xxh64_intdigest(low.encode("utf-8", "replace")) | 4, 0


class Templates:
    """Turns texts into template codes, remembering recurring tokens."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> tuple[list[str], np.ndarray]:
        tokens = TOKEN.findall(text)
        new = set(tokens).difference(self.known)
        if len(self.known) > 1_000_000:
            self.known.clear()
            new = set(tokens)
        self.known.update((t, classify(t)[0]) for t in new)
        codes = np.fromiter(map(self.known.__getitem__, tokens), np.uint64, len(tokens))
        if len(codes) and text[0].isalpha() and codes[0] == NAME:
            codes[0] = classify("." + tokens[0])[0]
        return tokens, codes


def windows(codes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """A hash of every window of ``size`` codes."""
    n = max(len(codes) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * STEP + codes[i:i + n]
        total ^= total >> np.uint64(29)
    return total


def bare(token: str) -> str:
    """The token's word or number in lower case, without the sentence end before it."""
    return re.sub(r"^\W+", "", token).lower()


def spelt(tokens: list[str]) -> str:
    """The words in lower case, with a full stop for each sentence end between them."""
    return " ".join(("" if t[0].isalnum() or not k else ". ") + bare(t) for k, t in enumerate(tokens))


def mostly_plain(level: np.ndarray) -> tuple[int, int]:
    """Start and end of the longest stretch over which ``level`` does not fall."""
    first = np.searchsorted(-np.minimum.accumulate(level), -level)
    end = int(np.argmax(np.arange(len(level)) - first))
    return int(first[end]), end


@dataclass
class Questions:
    """Benchmark items as templates, with their windows in hash order."""

    items: list[int]
    tokens: list[list[str]]
    codes: list[np.ndarray]

    def __post_init__(self) -> None:
        every = [windows(c) for c in self.codes]
        keys = np.concatenate(every)
        item = np.repeat(np.arange(len(every)), [len(w) for w in every])
        place = np.concatenate([np.arange(len(w)) for w in every])
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.place = keys[order], item[order], place[order]
        self.bits = np.zeros(1 << 24, bool)
        self.bits[self.keys >> np.uint64(40)] = True
        self.short: dict[str, list[int]] = {}
        for i, tokens in enumerate(self.tokens):
            if len(tokens) < WINDOW:
                self.short.setdefault(spelt(tokens), []).append(i)

    def alone(self, tokens: list[str]) -> dict[int, tuple[int, int, int]]:
        """The items shorter than a window that are whole sentences here, as ``find`` returns them."""
        found: dict[int, tuple[int, int, int]] = {}
        if self.short:
            starts = [0, *(k for k, t in enumerate(tokens) if k and not t[0].isalnum()), len(tokens)]
            for n, a in enumerate(starts):
                for b in starts[n + 1:n + WINDOW]:
                    if b - a < WINDOW:
                        for i in self.short.get(spelt(tokens[a:b]), ()):
                            found.setdefault(i, (b - a, 0, a))
        return found

    def find(self, tokens: list[str], codes: np.ndarray) -> dict[int, tuple[int, int, int]]:
        """Item number -> (words, changed values, first word) of its longest passage here."""
        found = self.alone(tokens)
        keys = windows(codes)
        at = np.flatnonzero(self.bits[keys >> np.uint64(40)])
        if not len(at):
            return found
        low = np.searchsorted(self.keys, keys[at])
        n = np.searchsorted(self.keys, keys[at], "right") - low
        hit = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, item, place = np.repeat(at, n), self.item[hit], self.place[hit]
        # Windows in a row lie on one diagonal of one item.
        order = np.lexsort((at, at - place, item))
        at, item, place = at[order], item[order], place[order]
        cut = np.flatnonzero(np.append(True, (np.diff(item) != 0) | (np.diff(at - place) != 0)
                                       | (np.diff(at) != 1))) if len(at) else at
        for a, b in zip(cut, [*cut[1:], len(at)]):
            i, words = int(item[a]), int(b - a) + WINDOW - 1
            need = self.needed(i)
            if words >= need:
                best = self.consistent(i, int(place[a]), tokens, codes, int(at[a]), words)
                if best[0] >= need and best > found.get(i, (0, 0, 0)):
                    found[i] = best
        return found

    def needed(self, item: int) -> int:
        """Words that make a passage; the first word may differ in how it is capitalised.

        Two letters of a script without spaces count as one word.
        """
        tokens = self.tokens[item]
        letters = sum(UNSPACED_LETTER.match(t[-1]) is not None for t in tokens)
        full = PASSAGE * 2 if letters * 2 > len(tokens) else PASSAGE
        return min(full, max(len(tokens) - 1, WINDOW))

    def consistent(self, item: int, place: int, tokens: list[str], codes: np.ndarray,
                   at: int, words: int) -> tuple[int, int, int]:
        """The longest part of a passage that is a copy, or one with changed values.

        A copy has the question's own values throughout. Otherwise values must
        correspond one to one, and at least half of the part's words, and
        ``WINDOW`` of them, must be ordinary.
        """
        part = codes[at:at + words]
        slots = np.flatnonzero(part <= 3).tolist()
        values = {k: (bare(self.tokens[item][place + k]), bare(tokens[at + k])) for k in slots}
        differ = [k for k in slots if values[k][0] != values[k][1]]
        best = max((b - a, 0, at + a) for a, b in zip([0, *(k + 1 for k in differ)], [*differ, words]))
        # Without a number before it, a unit is a word like others, such as "in".
        plain = (part > 3) | ((part == UNIT) & np.append(True, part[:-1] != NUMBER))
        level = np.append(0, np.cumsum(np.where(plain, 1, -1)))
        start = 0
        there: dict[str, tuple[str, int]] = {}
        back: dict[str, tuple[str, int]] = {}
        for k in [*slots, words]:
            clash = []
            if k < words:
                ours, theirs = values[k]
                clash = [s for table, x, y in ((there, ours, theirs), (back, theirs, ours))
                         for v, s in [table.get(x, (y, -1))] if v != y and s >= start]
            if k == words or clash:
                a, b = (start + x for x in mostly_plain(level[start:k + 1]))
                if np.count_nonzero(plain[a:b]) >= min(WINDOW, len(self.codes[item])):
                    best = max(best, (b - a, sum(a <= s < b for s in differ), at + a))
                if k < words:
                    start = max(clash) + 1
            if k < words:
                there[ours], back[theirs] = (theirs, k), (ours, k)
        return best


def question_blocks(benchmark: DataFrame, words: int = BLOCK_WORDS) -> Iterator[Questions]:
    """The benchmark in blocks of bounded size, so that each can be broadcast.

    Items without id or with fewer than two words are left out: one word is no passage.
    """
    make, block, size = Templates(), [], 0
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    for item, text in rows.distinct().toLocalIterator():
        tokens, codes = make(text)
        if len(codes) > 1:
            block.append((item, tokens, codes))
            size += len(codes)
        if size >= words:
            yield Questions(*map(list, zip(*block)))
            block, size = [], 0
    if block:
        yield Questions(*map(list, zip(*block)))


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds a passage of.

    A passage is ``PASSAGE`` template words in a row, or all of a shorter
    item but its first word. An item of fewer than ``WINDOW`` words must be a
    whole sentence or line of the document.
    n_words is its length, n_changed the number of values that differ from the
    item's, first_word where it starts. Null and empty texts hold nothing.
    """
    columns = "doc_id long, item_id long, n_words int, item_words int, n_changed int, first_word int"
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for questions in question_blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(questions)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            make, q = Templates(), shared.value
            for batch in blocks(batches):
                rows = [(doc, q.items[i], n, len(q.codes[i]), changed, at)
                        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                        if text for i, (n, changed, at) in q.find(*make(text)).items()]
                if rows:
                    types = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                     names=[c.split()[0] for c in columns.split(", ")])

        part = texts.mapInArrow(search, columns)
        found = part if found is None else found.union(part)
    return found if found is not None else documents.sparkSession.createDataFrame([], columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold a passage of which benchmark item."""
    return leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for questions in question_blocks(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(questions)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            make = Templates()
            for batch in blocks(batches):
                keep = [not (t and shared.value.find(*make(t))) for t in batch.column("text").to_pylist()]
                yield batch.filter(pa.array(keep, pa.bool_()))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
