"""Pack tokenised documents into as few fixed-length training sequences as possible.

The plan depends only on how many pieces there are of each length. A linear
program over configurations (multisets of lengths that fit one sequence) is
solved by multiplicative weights: lengths that are still uncovered gain weight,
and a knapsack dynamic program finds the configuration worth most at the
present weights. The solution is rounded down to whole sequences, and what is
left over goes to the fullest sequences that take it.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.llm.common import blocks, read, stored

SEQUENCE = 1024
END_ID = 2
# Where the byte-level BPE cuts a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"

Config = tuple[tuple[int, int], ...]


def default_tokenizer() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding(definition: bytes) -> tiktoken.Encoding:
    """A byte-level BPE from lines of base64 token and rank.

    The string of the end-of-text token counts as that token, whose id follows
    the last rank.
    """
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def cut(total: int, sequence: int) -> list[int]:
    """Piece lengths of a document: full sequences, after a first piece with the rest."""
    full, rest = divmod(total, sequence)
    return [rest] * (rest > 0) + [sequence] * full


def pieces(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE,
           end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts and cut those that are longer than one sequence.

    Returns doc_id, piece, start, length, ids_crc32, and the task that made the
    row with the piece's number among those of its length there. Null texts are
    empty and give the end token alone.
    """
    with open(tokenizer, "rb") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoding(definition.value)
        task, seen = TaskContext.get().partitionId(), np.zeros(sequence + 1, int)
        for batch in blocks(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*model.encode(text or "", allowed_special="all"), end_id], "<u4")
                start = 0
                for i, n in enumerate(cut(len(ids), sequence)):
                    crc = zlib.crc32(ids[start:start + n].tobytes())
                    rows.append((doc, i, start, n, crc, task, int(seen[n])))
                    seen[n] += 1
                    start += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names=NAMES)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long")


NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"]
TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def best_config(worth: np.ndarray, sizes: np.ndarray, room: int) -> dict[int, int]:
    """The multiset of sizes that fits ``room`` and is worth most (unbounded knapsack)."""
    best, took = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(sizes[0], room + 1):
        k = np.searchsorted(sizes, c, "right")
        value = worth[:k] + best[c - sizes[:k]]
        i = int(value.argmax())
        best[c], took[c] = (value[i], i) if value[i] > best[c - 1] else (best[c - 1], -1)
    found: dict[int, int] = {}
    while room > 0:
        i = int(took[room])
        if i < 0:
            room -= 1
        else:
            found[i] = found.get(i, 0) + 1
            room -= int(sizes[i])
    return found


def fractional_configs(sizes: np.ndarray, need: np.ndarray, room: int, rounds: int,
                       step: float = 0.5) -> list[tuple[dict[int, int], float]]:
    """Configurations with multiplicities that cover no length beyond ``need``.

    Long pieces are worth slightly more than their share of the room, since
    they are the hardest to place later.
    """
    covered = np.zeros(len(sizes))
    chosen: dict[tuple, float] = {}
    for _ in range(rounds):
        worth = sizes ** 1.1 * np.exp(-(covered - covered.min()))
        config = best_config(worth, sizes, room)
        at, n = np.fromiter(config, int), np.fromiter(config.values(), float)
        times = step * (need[at] / n).min()
        covered[at] += n * times / need[at]
        key = tuple(sorted(config.items()))
        chosen[key] = chosen.get(key, 0) + times
    scale = covered.max()
    return [(dict(k), t / scale) for k, t in chosen.items()]


def best_fit(sizes: np.ndarray, left: np.ndarray, room: int) -> list[tuple[Config, int]]:
    """Best fit, longest first, for whole groups of equal sequences at a time."""
    groups: list[list] = []  # free room, configuration, number of sequences
    for size, n in sorted(zip(sizes.tolist(), left.tolist()), reverse=True):
        for group in sorted((g for g in groups if g[0] >= size), key=lambda g: g[0]):
            if not n:
                break
            each = group[0] // size
            whole = min(group[2], n // each)
            parts = [(whole, each), (1, n - whole * each)] if whole < group[2] else [(whole, each)]
            for count, k in parts:
                if count and k:
                    groups.append([group[0] - k * size, (*group[1], (size, k)), count])
                    group[2] -= count
                    n -= count * k
        groups = [g for g in groups if g[2]]
        each = room // size
        for count, k in ((n // each, each), (1, n % each)):
            if count and k:
                groups.append([room - k * size, ((size, k),), count])
    return [(config, count) for _, config, count in groups]


def plan(lengths: dict[int, int], room: int = SEQUENCE, rounds: int = 300) -> list[tuple[Config, int]]:
    """Configurations as ((length, count), ...) and how many sequences use each.

    Together they hold exactly the given number of pieces of each length.
    """
    done = [(((room, 1),), lengths[room])] if lengths.get(room) else []
    sizes = np.array(sorted(n for n in lengths if n < room and lengths[n]), int)
    if not len(sizes):
        return done
    left = np.array([lengths[n] for n in sizes.tolist()])
    found = fractional_configs(sizes, left.astype(float), room, rounds)
    gap = lambda config: room - sum(int(sizes[i]) * k for i, k in config.items())
    for config, times in sorted(found, key=lambda x: (gap(x[0]), -x[1])):
        count = min(int(times), *(int(left[i]) // k for i, k in config.items()))
        if count and gap(config) == 0:
            done.append((tuple((int(sizes[i]), k) for i, k in config.items()), count))
            for i, k in config.items():
                left[i] -= k * count
    return done + best_fit(sizes, left, room)


def pack(cut_pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Give every piece its sequence_id and offset; ``cut_pieces`` must be stored.

    Only the histogram of lengths, at most one row per length, comes to the
    driver. A piece is found in the plan by its number among all of its length.
    """
    per_task = stored(cut_pieces.groupBy("task", "length").count(), "packing")
    lengths = {r[0]: r[1] for r in per_task.groupBy("length").agg(F.sum("count")).collect()}
    slots, used, first = [], dict.fromkeys(lengths, 0), 0
    for config, count in plan(lengths, sequence):
        offset = 0
        for length, k in config:
            for _ in range(k):
                slots.append((length, used[length], first, offset))
                used[length] += count
                offset += length
        first += count
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 4)
    shared = cut_pieces.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, start, base, offset = shared.value.T
        lows = length << 44 | start
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(lows, batch.column("length").to_numpy() << 44 | number, "right") - 1
            columns = [batch.column(c) for c in NAMES[:5]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(base[at] + number - start[at]), pa.array(offset[at])],
                names=[*NAMES[:5], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = per_task.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = cut_pieces.join(base, ["task", "length"]).select(
        *NAMES[:5], (F.col("before") + F.col("place")).alias("number"))
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, "
                                      "ids_crc32 long, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str | None = None,
                   sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise, cut and pack the documents; one row per piece."""
    return pack(stored(pieces(documents, tokenizer or default_tokenizer(), sequence), "packing"), sequence)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return pack_documents(read(spark, folder, "documents"))
