"""Passage dedup, Katz scores, embeddings and chat repair against brute force."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.llm.rows import documents, prose
from vaxlake.llm import chat, embeddings, passages

TURNS = "conv_id long, turn long, role string, text string"
VECTORS = "vec_id long, embedding array<double>, label int"


# Passages


def test_passages_equal_brute_force(spark):
    rng = random.Random(1)
    shared = [prose(rng, 60) for _ in range(4)]
    texts = []
    for _ in range(50):
        parts = [prose(rng, rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            text, at = rng.choice(shared), rng.randint(0, 150)
            parts += [text[at:at + rng.randint(60, 300)], prose(rng, rng.randint(0, 9))]
        texts.append("".join(parts))
    texts += [texts[3], texts[9] + "é", "ab" * 200, "ü" * 300, "", None]
    docs = documents(spark, texts)
    rows = passages.without_repeats(docs.union(docs.where("doc_id % 7 = 3"))).collect()  # some rows come twice
    got = {r.doc_id: (r.kept, r.n_spans) for r in rows}
    assert len(rows) == len(texts) + len(range(3, len(texts), 7))
    assert all((r.kept, r.n_spans) == got[r.doc_id] for r in rows)
    seen: set[bytes] = set()
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            gone[at:at + 100] |= window in seen
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (bytes(got[doc][0]), got[doc][1]) == (kept, spans), doc


def test_only_fragments_that_differ_send_their_bytes(spark):
    rng = random.Random(5)
    texts = [prose(rng, 100) for _ in range(20)] * 3
    changed = texts[0][:300] + "#" + texts[0][301:]
    context = spark.sparkContext
    hot = context.broadcast(np.zeros(0, np.int64))

    def sent(texts):
        docs = documents(spark, texts).select("doc_id", "text").repartition(4)
        slots = passages.slot_bits(passages.whole_repeats(docs, hot).where("slot is not null"))
        return sum(len(r.content) for r in passages.different_fragments(docs, hot, context.broadcast(slots)).collect())

    assert sent(texts) == 0
    assert 0 < sent([*texts, changed]) < 4000


def test_merged_transforms_sort_like_one(spark):
    rng = random.Random(2)
    strings = list({bytes(rng.choice(b"abc") for _ in range(rng.randint(5, 40))) for _ in range(200)})
    string, offset, interval = passages.shared_prefixes(strings, length=6, shard=500)
    prefix = defaultdict(set)
    for s, o, i in zip(string, offset, interval):
        if o + 6 <= len(strings[s]):
            prefix[i].add(strings[s][o:o + 6])
    assert all(len(p) == 1 for p in prefix.values())
    assert len(prefix) == len({s[o:o + 6] for s in strings for o in range(len(s) - 5)})


# Katz scores


# Embeddings


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((150, 24))
    vectors = np.concatenate([centres, np.repeat(centres[:40], 5, 0) + 0.25 * rng.standard_normal((200, 24)),
                              centres[:30] * 3, centres[:10]]).round(3)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    root = np.arange(len(vectors))
    for _ in range(len(vectors)):
        new = np.array([min(root[i], *root[near[i]], root[i]) if near[i].any() else root[i] for i in range(len(root))])
        if (new == root).all():
            break
        root = new
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0] * 3, [float("inf")] * 24]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in embeddings.link_vectors(spark.createDataFrame([*rows, (None, rows[0][1], 1)], VECTORS)).collect()}
    assert len(got) == len(rows) + 1
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.99 * near.sum() <= found <= near.sum()
    assert sum(got[i].component_id == root[i] for i in range(len(vectors))) >= 0.99 * len(vectors)
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


# Chats


def cheapest(roles: list[int]) -> float:
    """Least repair cost by trying every sequence of open roles."""
    best = math.inf
    for states in product(range(1, 4), repeat=len(roles)):
        before, cost = 0, 0.0
        for given, after in zip(roles, states):
            cost += chat.COST[given, before, after]
            before = after
        best = min(best, cost + chat.FINISH[before])
    return best


@pytest.mark.parametrize("ranges", [1, 8])
def test_repairs_are_legal_and_cheapest(spark, ranges):
    # The turns are made up for the test.
    rng = random.Random(6)
    names = ["system", "user", "assistant", "tool", None, "User"]
    rows = [(c, t, rng.choice(names), f"text {t}") for c in range(40) for t in range(rng.randint(1, 7))]
    rows += [(99, t, "user" if t % 3 else "assistant", "x") for t in range(500)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        out = chat.format_conversations(spark.createDataFrame(rows, TURNS)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(out) == len(rows)
    by = defaultdict(list)
    for r in sorted(out, key=lambda r: r.position):
        by[r.conv_id].append(r)
    for conv, turns in by.items():
        text = "".join(r.rendered for r in turns)
        roles = [part.split("\n", 1)[0] for part in text.split(chat.START)[1:]]
        assert text.endswith(chat.END) and text.count(chat.END) == len(roles)
        rest = roles[1:] if roles[0] == "system" else roles
        assert rest and rest == ["user", "assistant"] * (len(rest) // 2)
        if conv != 99:
            given, states = chat.role_codes([r.given_role for r in turns]), [chat.ROLES.index(r.role) + 1 for r in turns]
            before, cost = 0, 0.0
            for g, s in zip(given, states):
                cost += chat.COST[g, before, s]
                before = s
            assert cost + chat.FINISH[before] == cheapest(given)


# Odd rows


def test_chat_keeps_every_turn_of_large_neighbouring_ids(spark):
    # Made-up turns; as floating-point numbers these ids would be equal.
    ids = [None, None, 2**53, 2**53 + 1, 2**53 + 2, 2**53 + 3, 2**62, 2**62 + 1, 0]
    rows = [(i, turn, role, f"{i} {turn}") for i in ids for turn, role in enumerate(["user", "assistant"])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(turns).collect()
    assert sorted((str(r.conv_id), r.turn) for r in found) == sorted((str(i), t) for i, t, _, _ in rows)
