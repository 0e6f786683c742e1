"""Exact copies, spelling variants and ranked search against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents, prose
from vaxlake.llm import copies, search, spelling


def folder_of(frame, tmp_path, files: int = 3) -> str:
    frame.repartition(files).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path / "documents.parquet")


def groups_of(rows) -> list[tuple]:
    same = defaultdict(list)
    for r in rows:
        same[r.text or ""].append(r.doc_id)
    most = lambda ids: max((i for i in ids if i is not None), default=None)
    return sorted(((i, most(ids), len(ids)) for ids in same.values() for i in ids), key=str)


@pytest.mark.parametrize("digest", [copies.sha256, lambda text: F.length(text) % 2], ids=["sha256", "collisions"])
def test_copies_equal_grouping_by_text(spark, tmp_path, digest):
    docs = odd_documents(spark)
    found = copies.copy_groups(spark, folder_of(docs, tmp_path), digest=digest).collect()
    rows = docs.collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=str) == groups_of(rows)
    assert sum(r.kept for r in found) == len({r.text or "" for r in rows})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_copies_continue_with_later_files(spark, tmp_path):
    checkpoint = str(tmp_path / "state")
    path = folder_of(documents(spark, ["a", "b", "a"]), tmp_path)
    assert copies.follow_copies(spark, path, checkpoint).count() == 2
    spark.createDataFrame([(9, "a"), (10, "c")], "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("x"), "n_chars": F.lit(1)}).write.mode("append").parquet(path)
    state = {r.last.doc_id: r.n_rows for r in copies.follow_copies(spark, path, checkpoint).collect()}
    assert state == {9: 3, 1: 1, 10: 1}
    found = copies.copy_groups(spark, path, checkpoint).collect()
    assert {r.doc_id: r.keep_id for r in found} == {0: 9, 1: 1, 2: 9, 9: 9, 10: 10}


def test_copies_of_an_empty_table(spark, tmp_path):
    assert copies.copy_groups(spark, folder_of(documents(spark, []), tmp_path)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts: dict[str, int]) -> list[tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


@pytest.mark.parametrize("tile_rows", [4096, 3])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, tile_rows):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(7, 9))) for _ in range(300)]
    words += ["immunize", "imunize", "immunise", "z" * 3000, "z" * 3001]
    counts = {w: rng.choice([2, 3, 25, 40, 400]) for w in words}
    counts |= {"immunize": 500, "immunise": 50, "imunise": 5, "once only": 1}
    monkeypatch.setattr(spelling.near_words, "__defaults__", (tile_rows,))
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("short",), ("short",)]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string"))
    assert sorted(map(tuple, found.collect())) == variants({w: n for w, n in counts.items() if n > 1})
    assert ("imunise", "immunise", "immunize", 5, 2, 50) in variants({w: n for w, n in counts.items() if n > 1})


def test_runs_of_letters(spark):
    rows = spelling.runs(documents(spark, ["Été ÀB9c d_e", None, ""])).collect()
    assert [r.word for r in rows] == ["Été", "Àb", "c", "d", "e"]
    assert spelling.group_variants(spelling.runs(documents(spark, [None]))).count() == 0


def ranking(docs, items, top: int) -> list[tuple]:
    def terms(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counted = [(r.doc_id, Counter(terms(r.text))) for r in docs]
    df = Counter(t for _, c in counted for t in c)
    filled, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    result = []
    for item in {i.item_id for i in items}:
        asked, scores = {t for i in items if i.item_id == item for t in terms(i.text)}, []
        for doc, held in counted:
            m = 50 + 50 * sum(held.values()) * filled // max(1, total)
            scores.append((-sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1)))
                                * (10**9 * held[t] // (1000 * held[t] + 20 * m)) for t in asked if t in held),
                           doc is None, doc))
        best = sorted((s for s in scores if s[0] < 0), key=lambda s: (s[0], s[1], s[2] or 0))[:top]
        result += [(item, i + 1, doc, -score) for i, (score, _, doc) in enumerate(best)]
    return sorted(result, key=str)


@pytest.mark.parametrize("items_at_once", [1 << 20, 10])
def test_search_equals_scoring_every_document(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(search, "ITEM_TERMS", items_at_once)
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(700)]
    docs = odd_documents(spark).select("doc_id", "text").union(
        documents(spark, texts).select(F.col("doc_id") + 100, "text"))
    asked = [(i, " ".join(rng.sample(texts[i].upper().split(), 1) + texts[i + 1].split()[:5])) for i in range(20)]
    asked += [(20, None), (21, "..."), (22, "unknownterm"), (None, texts[5]), (1, texts[9]), (1, texts[9]), (23, "漢字 é words")]
    items = spark.createDataFrame(asked, "item_id long, text string")
    found = search.search(docs, items, top=7).collect()
    assert sorted(map(tuple, found), key=str) == ranking(docs.collect(), items.collect(), 7)


def test_search_of_empty_tables(spark):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.search(documents(spark, []), items).count() == 0
    assert search.search(documents(spark, ["word"]), items.limit(0)).count() == 0
