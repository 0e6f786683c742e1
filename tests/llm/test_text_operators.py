"""Licence scan, line dedup, SimHash, decontamination, packing and toxicity on small rows."""

from __future__ import annotations

import os
import random
import textwrap
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import DOCUMENT, documents, odd_documents, prose
from vaxlake.llm import decontaminate, licenses, lines, packing, simhash, toxicity

BENCHMARK = "item_id long, text string"
LABELS = "doc_id long, quality int, toxic int"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng: random.Random, text: str, n: int) -> str:
    for _ in range(n):
        at = rng.randrange(len(text)) if text else 0
        text = text[:at] + rng.choice(["", "x", "yz", text[at:at + 1]]) + text[at + 1:]
    return text


def groups(edges: set[tuple[int, int]], nodes: set[int]) -> dict[int, int]:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


# Licence notices


def test_licences_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [prose(rng, 30) + "\n" + t.replace("License", rng.choice(["License", "licence"])) for _, t in licenses.TEMPLATES]
    texts += [t for _, t in licenses.TEMPLATES]
    got = {(r.doc_id, r.line_no): (r.license, round(r.dice, 9))
           for r in licenses.license_notices(documents(spark, texts)).collect()}
    want = {}
    for doc, text in enumerate(texts):
        for no, unit in enumerate([text, *text.split("\n")]):
            have = set(licenses.bigrams(unit))
            scores = [(2 * len(have & set(licenses.bigrams(t))) / (len(have) + len(licenses.bigrams(t))), name)
                      for name, t in licenses.TEMPLATES]
            if max(scores)[0] >= licenses.THRESHOLD:
                want[doc, no] = (max(scores)[1], round(max(scores)[0], 9))
    assert got == want and len(want) >= 2 * len(licenses.TEMPLATES)


def test_wrapped_notices_and_licence_files_are_found(spark):
    rng = random.Random(11)
    notices = [(name, text) for name, text in licenses.TEMPLATES if 30 < len(text.split()) < 400]
    texts = []
    for _, text in notices:
        wrapped = "\n".join(f"# {x}" for x in textwrap.wrap(text, 76))
        texts.append(f"{prose(rng, 60)}\n{wrapped}\n\n{prose(rng, 60)}")
    texts.append("Copyright (c) 2020 A. Nobody\n\n" + textwrap.fill(dict(licenses.TEMPLATES)["MIT"], 70))
    found = defaultdict(list)
    for r in licenses.license_notices(documents(spark, texts)).where("n_lines > 1").collect():
        found[r.doc_id].append((r.line_no, r.n_lines, r.license))
    for doc, (name, text) in enumerate(notices):
        assert found[doc] == [(6, len(textwrap.wrap(text, 76)), name)]
    assert {name for _, _, name in found[len(notices)]} == {"MIT"}


# Line dedup


def test_banded_distance_equals_dynamic_program():
    rng = random.Random(2)
    a = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    b = [edited(rng, x, rng.randint(0, 4)) if x and rng.random() < .8 else rng.choice(a) for x in a]
    for edits in (1, 2, 3):
        want = [edit_distance(x, y) <= edits for x, y in zip(a, b)]
        assert lines.within_edits(a, b, edits).tolist() == want


@pytest.mark.parametrize("bucket_rows", [2000, 5])
def test_near_lines_equal_brute_force(spark, bucket_rows):
    rng = random.Random(4)
    made = [prose(rng, rng.randint(6, 20), 99) for _ in range(60)]
    made += [edited(rng, rng.choice(made), rng.randint(1, 3)) for _ in range(150)]
    made += ["the same long beginning of every line here " + f"{i:03d}" for i in range(0, 40, 3)]
    made = [x for x in {x.replace("\n", " ") for x in made} if len(x) >= 30]
    texts = ["\n".join(made[i::7]) for i in range(7)]
    got = {(r.a, r.b) for r in lines.near_lines(documents(spark, texts), bucket_rows=bucket_rows).collect()}
    key = lines.line_key
    want = {tuple(sorted((key(x), key(y)))) for i, x in enumerate(made) for y in made[:i] if edit_distance(x, y) <= 2}
    assert got == want and len(want) > 30


def test_only_the_first_of_like_lines_stays(spark):
    a, b = "This line is long enough to be compared.", "Another line that is long enough as well."
    docs = documents(spark, [f"{a}\nshort\n{b}", f"short\n{a[:-1]}!\nOwn words of the second document here.", f"{a}\n{a}"])
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {0: f"{a}\nshort\n{b}", 1: "Own words of the second document here.", 2: ""}


def test_short_lines_match_exact_copies_only(spark):
    docs = documents(spark, ["Share this\n\nPage 1\nx", "Page 2\n\nShare this\nx", "Share this"])
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {0: "Share this\n\nPage 1\nx", 1: "Page 2\n", 2: ""}
    rows = {r.line: (r.doc_id, r.line_no, r.n_rows, r.n_links) for r in lines.line_classes(docs)[1].collect()}
    assert rows == {lines.line_key(k): v for k, v in {
        "Share this": (0, 0, 3, 0), "Page 1": (0, 2, 1, 0), "x": (0, 3, 2, 0), "Page 2": (1, 0, 1, 0)}.items()}


# SimHash


def test_fingerprint_by_hand():
    text = "One two\tTHREE\x0bfour one two three"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in
              ("one two three", "two three four", "three four one", "four one two", "one two three")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("bucket_rows", [50_000, 20])
def test_simhash_components_equal_brute_force(spark, bucket_rows):
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 2**63, 200).tolist()
    for code in codes[:80]:
        for _ in range(4):
            for bit in rng.integers(0, 63, rng.integers(1, 5)).tolist():
                code ^= 1 << bit
            codes.append(code)
    rows = list(enumerate(codes + codes[:20]))
    got = {r.doc_id: r.component_id for r in
           simhash.link(spark.createDataFrame(rows, "doc_id long, fp long"), bucket_rows=bucket_rows).collect()}
    edges = {(i, j) for i, x in rows for j, y in rows[:i] if (x ^ y).bit_count() <= 3}
    assert got == groups(edges, {i for i, _ in rows})


# Benchmark passages


def test_changed_questions_are_found_and_inconsistent_ones_are_not(spark):
    item = ("a farmer called Anna sells 12 apples to her friend Boris and then buys 12 more apples at "
            "the market from Carla for 30 euros in total")
    same = item.replace("Anna", "Dora").replace("12", "17").replace("30", "99")
    broken = same.replace("buys 17", "buys 18")
    rng = random.Random(6)
    texts = [item, "before this " + same + " and after", broken, prose(rng, 300), None, ""]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, item)], BENCHMARK)
    got = {(r.doc_id, r.item_id): r.n_changed for r in decontaminate.leaks(documents(spark, texts), bench).collect()}
    assert got[0, 7] == 0 and got[1, 7] == 4
    runs = {r.doc_id: r.n_words for r in decontaminate.leaks(documents(spark, texts), bench).collect()}
    assert runs.get(2, 0) < runs[1] and 3 not in runs
    kept = {r.doc_id for r in decontaminate.drop_leaks(documents(spark, texts), bench).collect()}
    assert kept == set(range(6)) - set(runs)


def found_in(item: str, text: str) -> tuple[int, int, int]:
    """Words, changed values and first word of the item's passage in a text."""
    make = decontaminate.Templates()
    return decontaminate.Questions([1], *([x] for x in make(item))).find(*make(text)).get(0, (0, 0, 0))


def test_short_and_unspaced_questions_are_found():
    # The questions are made up for the test.
    short = "What is the capital?"
    for text in (short, "Read this. What is the capital? 42 answers", "One line\nwhat is the capital\nParis"):
        assert found_in(short, text)[:2] == (4, 0)
    for text in ("What is the capital of Peru?", "Tell me what is the capital.", "What is a capital?", ""):
        assert found_in(short, text) == (0, 0, 0)
    unspaced = "一个农夫有十二个苹果他把其中五个给了他的朋友请问他现在还剩下多少个苹果"
    assert found_in(unspaced, "前面的文字。" + unspaced + "？后面的文字")[0] >= len(unspaced) - 1
    assert found_in(unspaced, "今天有人说他把其中五个给了他的朋友然后回家") == (0, 0, 0)


def test_short_questions_equal_brute_force(spark):
    rng = random.Random(16)
    sentences = [" ".join(rng.choices(["red", "old", "sea"], k=rng.randint(1, 6))) for _ in range(400)]
    items = sorted({s for s in sentences[:60] if 2 <= len(s.split()) <= 4})
    texts = [sentences[k:k + 4] for k in range(0, 400, 4)]
    bench = spark.createDataFrame(list(enumerate(items)), BENCHMARK)
    got = {(r.doc_id, r.item_id) for r in
           decontaminate.leaks(documents(spark, [". ".join(t) for t in texts]), bench).collect()}
    assert got == {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if item in t}


def test_copies_full_of_numbers_are_found():
    # The questions are made up for the test.
    item = ("Find the median of the following list of test scores and explain your answer: "
            "71 84 92 65 77 88 93 54 61 79 85 90 68 73 97 82")
    assert found_in(item, "Some words first. " + item + " And more.")[:2] == (30, 0)
    other = " ".join(str(int(x) + 100) if x.isdigit() else x for x in item.split())
    words, changed, _ = found_in(item, other)
    assert words == 28 and changed == 14
    numbers = "Scores " + " ".join(str(n) for n in range(100, 116))
    assert found_in(item, numbers) == (0, 0, 0)
    units = "Anna lives in Rome, Boris in Oslo, Carla in Bonn, Dora in Kyiv, Emil in Bern, Fred in Riga"
    assert found_in(units, "It says: " + units)[0] >= 13


def test_longest_plain_stretch_equals_brute_force():
    rng = random.Random(10)
    for _ in range(300):
        level = np.cumsum([0, *(rng.choice([1, -1]) for _ in range(rng.randint(0, 25)))])
        a, b = decontaminate.mostly_plain(level)
        assert level[b] >= level[a]
        assert b - a == max(j - i for j in range(len(level)) for i in range(j + 1) if level[j] >= level[i])


# Packing


def test_packing_is_an_exact_round_trip(spark):
    rng = random.Random(7)
    texts = [prose(rng, rng.choice([3, 40, 200, 900])) for _ in range(60)] + [None, "", "a <|endoftext|> b", "x  \n\n y"]
    rows = packing.pack_documents(documents(spark, texts), sequence=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    of, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        of[r.doc_id].append((r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    for doc, x in enumerate(ids):
        assert [n for _, n in of[doc]] == packing.cut(len(x), 256) and sum(n for _, n in of[doc]) == len(x)
    for place in places.values():
        place.sort()
        assert [o for o, _ in place] == np.cumsum([0, *(n for _, n in place)])[:-1].tolist()
        assert sum(n for _, n in place) <= 256
    total = sum(map(len, ids))
    assert len(places) <= 1.05 * total / 256 + 2


def test_plan_holds_every_piece_once():
    rng = random.Random(8)
    for room in (50, 1024):
        lengths = {n: rng.randint(0, 900) for n in rng.sample(range(1, room + 1), 40)} | {room: 5}
        held = defaultdict(int)
        for config, count in packing.plan(lengths, room, rounds=60):
            assert sum(n * k for n, k in config) <= room and count > 0
            for n, k in config:
                held[n] += k * count
        assert held == {n: c for n, c in lengths.items() if c}


# Toxicity


def test_unseen_misspellings_are_recognised(spark):
    # The insults are made up for the test, as are the labels.
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(600):
        words = prose(rng, 60, 99).split()
        toxic = i % 3 == 0
        if toxic:
            words[7] = words[30] = rng.choice(["grumblefitz", "wobblenoggin", "snortweasel"])
        texts.append(" ".join(words))
        labels.append((i, 1, int(toxic)))
    known = spark.createDataFrame(labels, LABELS).where("doc_id < 450")
    docs = documents(spark, texts)
    model = toxicity.train(docs, known)
    got = {r.doc_id: r.score for r in toxicity.with_score(docs, model).where("doc_id >= 450").collect()}
    right = [(got[i] >= 0.7) == (i % 3 == 0) for i in got]
    assert sum(right) >= 0.95 * len(right)
    score = model.scorer()
    plain = texts[451]
    assert score(plain + " grumblefitzes wobblenogin") > score(plain)


# Odd rows


def operators(spark):
    bench = spark.createDataFrame([(1, "some words that no document holds at all")], BENCHMARK)
    labels = spark.createDataFrame([(1, 1, 0), (4, 1, 1), (5, 0, None), (None, 1, 1)], LABELS)
    return {
        "licences": licenses.license_notices,
        "line classes": lambda d: lines.line_classes(d)[1],
        "lines": lines.drop_repeated_lines,
        "simhash": lambda d: simhash.link(simhash.fingerprints(d)),
        "near duplicates": simhash.drop_near_duplicates,
        "leaks": lambda d: decontaminate.leaks(d, bench),
        "clean": lambda d: decontaminate.drop_leaks(d, bench),
        "packing": packing.pack_documents,
        "toxicity": lambda d: toxicity.with_score(d, toxicity.train(d, labels)),
        "not toxic": lambda d: toxicity.drop_toxic(d, labels),
    }


def test_odd_rows_and_empty_tables(spark):
    odd = odd_documents(spark)
    counts = {}
    for name, operator in operators(spark).items():
        counts[name] = operator(odd).count()
        assert operator(spark.createDataFrame([], DOCUMENT)).count() == 0, name
    assert counts["lines"] == counts["simhash"] == counts["clean"] == counts["toxicity"] == odd.count()
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    # 0 stands for all texts without words, 4 for its copy; rows without id stay.
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert ids.count(None) == 2 and {0, 3, 4} <= set(ids) and not {1, 2, 5} & set(ids)
    pieces = packing.pack_documents(odd)
    assert pieces.agg(F.countDistinct("doc_id")).first()[0] == 10
