"""Ranked search, conversation repair and SimHash groups on small rows made up for the test,
against plain statements of their results. Rows include nulls, empty texts, repeated rows and
columns with clashing names."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from marquee.llm import repair, search, simhash

SCHEMA = "doc_id long, text string, score int, print int, question int, terms int"
CAPITALS = {c: c + 32 for c in range(65, 91)}


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2, 3, 4) for i, t in enumerate(texts)], SCHEMA)


def ranked_by_brute_force(texts, questions, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [Counter(term.findall((t or "").translate(CAPITALS))) for t in texts]
    total, length = sum(map(bool, counts)), sum(c.total() for c in counts)
    having = Counter(word for c in counts for word in c)
    rows = []
    for item_id, text in questions.items():
        scores = Counter()
        for word in term.findall((text or "").translate(CAPITALS)):
            weight = math.floor(1000 * math.log((2 * total + 2) / (2 * having[word] + 1)))
            for doc, c in enumerate(counts):
                if c[word]:
                    damping = 25 + 75 * c.total() * total // length
                    scores[doc] += weight * (1_000_000_000 * c[word] // (1000 * c[word] + 8 * damping))
        best = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:k]
        rows += [(item_id, rank, doc, -s) for rank, (s, doc) in enumerate(best, 1)]
    return sorted(rows)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "RUN", 16)
    rnd = random.Random(1)
    words = ["the", "The", "of", "a", *(f"w{i}" for i in range(60)), "été", "ÉTÉ", "日本", "x-y", "it's"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", " ., ", *(" ".join(rnd.choices(words, weights, k=rnd.choice([1, 5, 40, 200]))) for _ in range(300))]
    texts += texts[5:9] * 3 + ["the " * 5000]
    questions = {1: "the of the w3 été", 2: None, 3: "nowhere else", 4: "THE-w50 w51, w52 x", 5: " ".join(words), 6: "日本"}
    rows = [(i, q, 1) for i, q in questions.items()] + [(1, questions[1], 1)]
    asked = spark.createDataFrame(rows, "item_id long, text string, rank int")
    expected = ranked_by_brute_force(texts, questions, 7)
    for per_pass in (search.QUESTIONS_PER_PASS, 10):
        found = search.search_documents(documents(spark, texts).repartition(3), asked, 7, per_pass)
        assert sorted(map(tuple, found.collect())) == expected
    assert search.search_documents(documents(spark, texts), asked.limit(0)).count() == 0
    assert search.search_documents(documents(spark, texts).limit(0), asked).count() == 0


def repaired_by_brute_force(turns):
    """Tries all edits turn by turn; keeps the cheapest for each role that may stand last."""
    seen, best = set(), {"^": (0, "", ())}
    faults = Counter()
    follows = {"^": "us", "s": "u", "u": "a", "a": "u"}
    name = {"u": "user", "a": "assistant"}

    def inserted(ways):
        for _ in range(3):
            for end, (cost, audit, out) in list(ways.items()):
                for role in follows[end].replace("s", ""):
                    new = cost + 2, audit + "I", (*out, (name[role], ""))
                    ways[role] = min(new, ways.get(role, new))
        return ways

    for role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else \
            None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults[fault] += 1
        ways = {}
        for end, (cost, audit, out) in inserted(best).items():
            new = [(end, (cost + 3, audit + "D", out))]
            if fault in (None, "truncated"):
                cost += fault is not None
                new += [(to, (cost, audit + "K", (*out, (role, text)))) if role[:1] == to else
                        (to, (cost + 2, audit + "R", (*out, (name[to], text))))
                        for to in follows[end] if role[:1] == to or to != "s"]
            for to, way in new:
                ways[to] = min(way, ways.get(to, way))
        best = ways
    best = inserted(best)
    cost, audit, out = min(best[end] for end in "^a" if end in best)
    return [faults[f] for f in repair.FAULTS], cost, audit, list(out)


@pytest.mark.parametrize("block", [3, 64])
def test_repairs_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    rnd = random.Random(2)
    rows = []  # made-up turns with every kind of fault
    for conv_id in range(60):
        for turn in range(rnd.choice([1, 2, 3, 5, 8, 20])):
            role = rnd.choice(["user", "assistant"] * 4 + ["system", "tool", ""])
            rows.append((conv_id, turn, role, rnd.choice(["", " \n", "Yes.", f"t{turn}", f"Well {turn}!", f"So {turn}? "])))
    odd = [(100, None, "user", "Hi."), (100, 1, None, "x."), (100, 1, "assistant", None), (None, 1, "user", "Hm?")]
    df = spark.createDataFrame([(*row, 1) for row in rows + odd], "conv_id long, turn int, role string, text string, place int")
    report, repaired = repair.repair_conversations(df.repartition(5))
    turns, after = defaultdict(list), defaultdict(list)
    for conv_id, _, role, text in sorted(rows + odd, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0,
                                                                    r[2] or "", r[3] or "")):
        turns[conv_id].append((role or "", text or ""))
    for r in repaired.orderBy("conv_id", "place").collect():
        after[r.conv_id].append((r.role, r.text))
    found = {r.conv_id: r for r in report.collect()}
    assert found.keys() == turns.keys()
    for conv_id, said in turns.items():
        r, initials = found[conv_id], [role[:1] for role, _ in said]
        assert ([r.blank, r.duplicate, r.truncated], r.cost, r.audit, after[conv_id]) == repaired_by_brute_force(said)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_sound_conversations_stay(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    report, repaired = repair.repair_conversations(df)
    assert [(r.cost, r.audit) for r in report.collect()] == [(0, "KKK")]
    assert [tuple(r)[2:] for r in repaired.orderBy("place").collect()] == [t[2:] for t in turns]
    assert all(table.count() == 0 for table in repair.repair_conversations(df.limit(0)))


def plain_fingerprint(text):
    words = (text or "").translate(CAPITALS).encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), seed=42)
              for i in range(max(len(words) - 3, 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, monkeypatch):
    rnd = random.Random(3)
    texts = [None, "", "\n", "One", "ONE", "one two", "É é"]
    for _ in range(12):
        words = [f"w{rnd.randrange(3000)}" for _ in range(rnd.choice([30, 300, 2000]))]
        for _ in range(rnd.randrange(1, 8)):
            copy = list(words)
            for _ in range(rnd.randrange(6)):
                copy[rnd.randrange(len(copy))] = f"n{rnd.random()}"
            texts.append(rnd.choice([" ", "\n"]).join(copy))
    prints = [plain_fingerprint(text) for text in texts]
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    assert len(set(component)) < len(texts) - 10
    for block in (simhash.BLOCK, 2):
        monkeypatch.setattr(simhash, "BLOCK", block)
        found = {r.doc_id: (r.print % 2 ** 64, r.component_id) for r in simhash.simhash_groups(documents(spark, texts)).collect()}
        assert found == {i: (prints[i], component[i]) for i in range(len(texts))}
    nobody = documents(spark, texts).withColumn("doc_id", spark.range(1).selectExpr("CAST(NULL AS bigint)").scalar())
    assert {r.component_id for r in simhash.simhash_groups(nobody).collect()} == {None}
    assert simhash.simhash_groups(documents(spark, texts).limit(0)).count() == 0


def test_no_near_pair_is_missed_at_any_size():
    rnd = random.Random(4)
    for count in (10, 10 ** 7, 10 ** 10, 10 ** 12):
        masks = simhash.equal_parts(count, 4)
        for _ in range(300):
            apart = sum(1 << bit for bit in rnd.sample(range(64), 4))
            assert any(not apart & mask for mask in masks)


def test_pivots_discard_no_near_pair():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2 ** 64, 300, np.uint64)
    near = prints[:100] ^ np.uint64(0b1001) ^ (np.uint64(1) << rng.integers(10, 64, 100, np.uint64))
    links = simhash.near_links(np.concatenate([prints, near]), 4)
    assert sorted((min(a, b), max(a, b)) for a, b in links) == [(i, i + 300) for i in range(100)]
