"""Periodic runs, fingerprint neighbours and conversation tries against plain Python, on small invented tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from lakeward.llm import conversation_trie, periodic_runs, simhash

SCHEMA = "doc_id long, text string, runs string, bits int, entry string"  # the last three clash with operators' own names
ODD = [None, "", " \n\t ", "a", "É é 中文 😀", "x" * 50_000, "1 " * 5_000, "it's  done \n\n\n now ", "a\x1cb \x85c\xa0d", "A b", "a B"]


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "r", 1, "k") for i, t in zip(ids, texts, strict=True)], SCHEMA)


def plain_runs(words, least, periods):
    """Every stretch by trying all periods, shortest first."""
    found = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, periods * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize(("least", "periods"), [(24, 3), (6, 2), (1, 4)])
def test_runs_equal_those_of_all_periods_tried_in_turn(least, periods):
    rng = random.Random(least)
    for _ in range(400):
        words = []
        for _ in range(rng.randint(1, 9)):
            words += [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 12))] * rng.choice([1, 1, 3, 4, 9])
            words += words[-rng.randint(1, 40) :] if rng.random() < 0.3 else []
        words = words[: len(words) - rng.randint(0, 5)]
        assert periodic_runs.find_runs(np.array(words, np.int64), least, periods) == plain_runs(words, least, periods)


def test_texts_collapse_to_the_first_period_of_their_runs(spark):
    texts = [*ODD, "so we go\n" * 12 + "home", "go " * 30 + "so we go " * 9, "one two three " * 7 + "one two", "again", "again"]
    docs = table(spark, texts, [*range(len(texts) - 2), None, None])
    found = periodic_runs.find_periodic_runs(docs).collect()
    assert len(found) == len(texts)
    by_id = {r.doc_id: r for r in found}
    for i, text in enumerate(texts[:-2]):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = plain_runs(words, 24, 3)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in by_id[i].runs] == runs
        assert by_id[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert by_id[len(ODD)].collapsed == "so we go home"
    digest = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    most = digest[len(ODD) + 1]
    assert (most.n_runs, most.start, most.length, most.period, most.exponent_milli) == (2, 0, 30, 1, 30_000)
    assert digest[0].runs_sha256 == digest[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert digest[0].n_runs == 0 and digest[0].period is None
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0


def plain_fingerprint(text):
    for space in "\n\t\r\x0b\x0c":
        text = text.replace(space, " ")
    words = [w for w in text.translate({c: c + 32 for c in range(65, 91)}).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(spark):
    rng = random.Random(3)
    texts = [*ODD, *[" ".join(rng.choice(["to", "Be", "or", "not"]) for _ in range(rng.randint(1, 60))) for _ in range(50)]]
    found = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert found[i].fingerprint == f"{plain_fingerprint(text or ''):016x}"
    assert [found[i].component_id for i in (0, 1, 2)] == [0, 0, 0]  # texts without words are alike
    assert found[9].component_id == found[10].component_id == 9
    assert simhash.near_duplicates(table(spark, [])).count() == 0
    assert simhash.near_duplicates(table(spark, ["same", "same"], [None, None])).count() == 2


@pytest.mark.parametrize("entry", [2_000, 3])
def test_fingerprints_in_reach_form_one_component(spark, monkeypatch, entry):
    """Also when nearly every table entry is too full to be compared in one piece."""
    monkeypatch.setattr(simhash, "ENTRY", entry)
    rng = random.Random(5)
    known = {0, 2**64 - 1}
    for _ in range(12):
        one = rng.getrandbits(64)
        for _ in range(25):
            known.add(one)
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 5])):
                one ^= 1 << bit
    bits = sorted(known)
    component = list(range(len(bits)))
    for i, a in enumerate(bits):
        for j in range(i):
            if (a ^ bits[j]).bit_count() <= 3 and component[i] != component[j]:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    found = simhash.linked_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits long"))
    of = {r.node: r.component for r in found.collect()}
    groups, expected = defaultdict(set), defaultdict(set)
    for i, b in enumerate(signed):
        groups[of.get(b, b)].add(b)
        expected[component[i]].add(b)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = []
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n[: len(node) + 1] for n in below if n != node}
        leaves = [n for n in below if not any(m[: len(n)] == n and m != n for m in below)]
        ends = sorted(c for c in held if len(conversations[c]) == len(node))
        out.append((
            min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("limit", [2_000, 1, 4])
def test_trie_has_every_beginning(spark, limit):
    """Invented chat turns, some of them null, out of order or repeated."""
    rng = random.Random(limit)
    rows, talks = [], {}
    for conv_id in rng.sample(range(1_000), 120):
        said = [(rng.choice(["user", "bot", None]), rng.choice(["hi", "é 😀", "", None])) for _ in range(rng.choice([1, 2, 3, 6]))]
        said = [("user", "hi"), ("bot", "hello"), ("user", "why?")][: rng.randint(0, 3)] + said
        numbers = [None, *range(3, 2 + len(said))]
        talks[conv_id] = [(role or "", text or "") for role, text in said]
        rows += [(conv_id, n, *turn, 1) for n, turn in zip(numbers, said, strict=True)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "lost", 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    talks[5_000] = []
    sequences = conversation_trie.turn_sequences(turns)
    sequences = sequences.unionByName(spark.createDataFrame([(5_000, [])], "conv_id long, turns array<string>"))
    found = conversation_trie.shared_beginnings(sequences, limit)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(talks)


def test_trie_of_silent_or_no_conversations(spark):
    silent = spark.createDataFrame([(7, []), (3, [])], "conv_id long, turns array<string>")
    ends = hashlib.sha256(b"3,7").hexdigest()
    assert [tuple(r) for r in conversation_trie.shared_beginnings(silent).collect()] == [(3, 0, None, 2, 0, 1, 0, ends)]
    assert conversation_trie.shared_beginnings(silent.limit(0)).count() == 0
