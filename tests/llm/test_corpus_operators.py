"""Corpus operators against plain Python, exact round trips and libraries, on small invented tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeward.llm import (
    byte_bpe,
    components as components_of_links,
    decontamination,
    exact_dedup,
    line_dedup,
    personal_data,
    secret_scan,
    sharding,
    token_files,
    toxicity,
)
from lakeward.llm.components import connected_components

SCHEMA = "doc_id long, text string, row string, hash int, key string"  # the last three clash with operators' own names
ODD = [None, "", " \n\t ", "a", "É é 中文 😀", "x" * 50_000, "1 " * 5_000, "it's  done \n\n\n now ", "a\x1cb \x85c"]


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "r", 1, "k") for i, t in zip(ids, texts, strict=True)], SCHEMA)


def prose(rng, words):
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


VOCABULARY = [a + b + c for a in "bdfgklmnprst" for b in ("a", "en", "or", "ui") for c in ("", "st", "ly", "nd")]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row, a repeated id and a row without id."""
    return table(spark, [*ODD, "again", "again", "other", "lost"], [*range(len(ODD)), 50, 50, 50, None])


def test_rendezvous_shards_only_give_to_the_new_one(spark):
    key = F.col("id")
    docs = spark.range(20_000).select(
        "id", sharding.shard_of(key, [1.0] * 8).alias("shard"),
        sharding.shard_of(key, [1.0] * 9).alias("grown"), sharding.shard_of(key, [3.0, 1.0]).alias("weighted"),
    )
    rows = sharding.with_slots(docs).collect()
    assert all(r.grown in (r.shard, 8) for r in rows)
    assert 0.23 < np.mean([r.weighted == 1 for r in rows]) < 0.27
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.15 * 20_000 / 8


def test_exact_duplicates_keep_the_longest_then_first(spark):
    texts = ["a b", "ab", "a  b", "a\nb c", " a \t b", "x", None, ""]
    got = {r.doc_id: r for r in exact_dedup.mark_duplicates(table(spark, texts)).collect()}
    assert [got[i].keep_id for i in range(8)] == [4, 4, 4, 3, 4, 5, 6, 6]
    assert [got[i].group_size for i in range(8)] == [4, 4, 4, 1, 4, 1, 2, 2]
    assert got[0].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    assert {r.doc_id for r in exact_dedup.drop_duplicates(table(spark, texts)).collect()} == {3, 4, 5, 6}


def test_byte_bpe_equals_tiktoken(spark):
    import base64

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [*(t or "" for t in ODD), "aaaaaaa abababab", " leading", "trailing  ", prose(random.Random(1), 500)]
    rows = byte_bpe.encode_documents(table(spark, texts), path).collect()
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert row.decoded == texts[row.doc_id].encode()


def test_token_files_give_back_what_the_tokenizer_gave(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [t or "" for t in ODD] + [prose(random.Random(i), 200) for i in range(20)]
    token_files.write_token_files(table(spark, texts), scratch + "/ids", path, end_id=2)
    rows = sorted(token_files.read_token_files(spark, scratch + "/ids").collect())
    sums = {r.doc_id: r.ids_crc32 for r in token_files.read_token_files(spark, scratch + "/ids", digests=True).collect()}
    library, start = token_files.word_encoder(path).tokenizer, 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        assert sums[row.doc_id] == zlib.crc32(row.ids)
        start += len(ids)


def test_grammar_gives_random_access():
    rng = np.random.default_rng(2)
    for size in (0, 1, 2, 50, 3000):
        ids = rng.integers(0, 4, size).astype(np.uint32)
        short, rules = token_files.compress(ids)
        first = 1 << 16
        assert (token_files.expand(short, first, rules) == ids).all() and (size < 3000 or len(short) < size // 2)
        shard = {"ids": short.astype("<u4").tobytes(), "rules": rules.tobytes(), "first_rule": first,
                 "rule_lengths": token_files.expansion_lengths(first, rules).tobytes()}
        for a, b in ((0, size), (size // 3, size // 2)):
            assert (token_files.read_span(shard, a, b) == ids[a:b]).all()


def components(texts):
    """The same links by comparing every pair that shares a shingle."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= 80 * (len(a) + len(sets[j]) - shared):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_components_of_any_graph_and_no_rounds_for_finished_ones(spark, monkeypatch):
    rng = random.Random(8)
    links = [(rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(140)] + [(i, i + 1) for i in range(200, 260)]
    root = {n: n for link in links if link[0] != link[1] for n in link}
    for a, b in links:
        if a != b:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {n: new if r == old else r for n, r in root.items()}
    found = connected_components(spark.createDataFrame(links, "node long, hub long")).collect()
    assert sorted(map(tuple, found)) == sorted(root.items())

    def no_round(df):
        raise AssertionError("every node leads to its smallest one already")

    monkeypatch.setattr(components_of_links, "stored", no_round)
    stars = connected_components(spark.createDataFrame([(3, 1), (1, 4), (9, 7)], "node long, hub long")).collect()
    assert sorted(map(tuple, stars)) == [(1, 1), (3, 1), (4, 1), (7, 7), (9, 7)]


def test_repeated_passages_go_from_all_but_the_first(spark):
    rng = random.Random(6)
    passage = [prose(rng, 12) for _ in range(40)]
    long_line = prose(rng, 60)
    own = [[prose(rng, 8) for _ in range(6)] for _ in range(4)]
    texts = ["\n".join(o[:3] + passage + o[3:]) for o in own[:3]] + ["\n".join([*own[3], long_line]), long_line + "\nend"]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert [got[i].text == texts[i] for i in (0, 3)] == [True, True] and got[4].text == "end"
    for i in (1, 2):
        assert got[i].text == "\n".join(own[i]) and got[i].removed_lines == 40


def test_short_passages_go_whole_whatever_stands_around_them(spark):
    rng = random.Random(7)
    passages = [[prose(rng, n) for n in rng.choice([(12,) * 5, (49, 1), (3, 45, 2, 9), (1,) * 50])] for _ in range(30)]
    first = [[prose(rng, 8), *p, prose(rng, 8)] for p in passages]
    own = [[prose(rng, 8), prose(rng, 8)] for _ in passages]
    texts = ["\n".join(t) for t in first] + ["\n".join([o[0], *p, "", o[1]]) for o, p in zip(own, passages, strict=True)]
    few = "\n".join(prose(rng, 7) for _ in range(7))  # 49 words
    texts += [few, few, "\n\n" + texts[0] + "\n\n", "\n".join(["one two three four five"] * 25)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert [got[i] for i in range(30)] == texts[:30]
    assert [got[i] for i in range(30, 60)] == ["\n".join(o) for o in own]
    assert (got[60], got[61], got[62]) == (few, few, "")
    assert got[63] == "\n".join(["one two three four five"] * 10)  # the passage itself stays whole


def without_repeats(texts):
    """The same by comparing every run of lines of at least 50 words with all those before it."""
    first, left = {}, []
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        gone = set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(line.rstrip() for line in lines[i:j])
                if sum(len(line.split()) for line in run) >= 50:
                    other, at = first.setdefault(run, (doc, i))
                    if other != doc or at + len(run) <= i:
                        gone.update(range(i, j))
        left.append((len(gone), "\n".join(line for k, line in enumerate(lines) if k not in gone)))
    return left


def test_repeated_lines_equal_those_of_comparing_all_runs(spark):
    rng = random.Random(14)
    pool = [prose(rng, rng.choice((1, 2, 9, 24, 25, 26, 49, 50, 70))) for _ in range(40)]
    passages = [[rng.choice(pool) for _ in range(rng.randint(2, 9))] for _ in range(12)]
    texts = []
    for _ in range(150):
        lines = []
        for _ in range(rng.randint(1, 5)):
            start, end = sorted(rng.sample(range(10), 2))
            lines += rng.choice(passages)[start:end] + [rng.choice(pool) if rng.random() < 0.3 else prose(rng, rng.randint(1, 30))]
        texts.append("\n".join(line + rng.choice(("", "", " \t")) for line in lines))
    got = {r.doc_id: (r.removed_lines, r.text) for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    want = without_repeats(texts)
    assert [got[i] for i in range(len(texts))] == want and sum(n > 0 for n, _ in want) > 50


def test_boundaries_stay_when_lines_are_put_in_before(spark):
    rng = random.Random(15)
    lines = [prose(rng, rng.randint(3, 30)) for _ in range(200)]
    docs = table(spark, ["\n".join(lines), "\n".join([prose(rng, 7), *lines])])
    rows = docs.select("doc_id", F.inline(line_dedup.chunks(F.col("text")))).select("doc_id", "boundary", "at").distinct().collect()
    old, new = ({(r.boundary, r["at"] - doc) for r in rows if r.doc_id == doc} for doc in (0, 1))
    assert old <= new and len(new - old) <= 2 and len(old) < 150


def test_pipeline_keeps_one_of_each_group_and_no_fragments(spark, scratch):
    rng = random.Random(10)
    texts = []
    for i in range(12):
        lines = [prose(rng, 30) for _ in range(10)]
        changed = [*lines[:4], lines[4].replace(" ", " changed ", 1), *lines[5:]]
        texts += ["\n".join(lines), "\n".join(lines if i % 2 else changed)]
    added = [prose(rng, 30) for _ in range(2)]  # stands first in a near copy, which goes
    texts += ["\n".join([texts[0], *added]), "\n".join([prose(rng, 90), *added])]
    docs = table(spark, texts)
    for name, stage in corpus_pipeline.STAGES:
        if name in ("line_dedup", "near_copies"):
            docs = stage(spark, docs, scratch)
    assert {r.doc_id: r.text for r in docs.collect()} == {i: texts[i] for i in (*range(0, 24, 2), 25)}


def test_benchmark_passages_are_found_despite_changed_words(spark):
    rng = random.Random(8)
    items = [prose(rng, 30) for _ in range(5)]
    texts = []
    for item in items:
        words = item.upper().split()
        for i in range(4, 30, 7):
            words[i] = "changed"
        texts.append(f"{prose(rng, 50)} {', '.join(words)} {prose(rng, 50)}")
    docs = table(spark, texts + [prose(rng, 200) for _ in range(20)])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(5)]
    assert decontamination.remove_contaminated(docs, benchmark).count() == 20


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(9)
    bad = ["grumblor", "snarkfit", "blargon"]  # made-up insults
    marks = [int(rng.random() < 0.3) for _ in range(600)]
    texts = [" ".join([prose(rng, 40), *(rng.sample(bad, 2) if m else []), prose(rng, 40)]) for m in marks]
    labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int")
    rows = [r for r in toxicity.score_toxicity(table(spark, texts), labels).collect() if r.held_out]
    assert len(rows) > 80 and np.mean([r.predicted == marks[r.doc_id] for r in rows]) > 0.97
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert all(r.evidence for r in rows)  # texts without an insult have nearest examples, too


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(3)
    terms = np.arange(1, 40, dtype=np.uint64)
    texts = [rng.choice(terms, rng.integers(0, 12)) for _ in range(400)]
    examples = toxicity.Examples.index(terms, np.ones(len(terms)), list(range(400)), np.zeros(400), texts)
    dense = np.zeros((400, len(terms)))
    for i, words in enumerate(texts):
        found, weights = examples.vector(words)
        dense[i, found] = weights
    for i in range(0, 400, 23):
        _, cosines = examples.nearest(texts[i])
        best = np.sort(dense @ dense[i])[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(cosines, best[best > 0][: len(cosines)]) and len(cosines) == (best > 0).sum()


# Made-up identifiers and keys.
PRIVATE = {
    "email:0:6,email:10:17": "a@b.co, é x.y@z.w", "ip:2:12": "é 10.1.2.255 256.1.1.1",
    "card:0:19": "4111 1111 1111 1111, 4111111111111112", "phone:1:18": "(+1 (017) 555-7713) +1 23",
}


def test_personal_data_rules(spark):
    rows = personal_data.find_personal_data(table(spark, list(PRIVATE.values()))).collect()
    got = {r.doc_id: r for r in rows}
    for i, spans in enumerate(PRIVATE):
        assert got[i].spans == spans and got[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_personal_data_learns_contexts(spark):
    rng = random.Random(11)
    texts = [f"{prose(rng, 5)} customer 192.168.{i}.7 called {prose(rng, 5)}" for i in range(60)]
    texts.append(f"{prose(rng, 5)} customer QX-77123-B called {prose(rng, 5)}")  # no rule knows this number
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    start = texts[60].index("QX")
    assert got[60] == f"context:{start}:{start + 10}"


def test_one_telling_neighbour_suffices(spark):
    rng = random.Random(13)
    texts = [f"{prose(rng, 5)} customer 192.168.{i}.7 {prose(rng, 5)}" for i in range(60)]
    texts += [f"{prose(rng, 5)} number {i}00{i} and {prose(rng, 5)}" for i in range(10, 30)]  # plain numbers
    # Made-up identifiers that no rule knows, before a rare word, before several, and before an ordinary one.
    texts += [f"{prose(rng, 5)} customer {x} {prose(rng, 5)}" for x in ("QX-77123-B rarely", "QX-5512-C once", "QX-5512-C twice", "QX-90210-D and")]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert all(got[i].startswith("context:") for i in range(80, 84))
    assert not any(got[i] for i in range(60, 80))


def test_secrets_by_rules_and_by_the_network(spark):
    rng = random.Random(12)

    def key(letters="0123456789abcdef"):
        return "".join(rng.choice(letters) for _ in range(40))

    texts = [f'{prose(rng, 20)} token = "{key()}" {prose(rng, 20)} plentifullylongword' for _ in range(300)]
    texts += [prose(rng, 30) + " plentifullylongword 1234567890123" for _ in range(300)]
    texts.append(f"{prose(rng, 20)} {key('0123456789ABCDEF')} {prose(rng, 20)}")  # no rule knows capitals
    got = {r.doc_id: r for r in secret_scan.scan_secrets(table(spark, texts)).collect()}
    assert all((got[i].n_assign, got[i].n_hex) == (1, 1) for i in range(300))
    kinds = Counter(s.split(":")[0] for i in range(300, 600) for s in got[i].spans.split(",") if s)
    assert not kinds and got[600].spans.startswith("learned:")


def test_the_network_learns_from_every_text(spark):
    rng = random.Random(14)
    # Made-up keys.
    texts = [f'{prose(rng, 3)} token = "{rng.getrandbits(160):040x}" plentifullylongword' for _ in range(2100)]
    docs = table(spark, texts).select("text", F.xxhash64("text").alias("order"))
    last = docs.agg(F.max("order")).first()[0]
    whole, less = (secret_scan.learn(d) for d in (docs, docs.filter(F.col("order") < last)))
    assert whole.threshold < 1 and not np.array_equal(whole.filters, less.filters)
