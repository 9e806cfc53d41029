"""Passages, prefixes and periods that texts share, against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from marketlens.llm import jobs, prefix_trie, repeats, winnowing
from marketlens.session import scratch_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = ["a", "B", "c3", "é", "中文", "dd", "É", "F"]


def made_up(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(LETTERS) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hits(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    own, hit, ids = words(text), set(), set()
    for item, passage in items:
        listed = words(passage)
        length = min(10, len(listed))
        windows = {tuple(listed[i : i + length]) for i in range(len(listed) - length + 1)} if length else ()
        for start in range(len(own) - length + 1):
            if tuple(own[start : start + length]) in windows:
                hit |= set(range(start, start + length))
                ids.add(str(item))
    return len(own), len(hit), sorted(ids)


@pytest.mark.parametrize("shortest", [0, 10])
def test_benchmark_passages_are_found_like_by_brute_force(spark, shortest):
    rng = random.Random(3)
    items = [(i, made_up(rng, n)) for i, n in enumerate([*[30] * 20, *range(13)])]
    items = [i for i in items if len(words(i[1])) >= shortest]
    items += [(50, items[0][1]), items[0]]  # one passage in two items, and a repeated row
    docs = [(i, made_up(rng, rng.choice([0, 3, 9, 10, 50, 300]))) for i in range(40)]
    docs += [(100 + i, made_up(rng, 20) + items[i % 20][1] + made_up(rng, 30)) for i in range(30)]
    docs += [docs[5], (6, None), (None, items[3][1]), (7, made_up(rng, 40_000))]
    # ``row``, ``span`` and ``item_id`` clash with names that the operator uses itself.
    table = spark.createDataFrame([(*d, 1, "x", 2) for d in docs], "doc_id long, text string, row int, span string, item_id int")
    listed = spark.createDataFrame([*items, (60, None), (None, items[1][1])], "item_id long, text string")
    found = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in winnowing.contaminated_spans(table, listed).collect()]
    assert sorted(found, key=str) == sorted([(doc, *hits(text, items)) for doc, text in docs], key=str)


def test_empty_tables_have_no_benchmark_passages(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert not winnowing.contaminated_spans(docs.limit(0), items).count()
    assert [tuple(r) for r in winnowing.contaminated_spans(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
    root = scratch_path(spark, "tables")
    docs.write.parquet(f"{root}/documents.parquet")
    items.write.parquet(f"{root}/benchmark.parquet")
    digest = hashlib.sha256(b"1").hexdigest()
    assert [tuple(r) for r in jobs.contaminated_documents(spark, root).collect()] == [(1, 2, 2, 1, digest, True)]


def every_prefix(said: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members[tuple(said[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = members[node[:-1]][0] if node else None
        leaves = sum(not children[n] for n in below)
        rows.append((len(node), convs[0], parent, len(convs), len(children[node]), leaves, saved))
    return sorted(rows, key=str)


@pytest.mark.parametrize("turns_in_a_trie", [1, 1 << 18])
def test_shared_prefixes_match_brute_force(spark, monkeypatch, turns_in_a_trie):
    # Batches of three rows let a task build many tries when each may take only one turn.
    monkeypatch.setattr(prefix_trie, "TURNS", turns_in_a_trie)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = random.Random(8)
    said = {i: [rng.choice([("user", "é"), ("user", ""), ("", "user"), ("bot", "yes")]) for _ in range(rng.randrange(9))] for i in range(150)}
    said |= {i: said[7] for i in range(200, 260)} | {300: [("user", "again")] * 700}
    rows = [(i, place or None, role or None, text or None, 1) for i, turns in said.items() for place, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 1)], "conv_id long, turn int, role string, text string, size int")
    ids = spark.createDataFrame([(i,) for i in [*said, 7, None]], "conv_id long")
    try:
        nodes, ends = prefix_trie.shared_prefixes(turns, ids)
        columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
        assert sorted(map(tuple, nodes.select(columns).collect()), key=str) == every_prefix(said)
        last = {r.node: r.ends_sha256 for r in prefix_trie.id_digests(ends).collect()}
        together = defaultdict(list)
        for r in ends.collect():
            together[r.node].append(r.conv_id)
        assert sorted(i for own in together.values() for i in own) == sorted(said)
        assert last == {n: hashlib.sha256(",".join(map(str, sorted(own))).encode()).hexdigest() for n, own in together.items()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations_share_no_prefixes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    nodes, ends = prefix_trie.shared_prefixes(turns, turns)
    assert not nodes.count() and not ends.count()


def test_digests_of_many_ids_are_made_from_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS", 10)
    ids = [*range(-25, 60, 3), 1000]
    ends = spark.createDataFrame([(b"x", i) for i in reversed(ids)], "node binary, conv_id long")
    assert prefix_trie.id_digests(ends).first().ends_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def all_runs(own: list[bytes]) -> list[repeats.Run]:
    found = {}
    for period in range(1, len(own) // 4 + 1):
        at = 0
        while at + period < len(own):
            start = at
            while at + period < len(own) and own[at] == own[at + period]:
                at += 1
            if at - start + period >= 4 * period:
                found.setdefault((start, at - start + period), repeats.Run(start, at - start + period, period))
            at += 1
    return sorted((r for r in found.values() if r.length >= 6), key=lambda r: (r.start, r.period))


def periodic(rng: random.Random, n: int, kinds: int) -> list[bytes]:
    out: list[int] = []
    while len(out) < n:
        part = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 9, 12, 17, 23]))]
        if rng.random() < 0.3:
            part = part * 3 + [rng.randrange(kinds)]
        out += (part * rng.choice([1, 1, 2, 3, 4, 5, 6, 9]))[: -rng.randrange(1, len(part) + 1)]
    return [str(w).encode() for w in out[:n]]


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        texts = [periodic(rng, rng.choice([0, 1, 5, 6, 7, 30, 100, 300]), rng.choice([1, 2, 3, 10])) for _ in range(3)]
        assert repeats.runs_of_texts(texts) == [all_runs(t) for t in texts]


def test_repeated_runs_of_odd_rows(spark):
    texts = ["a b a b a b\ta b", None, "", " \x0b ", "x " * 60_000, "no\x1cbreak no\x1cbreak", "q " * 5, "a b a b a b\ta b"]
    # ``runs`` and ``collapsed`` clash with names that the operator returns.
    docs = spark.createDataFrame([(i % 7, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, runs int, collapsed int")
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeats.repeated_runs(docs).collect())
    assert found == [
        (0, [(0, 8, 2)], "a b"),
        (0, [(0, 8, 2)], "a b"),
        (1, [], ""),
        (2, [], ""),
        (3, [], ""),
        (4, [(0, 60_000, 1)], "x"),
        (5, [], "no\x1cbreak no\x1cbreak"),
        (6, [], "q q q q q"),
    ]
    assert not repeats.repeated_runs(docs.limit(0)).count()
