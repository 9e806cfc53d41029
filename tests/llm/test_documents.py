"""Operators on documents, against plain readings of their rules.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import bpe, exact_index, jobs, mixing, ngram_join, slot_table, token_files, toxicity, transducer
from marketlens.session import scratch_path

#: ``row``, ``size`` and ``kept`` clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, row int, size string, kept boolean"


def words(seed: int, n: int) -> list[str]:
    return ["".join(random.Random(seed * 1000 + i).choices("abcdefgh", k=5)) for i in range(n)]


BASE = words(1, 200)
TEXTS = [
    " ".join(BASE),
    " ".join(BASE),
    " ".join(["changed", *BASE[1:]]),
    " ".join(words(2, 60)),
    None,
    "",
    "one two",
    "One, two!",
    " ".join(words(3, 9000)),
    "it's  <|endoftext|> \nété 中文",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else f"s{i % 2}", 1, "x", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(docs, empty):
    found = {r.doc_id: r for r in exact_index.duplicate_groups(docs, capacity=2).collect()}
    assert {i: r.keep_id for i, r in found.items()} == {0: 1, 1: 1, 4: 5, 5: 5} | {i: i for i in (2, 3, 6, 7, 8, 9)}
    assert all(r.text_sha256 == hashlib.sha256((TEXTS[i] or "").encode()).hexdigest() for i, r in found.items())
    kept = exact_index.distinct_documents(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5, 6, 7, 8, 9]
    assert not exact_index.duplicate_groups(empty).count()


@pytest.mark.parametrize("keys", [1, 5, 1 << 40])
def test_exact_copies_match_brute_force_when_keys_collide(spark, monkeypatch, keys):
    # Few keys let different texts share one, and spread over the leading bits they fill many buckets.
    monkeypatch.setattr(exact_index, "text_key", lambda text: F.pmod(F.xxhash64(text), F.lit(keys)) * ((1 << 62) // keys))
    rng = random.Random(2)
    rows = [(rng.choice([None, i]), rng.choice([None, "", "a", "b", f"t{i % 40}", f"t{i % 7}"]), i) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, key long")
    groups = {}
    for doc, text, _ in rows:
        groups.setdefault(text or "", []).append(doc)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = [(doc, keep[text or ""], len(groups[text or ""]), doc == keep[text or ""]) for doc, text, _ in rows]
    found = exact_index.duplicate_groups(table, capacity=3)
    columns = ["doc_id", "keep_id", "group_size", "kept"]
    assert sorted(map(tuple, found.select(columns).collect()), key=str) == sorted(expected, key=str)
    kept = exact_index.distinct_documents(table, capacity=3).collect()
    assert sorted((r.text or "", str(r.doc_id)) for r in kept) == sorted((t, str(i)) for t, i in keep.items())
    index = exact_index.build_index(table, capacity=3)
    assert index.slots.agg(F.max("chain")).first()[0] == (len(groups) if keys == 1 else 1 if keys > 5 else pytest.approx(10, abs=8))


def test_near_copies(docs, empty):
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {0: (0, 2), 1: (0, 2), 2: (0, 2), 6: (6, 1), 7: (6, 1)} | {i: (i, 0) for i in (3, 4, 5, 8, 9)}
    assert sorted(r.doc_id for r in ngram_join.one_of_each_group(docs).collect()) == [0, 3, 4, 5, 6, 8, 9]
    assert not ngram_join.similar_documents(empty).count()


def test_near_copies_in_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 7)
    rng = random.Random(4)
    texts = [" ".join(w if rng.random() > 0.02 else f"x{i}" for w in BASE[:120]) for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(ngram_join.Shingler(5).shingles(t).tolist()) for t in texts]
    links = [sum(a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets]
    found = {r.doc_id: r.n_links for r in ngram_join.similar_documents(rows, recall=0.999999).collect()}
    assert [found[i] for i in range(60)] == links


def test_mix_follows_weights_and_caps(spark, docs, empty):
    rows = [(i, "w " * 10, s) for s, n in (("a", 50), ("b", 400), ("c", 400)) for i in range(n)]
    plan = mixing.mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    targets = {r.source: r.target for r in plan.select("row.source", "target").distinct().collect()}
    # The budget is 12,750 words; "a" stops at 1,000 and the rest is shared 1 to 2, where "c" stops at 8,000.
    assert targets == pytest.approx({"a": 1000, "b": 3916.6667, "c": 7833.3333})
    taken = plan.groupBy("row.source").agg(F.sum(F.col("size") * F.col("copies")).alias("n")).collect()
    assert all(abs(r.n - targets[r.source]) < 0.15 * targets[r.source] for r in taken)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert not mixing.mixed_documents(empty).count()


def test_slots_are_even_and_few_keys_move(docs):
    names = [f"s{i}" for i in range(10)]
    before, after = slot_table.fill_slots(names), slot_table.fill_slots(names[:-1])
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    assert np.mean([a != b for a, b in zip(before, after) if a != 9]) < 0.1
    assert slot_table.place(docs, "doc_id", names).count() == len(TEXTS)


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_packed_ids_unpack(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype(np.uint32)
    assert (token_files.unpack(token_files.pack(ids, bits), bits)[:1003] == ids).all()


def test_token_files_hold_the_librarys_ids(spark, docs, empty):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    folder, start, expected = scratch_path(spark, "tokens"), 0, []
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    files = token_files.write_token_files(docs, folder, tokenizer("byte_bpe_50k.json"))
    assert sorted(map(tuple, token_files.read_token_files(files, folder).collect())) == expected
    folder = scratch_path(spark, "tokens")
    assert not token_files.read_token_files(token_files.write_token_files(empty, folder, tokenizer("byte_bpe_50k.json")), folder).count()


def test_transducer_knows_its_words_only():
    listed = {w.encode(): [i, i + 1] for i, w in enumerate(["a", "ab", "cab", "", "é"])}
    table = transducer.Transducer(transducer.compile_words(listed))
    assert [table.output(n) for n in table.numbers(list(listed))] == list(listed.values())
    assert (table.numbers([b"b", b"abc", b"c"]) == -1).all()


def test_words_are_encoded_and_decoded_like_the_library(spark, docs, empty):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = {r.doc_id: r for r in bpe.encode_and_decode(docs, tokenizer("word_bpe_49k.json"), lexicon_words=50).collect()}
    root = scratch_path(spark, "tables")
    docs.write.parquet(f"{root}/documents.parquet")
    digests = {r.doc_id: r for r in jobs.encode_words(spark, root).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (found[i].n_tokens, found[i].token_ids, found[i].decoded) == (len(ids), ids, decoded)
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert not bpe.encode_and_decode(empty, tokenizer("word_bpe_49k.json")).count()


def test_rare_words_of_a_batch_are_merged_together():
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.WordBpe(file.read())
    passes, ranks = [], encoder.ranks
    encoder.ranks = lambda left, right: passes.append(len(left)) or ranks(left, right)
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("aabestinéß中", k=rng.randint(1, 12))) for _ in range(2000))
    [(ids, decoded)] = encoder.encode([text])
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    expected = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, np.int32).tolist() == expected
    assert decoded == library.decode(expected, skip_special_tokens=False)
    assert len(passes) <= 2 * max(len(word.encode()) for word in text.split())


def test_pipeline_ends_with_token_ids(spark, docs):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = {r.doc_id: r.token_ids for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert found == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_toxic_texts_are_told_on_held_out_rows(spark, docs):
    rng = random.Random(7)
    plain, insults = words(5, 300), ["blorg", "snerk", "quazz"]
    texts = [[*rng.choices(plain, k=80), *(rng.choices(insults, k=3) if i % 4 == 0 else [])] for i in range(600)]
    rows = spark.createDataFrame([(i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = rows.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    held_out = toxicity.score_documents(rows, labels).where("held_out").select("row.doc_id", "predicted").collect()
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held_out]) > 0.97
    unlabelled = toxicity.score_documents(docs, labels.limit(0)).collect()
    assert len(unlabelled) == len(TEXTS) and {r.score for r in unlabelled} == {0.0}


@pytest.mark.parametrize("toxic_rows", [1, 4, 9])
def test_few_labels_of_one_class_give_usable_scores(spark, toxic_rows):
    texts = [f"plain words {i}" if i >= toxic_rows else "blorg snerk" for i in range(10)]
    ids = [i for i in range(100) if zlib.crc32(str(i).encode()) % 5][:10]  # none is held out
    rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(n < toxic_rows)) for n, i in enumerate(ids)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(rows, labels).select("row.doc_id", "score").collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in ids[:toxic_rows]) > max(scores[i] for i in ids[toxic_rows:])


def test_calibration_counts_the_rows_that_a_text_stands_for():
    class Fixed:
        def evaluate(self, texts):
            return np.array([float(t) for t in texts]), np.zeros(len(texts), int)

    # Two clean texts above one toxic text: if each clean one stands for many, the threshold rises above them.
    texts, labels = ["0", "1", "2", "3", "9"], np.array([0, 1, 0, 0, 1])
    assert toxicity.calibrate(Fixed(), texts, labels, np.where(labels, 5.0, 1.0))[0] < 1
    assert toxicity.calibrate(Fixed(), texts, labels, np.where(labels, 1.0, 5.0))[0] > 3


def test_all_stages_of_the_pipeline(spark):
    rng = random.Random(9)
    plain, insults = words(6, 400), ["blorg", "snerk", "quazz"]
    texts = [rng.choices(plain, k=60) for _ in range(400)]
    toxic = [i % 5 == 2 for i in range(400)]
    texts = [t + insults * 2 if bad else t for t, bad in zip(texts, toxic)]
    texts[10] = texts[11] = texts[13]  # exact copies
    texts[20] = ["changed", *texts[21][1:]]  # a near copy
    rows = [(i, " ".join(t), "en", f"s{i % 3}", 1) for i, t in enumerate(texts)]
    root = scratch_path(spark, "tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int")
    labels.write.parquet(f"{root}/labels.parquet")
    found = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, root).collect()}
    assert not any(toxic[i] for i in found) and not {10, 11, 21} & set(found)
    # Sources are mixed up to 2 times their size, so each clean document stays at least once in one of them.
    assert len(found) > 150
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    assert all(ids == library.encode(" ".join(texts[i]), add_special_tokens=False).ids for i, ids in found.items())
