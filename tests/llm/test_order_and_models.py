"""Packing, mixing, vector search and the trained scanners on small rows made up for these tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loyalspark.llm import queries
from loyalspark.llm.license_scan import fit_license_model, license_notices
from loyalspark.llm.mixing import block_slots, mix_sources
from loyalspark.llm.packing import byte_tokenizer, encode, pack_documents, plan_sequences
from loyalspark.llm.toxicity import fit_toxicity
from loyalspark.llm.vector_search import candidates, nearest, rotation
from loyalspark.llm.vector_search import encode as encode_vectors


def test_encoder_gives_the_tokenizers_ids():
    path, rng = queries.tokenizer_path(), random.Random(0)
    fast, plain = byte_tokenizer(path), Tokenizer.from_file(path)
    for _ in range(3000):
        text = "".join(rng.choice("ab 1é\n\t\r\x0b\x1c\x85\xa0 ​'sdll.,!😀中٣ß_-\x00") for _ in range(rng.randint(1, 12)))
        for text in (text, f"{text}<|endoftext|>{text}", f"<|endoftext|><|endoftext|> {text} <|endoftext"):
            assert fast.encode(text, allowed_special="all") == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("part", [" ", "\n", "a", "\u00a0 "])
def test_very_long_runs_are_encoded(part):
    path, text = queries.tokenizer_path(), "start" + part * (1_000_000 // len(part)) + "end"
    assert encode(path, text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing_is_an_exact_round_trip(spark):
    path, rng = queries.tokenizer_path(), random.Random(1)
    rows = [(0, None), (1, ""), (2, "x" * 9000), (80, "one <|endoftext|> two")] + [(i, "some words " * rng.randint(1, 900)) for i in range(3, 80)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int").repartition(3)
    plain, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, path, keep_ids=True).collect():
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        parts = sorted(pieces[i], key=lambda r: r.piece)
        assert b"".join(r.ids for r in parts) == np.array(ids, "<u4").tobytes() and len(parts) == -(-len(ids) // 1024)
    for parts in sequences.values():
        ends = np.cumsum([0, *(r.length for r in sorted(parts, key=lambda r: r.offset))])
        assert sorted(r.offset for r in parts) == ends[:-1].tolist() and ends[-1] <= 1024
    assert pack_documents(docs.limit(0), path).count() == 0


def test_plan_places_every_length_closely():
    lengths = np.minimum(np.random.default_rng(1).lognormal(5.5, 1.2, 50_000).astype(int) + 1, 1024)
    counts = dict(Counter(lengths.tolist()))
    plan = sorted(plan_sequences(counts, 1024))
    room: Counter = Counter()
    for (length, first, sequence, _), after in zip(plan, [*plan[1:], (0, 0, 0, 0)], strict=True):
        for k in range((after[1] if after[0] == length else counts[length]) - first):
            room[sequence + k] += length
    assert sum(room.values()) == lengths.sum() and max(room.values()) <= 1024
    assert len(room) <= 1.01 * lengths.sum() / 1024


def test_sources_keep_to_their_weights(spark):
    rows = [(i, "a" if i % 10 < 6 else None if i % 10 < 8 else "b") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mix = mix_sources(docs, {"a": 1, "b": 2, None: 1}, block=4).collect()
    assert len({r.doc_id for r in mix}) == 6000 == len({(r.slot, r.place) for r in mix})
    source, seen = {r.slot: r.source for r in mix}, Counter()
    for slot in range(500):
        seen[source[slot]] += 1
        assert all(abs(seen[k] - (slot + 1) * w) < 1 for k, w in (("a", 0.25), ("b", 0.5), (None, 0.25)))
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("weights", [[10] + [1] * 19, [500] + [1] * 500, [3000] + [1] * 1500, [0.1234567, 1, 2 ** 0.5]])
def test_uneven_weights_hold_over_long_runs(weights):
    share = np.array(weights) / sum(weights)
    slots = block_slots({str(i): int(w * 60_000) + 1 for i, w in enumerate(share)}, {str(i): w for i, w in enumerate(weights)})
    assert np.array_equal(np.sort(np.concatenate(list(slots.values()))), np.arange(sum(map(len, slots.values()))))
    for own, w in zip(slots.values(), share, strict=True):
        own, k = own[own < 59_000], np.arange((own < 59_000).sum())
        assert (k + 1 - (own + 1) * w < 1).all() and (own * w - k < 1).all()


def test_short_sources_leave_the_others_at_their_weights():
    blocks, weights = {"a": 3000, "b": 7000} | {str(i): 1 for i in range(500)}, {"a": 0.3, "b": 0.7} | {str(i): 0.001 for i in range(500)}
    slots = block_slots(blocks, weights)
    for end in range(0, 10_000, 50):
        a, b = ((slots[k] < end).sum() for k in "ab")
        assert abs(a * 0.7 - b * 0.3) < 1


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((900, 32)) * rng.uniform(0.5, 2, (900, 1))
    vectors[100:140] = vectors[99]
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [None] * 32), (1004, [1.0]), (None, [1.0] * 32)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in sorted(nearest(df, F.col("vec_id") % 20 == 0, 10).collect(), key=lambda r: r["rank"]):
        got[r.query_id].append(r.vec_id)
    assert sorted(got) == list(range(0, 900, 20))
    found = 0
    for q, ids in got.items():
        score = (vectors * vectors[q]).sum(axis=1)
        score[q] = -np.inf
        found += len(set(ids) & set(np.lexsort((np.arange(900), -score))[:10].tolist()))
    assert found >= 0.97 * 450
    assert nearest(df.limit(0), F.lit(True)).count() == 0


def test_search_counts_a_repeated_id_once(spark):
    """Copies of the nearest vector under one id leave room for all other neighbours; other columns don't matter."""
    vectors = np.random.default_rng(1).standard_normal((300, 32))
    rows = [(i, v.tolist(), 0, 0, "") for i, v in enumerate(vectors)] + [(300, (2 * vectors[0]).tolist(), 1, 1, "x")] * 40
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int, rank int, code string")
    got = [(r.vec_id, r.score) for r in nearest(df, F.col("vec_id") == 0, 20, sigmas=8.0).orderBy("rank").collect()]
    score = np.append(vectors @ vectors[0], 2 * vectors[0] @ vectors[0])
    expected = [i for i in np.argsort(-score, kind="stable").tolist() if i][:20]
    assert [i for i, _ in got] == expected and np.allclose([s for _, s in got], score[expected])


def test_few_vectors_need_an_exact_product():
    """Short vectors without any structure are the hardest to tell apart by their codes."""
    vectors = np.random.default_rng(2).standard_normal((5000, 64)).astype(np.float32)
    ids, turn = np.arange(5000), rotation(64)
    left = candidates(vectors[:50], ids[:50], vectors, ids, encode_vectors(vectors, turn), turn, 20, 3.0)
    score = vectors[:50].astype(float) @ vectors.T.astype(float)
    score[ids[:50], ids[:50]] = -np.inf
    assert left.sum() <= 50 * 25 and np.take_along_axis(left, np.argsort(-score)[:, :20], axis=1).all()


def test_toxicity_on_held_out_rows(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    scored = queries.toxicity_scores(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    held = Counter(map(tuple, scored.where("held_out").select("toxic", "predicted").collect()))
    assert held[1, 1] >= 0.75 * (held[1, 1] + held[1, 0]) and held[0, 1] <= 0.02 * held[0, 0]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in fit_toxicity(docs, labels).score(docs).collect()} == {0.0}


def test_license_notices(spark):
    rows = [(1, "intro\nReleased under the MIT License.\nmore"), (2, "# Licensed under CC BY-NC 4.0."), (3, None), (4, ""),
            (5, "His driving license was renewed.\nA plain line of text here."), (None, "SPDX-License-Identifier: Apache-2.0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.paragraph, r.family) for r in license_notices(docs, fit_license_model(docs)).collect()}
    assert got == {(1, 1, "mit"), (2, 0, "cc-by-nc"), (None, 0, "apache")}


def test_license_notices_within_long_lines(spark):
    notices = {"mit": "Released under the MIT License.", "apache": "SPDX-License-Identifier: Apache-2.0", "reserved": "All rights reserved.",
               "gpl": "This work is licensed under the GNU General Public License, version 3."}
    plain = "the river of the old town runs under a bridge and all people in this street may use it " * 20
    docs = spark.createDataFrame([(i, f"{plain}{text} {plain * (i % 2)}") for i, text in enumerate(notices.values())] + [(9, plain)],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.paragraph, r.family, r.text) for r in license_notices(docs, fit_license_model(docs)).collect()}
    assert got == {(i, 0, family, text) for i, (family, text) in enumerate(notices.items())}
