"""Passage, byte-string and near-duplicate removal against brute force; texts are made up at random."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from loyalspark.llm.near_dedup import near_duplicates
from loyalspark.llm.substring_dedup import remove_repeated_passages
from loyalspark.llm.suffix_array import permuted_common_prefixes, suffix_array
from loyalspark.llm.suffix_dedup import remove_repeated_bytes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def random_text(rng, length, letters="abcdé "):
    return "".join(rng.choice(letters) for _ in range(length))


def test_passages_equal_brute_force(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("abcdefghij") * 2 for _ in range(60)) for _ in range(4)]
    rows = [(0, None), (1, ""), (2, "  x\ty\n"), (3, base[0]), (4, "pre " + base[0][:80] + " mid " + base[1]),
            (5, base[1] + "  " + base[1]), (6, "w " * 45), (7, base[0]), (8, base[2] + "\n" + base[3][20:]), (9, base[3])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept_text string").repartition(3)
    seen, expected = set(), {}
    for i, text in rows:
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            passage = tuple(words[k:k + 20])
            if passage in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(passage)
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    got = {r.id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert got == expected
    assert remove_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("window, gram", [(200, 24), (30, 8)])
def test_byte_strings_equal_brute_force(spark, window, gram):
    rng = random.Random(2)
    base = [random_text(rng, 300) for _ in range(5)]
    rows = [(0, None), (1, ""), (2, "ab" * 300), (None, random_text(rng, 50) + base[0] + "tail"), (3, base[0]),
            (4, base[0][40:200] + random_text(rng, 30) + base[1]), (5, base[1] + "x" + base[1]), (6, "a" * 150), (7, base[2]),
            (7, base[2]), (9, base[3][:250] + base[2][:199]), (10, base[3][30:] + "é" * 210)]
    rows += [(20 + i, random_text(rng, 20 + i) + base[4] + random_text(rng, i)) for i in range(40)]
    starts = Counter(t[k:k + window] for _, x in rows for t in [(x or "").encode()] for k in range(len(t) - window + 1))
    expected = []
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - window + 1):
            if starts[data[k:k + window]] > 1:
                gone[k:k + window] = [True] * window
        spans = sum(g and (not k or not gone[k - 1]) for k, g in enumerate(gone))
        expected.append((-1 if i is None else i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [(max(r.id, -1), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs, window, gram).collect()]
    assert sorted(got) == sorted(expected)


def test_suffix_arrays_and_common_prefixes():
    rng = np.random.default_rng(0)
    for trial in range(150):
        text = rng.integers(1, 2 + trial % 5, rng.integers(1, 60))
        text = np.append(np.tile(text, 1 + 2 * (trial % 3 == 0)), 0).astype(np.uint16)
        order = suffix_array(text, 1000)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        previous, common = permuted_common_prefixes(text, order)
        for a, b in zip(order, order[1:], strict=False):
            shared = next(k for k in range(len(text)) if text[a + k] != text[b + k])
            assert (previous[b], common[b]) == (a, shared)


@pytest.mark.parametrize("node_size", [8192, 25])
def test_near_duplicates_equal_brute_force(spark, node_size):
    rng = random.Random(3)
    rows = [(0, None), (1, " \n"), (2, "one two"), (3, "ONE  two"), (4, "one"), (5, "é " * 20_000)]
    for group in range(12):
        words = [random_text(rng, 5, "abcdefgh") for _ in range(150)]
        for copy in range(90 if group == 0 else 5):
            own = list(words)
            for _ in range(copy % 5):
                own[rng.randrange(150)] = "changed"
            rows.append((10 + len(rows), " ".join(own)))
    sets = {}
    for i, text in rows:
        words = WORDS.findall((text or "").replace("ONE", "one"))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, node_size=node_size).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("node_size", [8192, 100])
def test_pairs_inside_a_mass_of_less_similar_texts_are_linked(spark, node_size):
    """All texts share a long passage, too little for a link; some pairs share nearly all of the rest (made-up words)."""
    rng = random.Random(5)
    words = lambda n: [str(rng.random()) for _ in range(n)]
    shared = words(150)
    rows = [(i, " ".join(shared + words(50))) for i in range(400)]
    rows += [(1000 + i, rows[i][1] + " " + " ".join(words(8))) for i in range(0, 400, 20)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), node_size=node_size).collect()
    assert {(r.doc_id, r.component_id) for r in got if not r.kept} == {(1000 + i, i) for i in range(0, 400, 20)}


@pytest.mark.parametrize("node_size", [8192, 150])
def test_texts_close_to_one_member_of_a_large_group_join_it(spark, node_size):
    """600 texts share 94 percent of their words; each of 60 more is close enough to one of them only (made-up words)."""
    rng = random.Random(6)
    shared = [f"s{k}" for k in range(485)]
    group = [shared + [f"m{i}-{k}" for k in range(15)] for i in range(600)]
    near = [rng.sample(shared, 395) + group[10 * i][485:] for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(group + near)], "doc_id long, text string")
    got = near_duplicates(docs.repartition(3), words=1, node_size=node_size).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, 0) for i in range(660)}
