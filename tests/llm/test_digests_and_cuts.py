"""Fill-in-the-middle cuts, fingerprints and manifests against plain versions; texts are made up at random."""

import random
import re
import zlib
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from loyalspark.llm import queries
from loyalspark.llm.fill_in_middle import SkipList, fill_in_middle, restored_text
from loyalspark.llm.groups import grouped
from loyalspark.llm.manifest import prove_documents, write_manifest
from loyalspark.llm.simhash import fingerprint, simhash_groups
from loyalspark.session import new_work_dir

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
hashed = lambda text: sha256(text.encode()).hexdigest()


def cut_by_hand(doc_id, text):
    text, units = text or "", UNIT.findall(text or "")
    draw = hashed(f"42:{'' if doc_id is None else doc_id}")
    h = [int(draw[8 * k:8 * k + 8], 16) for k in range(4)]
    one, two = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:one], units[one:two], units[two:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_plain_ones_and_restore_the_text(spark):
    rng = random.Random(1)
    rows = [(None, "null id é"), (0, None), (1, ""), (2, " \n\t"), (3, "a"), (5, "é😀 " * 40_000), (6, "<P> in a text"), (3, "same id"), (3, "a")]
    rows += [(10 + i, "".join(rng.choice("ab é😀<>PSM\n\t\x0b\x85 ") for _ in range(rng.randint(1, 300)))) for i in range(400)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, form string, n int").repartition(3)
    got = fill_in_middle(docs).withColumn("restored", restored_text()).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r) for r in got), key=key) == sorted(((i, *cut_by_hand(i, t), t or "") for i, t in rows), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"} and fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 16, 17, 300, 5000])
def test_skip_list_finds_every_rank(size):
    widths = np.random.default_rng(size).integers(1, 30, size)
    assert SkipList(widths).positions(np.arange(size + 1)).tolist() == [0, *np.cumsum(widths).tolist()]


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    own = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(len(words) - 3, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in own) > len(own))


@pytest.mark.parametrize("side", [1 << 19, 20])
def test_fingerprint_groups_equal_brute_force(spark, side):
    rng = random.Random(2)
    rows = [(None, "alone with no id"), (0, None), (1, " \t"), (2, "One"), (3, "one"), (3, "two É Words"), (4, "two É words"), (5, "é w " * 20_000)]
    for _ in range(8):
        words = [str(rng.random()) for _ in range(300)]
        for copy in range(30):
            own = list(words)
            for _ in range(copy % 4):
                own[rng.randrange(300)] = "changed"
            rows.append((len(rows) + 10, " ".join(own)))
    prints = [fingerprint_by_hand(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string").repartition(3)
    got = sorted(((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in simhash_groups(docs, side=side).collect()), key=str)
    assert got == sorted(((i, p, least[g]) for (i, _), p, g in zip(rows, prints, group, strict=True)), key=str)
    assert len(set(group)) < len(rows) / 3 and simhash_groups(docs.limit(0)).count() == 0


def test_groups_join_over_any_order_of_links():
    rng = np.random.default_rng(0)
    for _ in range(200):
        n = int(rng.integers(1, 25))
        near = np.triu(rng.random((n, n)) < rng.choice([0.03, 0.1, 0.5]), 1)
        near |= near.T
        reach = np.linalg.matrix_power((near | np.eye(n, dtype=bool)).astype(float), n) > 0
        labels = grouped(np.arange(n), lambda row, others: near[row, others])
        assert ((labels[:, None] == labels) == reach).all()


def prove_by_hand(rows, altered):
    """Per row: leaf, subroot, root, proof, folded root."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: hashed("".join(field(r[k]) for k in (0, 1, 2, 3, 4)))
    order = lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))
    rows = sorted(rows, key=order)
    paths = [[] for _ in rows]

    def climb(nodes):
        while len(nodes) > 1:
            runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
            for run in runs:
                for place, (_, below) in enumerate(run):
                    for i in below:
                        paths[i].append(([d for d, _ in run[:place]], [d for d, _ in run[place + 1:]]))
            nodes = [(hashed("".join(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
        return nodes[0]

    subroots = [climb([(leaf(r), [i]) for i, r in own]) for _, own in
                ((k, list(g)) for k, g in groupby(enumerate(rows), key=lambda ir: ir[1][1]))]
    subroot = {i: digest for digest, below in subroots for i in below}
    root = climb(subroots)[0]
    for i, r in enumerate(rows):
        folded = leaf(altered(r))
        for left, right in paths[i]:
            folded = hashed("".join([*left, folded, *right]))
        yield r[0], leaf(r), subroot[i], root, "".join(d for left, right in paths[i] for d in left + right), folded, folded == root


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {None: 300, "": 16, "é": 1, "z": 40}, {f"s{i}": 1 + i % 20 for i in range(40)}])
def test_proofs_equal_plain_ones(spark, sizes):
    rows = [(7 * i if i % 50 != 3 else None, source, None if i % 7 == 0 else "en", i, None if i % 11 == 5 else f"Text É {source} {i}")
            for source, size in sizes.items() for i in range(size)]
    rows += rows[:1] * (len(rows) > 40)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, leaf string")
    folder = new_work_dir(spark, "manifest-test")
    write_manifest(docs.repartition(3), folder, received=F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    change = lambda r: (*r[:4], r[4].lower()) if r[0] is not None and r[0] % 3 == 0 and r[4] else r
    assert sorted(map(tuple, prove_documents(spark, folder).collect()), key=str) == sorted(prove_by_hand(rows, change), key=str)


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    folder = new_work_dir(spark, "manifest-test")
    write_manifest(docs, folder)
    assert prove_documents(spark, folder).count() == 0


def test_queries_on_odd_tables(spark, data_root):
    path = f"{data_root}/odd"
    docs = spark.read.parquet(f"{path}/documents.parquet").collect()
    cuts = queries.fill_in_middle_texts(spark, path).collect()
    by_hand = [(r.doc_id, *c[:4], hashed(c[4]), hashed(r.text or "")) for r in docs for c in [cut_by_hand(r.doc_id, r.text)]]
    assert sorted(map(tuple, cuts), key=str) == sorted(by_hand, key=str)
    prints = {(r.doc_id, r.fingerprint) for r in queries.fingerprint_groups(spark, path).collect()}
    assert prints == {(r.doc_id, f"{fingerprint(r.text):016x}") for r in docs}
    lower = lambda r: (*r[:4], re.sub("[A-Z]", lambda m: m[0].lower(), r[4])) if r[4] and zlib.crc32(str(r[0]).encode()) % 5 == 0 else r
    rows = [(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in docs]
    expected = [(*p[:4], hashed(p[4]), *p[5:]) for p in prove_by_hand(rows, lower)]
    assert sorted(map(tuple, queries.proven_documents(spark, path).collect()), key=str) == sorted(expected, key=str)
