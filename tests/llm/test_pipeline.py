"""Stages of the corpus pipeline on small rows made up for these tests."""

from collections import Counter, defaultdict

import pytest

from loyalspark.llm import queries, stages
from loyalspark.llm.components import stored
from loyalspark.llm.packing import pack_documents


@pytest.mark.parametrize("stage", [stages.drop_copies, stages.drop_near_copies])
def test_only_the_copies_among_rows_without_an_own_id_are_dropped(spark, stage):
    rows = [(1, "a text given twice"), (None, "a text given twice"), (None, "alone"), (None, "alone too"),
            (5, "a text given twice"), (5, "another text of this id"), (6, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, "").collect())
    assert len(kept) == 5 and {t for _, t in kept} == {t for _, t in rows}
    assert {(0, "alone"), (0, "alone too"), (5, "another text of this id"), (6, "own")} < set(kept)


def test_sequences_keep_the_sources_at_their_weights(spark):
    """900 short and 8,100 longer texts weigh 1 to 3, so the short ones are read up after 3,600 documents."""
    rows = [(i, "short", "a few words") if i % 10 == 0 else (i, "long", "some words " * (5 + i % 90)) for i in range(9000)]
    mixed = stages.order_by_weight(spark, spark.createDataFrame(rows, "doc_id long, source string, text string"), "")
    parts, seen = defaultdict(list), Counter()
    for r in pack_documents(mixed, queries.tokenizer_path(), order=stages.ORDER, stretch=600).collect():
        parts[r.sequence_id].append(r)
    assert sorted(parts) == list(range(len(parts))) and sum(map(len, parts.values())) == 9000
    for _, pieces in sorted(parts.items()):
        assert sum(r.length for r in pieces) <= 1024
        seen.update("short" if r.doc_id % 10 == 0 else "long" for r in pieces)
        read = seen.total()
        assert abs(seen["short"] - min(read / 4, 900)) < 150


def test_all_stages_keep_clean_documents_with_any_columns(spark, data_root):
    """Made-up rows with column names that the stages use themselves, a null, an empty and a very long text."""
    path = f"{data_root}/sf0.001"
    texts = [None, "", "long words " * 60_000] + [" ".join(f"w{i}-{k}" for k in range(60)) for i in range(40)]
    texts += [texts[5], texts[6] + " more"]
    rows = [(i, t, "web" if i % 3 else None, "p", "d", "k") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position string, digest string, key string")
    for stage in (stages.drop_toxic, stages.drop_copies, stages.drop_near_copies, stages.order_by_weight):
        assert stage(spark, docs.limit(0), path).count() == 0
    left = docs
    for stage in (stages.drop_toxic, stages.drop_copies, stages.drop_near_copies, stages.order_by_weight):
        left = stored(stage(spark, left, path), "stage-test")
        assert left.columns[:6] == docs.columns
    kept = {r.doc_id: tuple(r)[:6] for r in left.collect()}
    assert kept == {r[0]: r for r in rows if r[0] not in (1, 43, 44)}
    packed = stages.pack_sequences(spark, left, path)
    assert {r.doc_id for r in packed.collect()} == set(kept)
