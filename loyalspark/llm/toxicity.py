"""Toxicity scores from gradient-boosted trees over a few dense features, with isotonic calibration."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.llm.components import stored

SAMPLE_ROWS = 20_000  # labelled rows that a model is fitted on at most
LEXICON_TERMS = 2_000
# Common insults; terms learned from the labels join them.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "clown", "pathetic", "worthless", "disgusting",
           "dumb", "imbecile", "filth", "vermin")
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
                          "tú ti tus usted ustedes vosotros".split())
_WORD = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(r"[^\W\d_][\d@$*!+]+[^\W\d_]")
_TIERS = (0.02, 0.05, 0.1)
FEATURES = ("strongest", *(f"density_{t}" for t in _TIERS), *(f"hits_{t}" for t in _TIERS),
            "near_second_person", "capitals", "punctuation", "obfuscated", "log_words")


class _Strength(dict):
    """How strongly a word is tied to toxic texts: the best of itself and its beginnings."""

    def __init__(self, lexicon: Mapping[str, float]) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) > 300_000:
            self.clear()
        found = max(self.lexicon.get(term, 0.0) for term in _terms(word))
        self[word] = found
        return found


def _terms(word: str) -> list[str]:
    """A whole word (marked) and its beginnings, which catch inflected forms."""
    return ["=" + word, *(word[:k] for k in range(4, min(len(word), 7) + 1))]


def featurise(text: str, strength: Mapping[str, float]) -> list[float]:
    words = _WORD.findall(text.lower())
    n = max(len(words), 1)
    found = np.fromiter(map(strength.__getitem__, words), np.float64, len(words))
    hits = [int((found >= t).sum()) for t in _TIERS]
    near = 0
    for i in np.flatnonzero(found >= _TIERS[0]):
        near += not SECOND_PERSON.isdisjoint(words[max(i - 5, 0):i + 6])
    data = np.frombuffer(text.encode(), np.uint8)
    size = max(len(data), 1)
    capitals = np.count_nonzero((data >= 65) & (data <= 90)) / size
    marks = np.count_nonzero((data > 32) & (data < 48) | (data > 57) & (data < 65)) / size
    return [float(found.max(initial=0)), *(h / n for h in hits), *map(float, hits), near / n, capitals, marks,
            len(_OBFUSCATED.findall(text)) / n, float(np.log1p(len(words)))]


def features(texts: DataFrame, lexicon: Mapping[str, float]) -> DataFrame:
    """Replace ``text`` by its ``features``; null texts count as empty."""
    kept = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strength = _Strength(lexicon)
        for batch in batches:
            rows = [featurise(t or "", strength) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(rows, pa.list_(pa.float64()))],
                                             [*kept, "features"])

    types = dict(texts.dtypes)
    return texts.mapInArrow(run, ", ".join([*(f"`{c}` {types[c]}" for c in kept), "features array<double>"])).withColumn(
        "features", array_to_vector("features"))


def _learned_terms(rows: DataFrame) -> dict[str, float]:
    """Terms that mostly stand in toxic texts, with the share of toxic texts that hold them."""
    toxic = rows.where("toxic = 1").count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic")), strict=True):
                held[label].update({term for word in set(_WORD.findall((text or "").lower())) for term in _terms(word)})
        terms = list(held[1].keys() | held[0].keys())
        for lo in range(0, len(terms), 50_000):
            some = terms[lo:lo + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array([h[t] for t in some], pa.int64()) for h in held)],
                                             ["term", "clean", "toxic"])

    found = (rows.select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long").groupBy("term")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= max(3, 0.01 * toxic)) & (F.col("toxic") >= 9 * F.col("clean")))
             .orderBy(F.desc("toxic"), "term").limit(LEXICON_TERMS).collect())
    return {r.term: r.toxic / toxic for r in found}


@dataclass
class ToxicityModel:
    """Learned terms, trees and calibration; without trees every text gets the same score."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text alone."""
        rows = docs.select("doc_id", "text")
        if self.trees is None:
            return rows.select("doc_id", F.lit(self.prior).alias("score"))
        raw = _raw_scores(self.trees, features(rows, self.lexicon))
        return self.calibration.transform(raw).select("doc_id", F.col("prediction").alias("score"))


    def keep(self, docs: DataFrame, below: float) -> DataFrame:
        """The rows of ``docs``, with all their columns, that score less than ``below``."""
        if self.trees is None:
            return docs.where(F.lit(self.prior < below))
        rows = docs.select(F.struct("*").alias("row"), "text")
        raw = _raw_scores(self.trees, features(rows, self.lexicon))
        return self.calibration.transform(raw).where(F.col("prediction") < below).select("row.*")


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    scored = trees.setPredictionCol("").setRawPredictionCol("").transform(rows)
    return scored.withColumn("raw", vector_to_array("probability")[1]).drop("probability", "features")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    At most ``sample`` labelled rows, chosen by a hash of their id, are used: half teach the lexicon,
    the rest the trees and their calibration, so no part learns from its own input.  Null labels
    are left out; of several labels of an id the highest counts.  Where the sample lacks toxic or
    clean rows, the model scores every text with the share of toxic rows (0 without any).
    """
    chosen = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``sample`` pairs of numbers
                  .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10))), "labelled")
    shares = rows.groupBy(F.expr("part >= 5").alias("trees")).agg(F.min("toxic"), F.max("toxic"), F.avg("toxic")).collect()
    lexicon = {f"={w}": 0.3 for w in INSULTS} | {w[:7]: 0.3 for w in INSULTS}
    if not any(r.trees and r[1] < r[2] for r in shares):
        return ToxicityModel(lexicon, None, None, float(np.mean([r[3] for r in shares])) if shares else 0.0)
    learned = _learned_terms(rows.where("part < 5"))
    lexicon = {k: max(lexicon.get(k, 0), learned.get(k, 0)) for k in lexicon.keys() | learned.keys()}
    table = stored(features(rows.where("part >= 5").select("part", "toxic", "text"), lexicon), "toxicity-features")
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(
        table.where("part < 8").repartition(2))
    held = _raw_scores(trees, table.where("part >= 8")).withColumn("toxic", F.col("toxic").cast("double"))
    if held.isEmpty():
        held = _raw_scores(trees, table).withColumn("toxic", F.col("toxic").cast("double"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(held.coalesce(1))
    return ToxicityModel(lexicon, trees, calibration, 0.0)
