"""Licence notices in texts: a trained paragraph classifier, confirmed against templates.

Paragraphs (lines) become sparse hashed counts of word n-grams.  A multinomial logistic regression,
fitted on varied templates and on ordinary paragraphs, names the licence family or "unknown"; its
confidence is calibrated on held-back paragraphs.  A family counts only if the paragraph also shares
enough n-grams with a template of that family.  Inside longer lines, where other words would drown a
notice, stretches as long as a template are judged like paragraphs of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalspark.llm.blocks import Block, blocks, ranges, span_hashes

# How licences are commonly named or granted in a file header or footer.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License.", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files", "SPDX-License-Identifier: MIT"],
    "bsd": ["Use of this source code is governed by a BSD-style license.", "Licensed under the 3-Clause BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:", "SPDX-License-Identifier: BSD-3-Clause"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation.", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "SPDX-License-Identifier: LGPL-2.1-only"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License."],
    "reserved": ["All rights reserved.", "Copyright (c) 2020 the authors. All rights reserved.",
                 "No part of this publication may be reproduced without prior written permission."],
}
# Sentences about licences that grant nothing.
ORDINARY = ["She renewed her driving license last week.", "The license was revoked by the council.", "Poetic license is allowed here.",
            "A license to operate the public house was granted.", "The general public may use the work room.",
            "Version 2.0 of the file is under review.", "Copyright law is taught in the second year.",
            "He works at MIT under a new contract.", "An Apache helicopter landed under fire.", "You may use this room free of charge."]
BUCKETS = 1 << 15
ORDINARY_PARAGRAPHS = 3_000  # paragraphs of the corpus that stand for "unknown" in the training set
VARIANTS = 40


def paragraphs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, and the row it stands in."""
    breaks = np.flatnonzero(block.data == 10)
    inner = block.offsets[1:-1]
    starts = np.unique(np.concatenate((block.offsets[:1], breaks + 1, inner)))
    starts = starts[starts < len(block.data)]
    return starts, np.append(starts[1:], len(block.data)), np.searchsorted(block.offsets, starts, side="right") - 1


def ngrams(block: Block, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, pairs and triples of words of every paragraph, and where each paragraph's begin."""
    begin, end, _ = block.words()
    hashes = block.byte_hashes(begin, end, lower=True)
    first = np.searchsorted(begin, np.append(starts, len(block.data)))
    count = np.diff(first)
    sizes = np.stack([np.maximum(count - n, 0) for n in range(3)], 1)
    spans = ranges(np.repeat(first[:-1], 3), sizes.ravel())
    length = np.repeat(np.tile([1, 2, 3], len(count)), sizes.ravel())
    return span_hashes(hashes, spans, spans + length), np.concatenate(([0], np.cumsum(sizes.sum(axis=1))))


def _block(texts: list[str]) -> Block:
    return next(blocks(pa.array([t.replace("\n", " ") for t in texts]), 1 << 30))


def _varied(text: str, rng: np.random.Generator) -> str:
    """The template as people copy it: words lost or added at its ends, a name or year in front."""
    words = text.split()
    cut = int(rng.integers(0, max(len(words) // 6, 1)))
    words = words[:len(words) - cut] if rng.random() < 0.5 else words
    if rng.random() < 0.4:
        words = [*rng.choice(["Note:", "//", "#", "*", "(c)", "2019", "2023", "Contributors."], 2), *words]
    if rng.random() < 0.3:
        words = [*words, *rng.choice(["See", "LICENSE", "for", "details.", "the", "file"], 3)]
    return " ".join(words)


@dataclass
class LicenseModel:
    families: list[str]
    weights: np.ndarray  # bucket by class; the last row is the intercept
    temperature: float
    templates: dict[str, list[np.ndarray]]

    def probabilities(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(bounds) - 1, self.weights.shape[1]), np.float32)
        some = np.flatnonzero(np.diff(bounds))
        if len(some):
            sums[some] = np.add.reduceat(self.weights[(grams % np.uint64(BUCKETS)).astype(np.int64)], bounds[some], axis=0)
        sums /= np.sqrt(np.maximum(np.diff(bounds), 1))[:, None]
        score = (sums + self.weights[-1]) / self.temperature
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def likeness(self, family: str, grams: np.ndarray) -> float:
        """The largest share of a template's n-grams, or of the paragraph's, that both hold."""
        own = np.unique(grams)
        return max(len(np.intersect1d(own, t, assume_unique=True)) / max(min(len(t), len(own)), 1) for t in self.templates[family])

    def covered(self, family: str, grams: np.ndarray) -> float:
        """The largest share of a template's n-grams that the stretch holds."""
        own = np.unique(grams)
        return max(len(np.intersect1d(own, t, assume_unique=True)) / len(t) for t in self.templates[family])

    def inside(self, block: Block, starts: np.ndarray, skipped: set[int], probability: float, likeness: float) -> list[tuple]:
        """Notices within lines: line, family, probability, likeness, first and last byte."""
        begin, end, _ = block.words()
        hashes, line = block.byte_hashes(begin, end, lower=True), np.searchsorted(starts, begin, side="right") - 1
        sizes = sorted({len(t.split()) for family in TEMPLATES.values() for t in family})
        table = np.zeros(1 << 16, np.uint32)  # which template sizes hold an n-gram of this bucket
        for family, texts in TEMPLATES.items():
            for text, grams in zip(texts, self.templates[family], strict=True):
                table[grams & np.uint64(0xFFFF)] |= np.uint32(1 << sizes.index(len(text.split())))
        at = [np.arange(max(len(begin) - n, 0)) for n in range(3)]
        grams = [span_hashes(hashes, x, x + n + 1) for n, x in enumerate(at)]
        held = [table[g & np.uint64(0xFFFF)] for g in grams]
        found = []
        for bit, size in enumerate(sizes):
            first = np.arange(max(len(begin) - size + 1, 0))
            first = first[line[first] == line[first + size - 1]]
            number, known = 0, np.zeros(len(first), np.int64)
            for n in range(min(size, 3)):
                sums = np.concatenate(([0], np.cumsum(held[n] >> np.uint32(bit) & np.uint32(1), dtype=np.int64)))
                known += sums[first + size - n] - sums[first]
                number += size - n
            for i in first[known >= likeness * number]:
                if line[i] in skipped:
                    continue
                own = np.concatenate([grams[n][i:i + size - n] for n in range(min(size, 3))])
                chance = self.probabilities(own, np.array([0, len(own)]))[0]
                best = int(chance[1:].argmax()) + 1
                if chance[best] >= probability and (alike := self.covered(self.families[best], own)) >= likeness:
                    found.append((alike, -size, float(chance[best]), int(i), self.families[best]))
        taken, chosen = np.zeros(len(begin), bool), []
        for alike, shorter, chance, i, family in sorted(found, reverse=True):
            size = -shorter
            if not taken[i:i + size].any():
                taken[i:i + size] = True
                chosen.append((int(line[i]), family, chance, alike, int(begin[i]), int(end[i + size - 1])))
        return sorted(chosen, key=lambda x: x[4])


def fit_license_model(docs: DataFrame, seed: int = 0) -> LicenseModel:
    """Fit on varied templates and at most ``ORDINARY_PARAGRAPHS`` paragraphs of ``docs``."""
    spark, rng = docs.sparkSession, np.random.default_rng(seed)
    lines = (docs.select(F.explode(F.split("text", "\n")).alias("line"))
             .where(~F.col("line").rlike(r"(?i)licen[sc]e|copyright|spdx|rights reserved|redistribut"))
             .select(F.substring("line", 1, 300).alias("line")).distinct()
             .orderBy(F.xxhash64("line"), "line").limit(ORDINARY_PARAGRAPHS))
    families = ["unknown", *TEMPLATES]
    examples = [(0, r.line) for r in lines.collect()] + [(0, _varied(t, rng)) for t in ORDINARY for _ in range(VARIANTS)]
    examples += [(k, _varied(t, rng)) for k, f in enumerate(families[1:], 1) for t in TEMPLATES[f] for _ in range(VARIANTS)]
    block = _block([t for _, t in examples])
    grams, bounds = ngrams(block, block.offsets[:-1])
    rows = []
    for i, (label, _) in enumerate(examples):
        keys, counts = np.unique((grams[bounds[i]:bounds[i + 1]] % np.uint64(BUCKETS)).astype(int), return_counts=True)
        rows.append((float(label), SparseVector(BUCKETS, keys, counts / np.sqrt(max(counts.sum(), 1))), i % 5 == 0))
    table = spark.createDataFrame(rows, ["label", "features", "held"])
    fitted = LogisticRegression(maxIter=30, regParam=1e-3, family="multinomial", standardization=False).fit(table.where("NOT held"))
    weights = np.vstack((fitted.coefficientMatrix.toArray().T, fitted.interceptVector.toArray())).astype(np.float32)
    blocks_of = {f: _block(t) for f, t in TEMPLATES.items()}
    templates = {f: [np.unique(g[b[i]:b[i + 1]]) for i in range(x.rows)] for f, x in blocks_of.items()
                 for g, b in [ngrams(x, x.offsets[:-1])]}
    model = LicenseModel(families, weights, 1.0, templates)
    labels, held = np.array([k for k, _ in examples]), np.arange(len(examples)) % 5 == 0

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(np.maximum(model.probabilities(grams, bounds)[held, labels[held]], 1e-9)).mean()

    model.temperature = min(np.geomspace(0.1, 5, 25), key=loss)
    return model


def license_notices(docs: DataFrame, model: LicenseModel, probability: float = 0.5, likeness: float = 0.5) -> DataFrame:
    """Every licence notice: ``doc_id``, ``paragraph`` (from 0), ``family``, ``probability``, ``likeness`` and ``text``.

    A paragraph is a line; of a notice within a longer line ``text`` holds the notice only, and a line
    may hold several.  Null, empty and blank texts have none.  Rows that repeat an id are read
    one by one; an empty table gives no notices.  Other columns are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), 1 << 19):
                starts, ends, row = paragraphs(block)
                grams, bounds = ngrams(block, starts)
                chance = model.probabilities(grams, bounds)
                best = chance[:, 1:].argmax(axis=1) + 1 if len(chance) else np.zeros(0, int)
                found, whole = [], set()
                for i in np.flatnonzero((chance[np.arange(len(best)), best] >= probability) & (np.diff(bounds) > 0)):
                    alike = model.likeness(model.families[best[i]], grams[bounds[i]:bounds[i + 1]])
                    if alike >= likeness:
                        whole.add(int(i))
                        found.append((block.first + row[i], i - np.searchsorted(row, row[i]), model.families[best[i]],
                                      float(chance[i, best[i]]), alike, block.data[starts[i]:ends[i]].tobytes().decode().strip()))
                for i, family, sure, alike, first, last in model.inside(block, starts, whole, probability, likeness):
                    found.append((block.first + row[i], i - np.searchsorted(row, row[i]), family, sure, alike,
                                  block.data[first:last].tobytes().decode()))
                if found:
                    rows, *columns = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                        ["doc_id", "paragraph", "family", "probability", "likeness", "text"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, paragraph int, family string, probability double, likeness double, text string")
