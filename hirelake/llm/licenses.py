"""License notices in text, found by MinHash and verified exactly.

Overlapping windows of a text get one minimum for each of BANDS hash functions, as the
templates do. A band is a single minimum, so a window and a template of similarity s share
one with probability 1 - (1 - s)**BANDS: over 99.9 % from s = 0.2 on. Around each window that
does, the share of the template's shingles that the text contains decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.shingles import batched_bytes, hash_windows, hash_words, mix, plain_bytes
from hirelake.sources.tables import read_table

SHINGLE_WORDS = 3
STRIDE = 8
"""Shingles between the starts of two windows, each of twice as many."""
BANDS = 32
MIN_CONTAINED = 0.75

# Customary notices of public licenses.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the terms of the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Licensed under the BSD License", "Released under the BSD License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3",
                 "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1",
                 "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3",
                 "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC0-1.0": ["Licensed under CC0 1.0", "Released under CC0 1.0", "This work is licensed under CC0 1.0 Universal",
                "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "ISC": ["Licensed under the ISC License", "Released under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}

# Words by which licenses of one family differ.
VARIANTS = "lesser library affero noncommercial sharealike noderivatives"

_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def _minima(shingles: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each band, the minima of the runs of shingles that begin at `starts`."""
    for seed in _SEEDS:
        yield np.minimum.reduceat(shingles * seed, starts)


class Templates:
    """The notices' shingles, their minima in each band, and the notices with each of these."""

    def __init__(self, notices: dict[str, list[str]]):
        self.licenses, self.shingles, self.words, self.versions, self.siblings = [], [], [], [], []
        variants = hash_words(np.frombuffer(VARIANTS.encode(), np.uint8))[0]
        for license, texts in notices.items():
            for text in texts:
                words = hash_words(plain_bytes(np.frombuffer(text.encode(), np.uint8)))[0]
                self.licenses.append(license)
                self.words.append(len(words))
                self.siblings.append(np.setdiff1d(variants, words))
                self.versions.append(hash_words(np.frombuffer(" ".join(re.findall("[0-9]+", text)).encode(), np.uint8))[0])
                self.shingles.append(np.unique(hash_windows(words, SHINGLE_WORDS)))
        self.buckets: list[dict[int, list[int]]] = [{} for _ in _SEEDS]
        for number, shingles in enumerate(self.shingles):
            # A long notice also counts by its parts, as a window holds no more.
            for at in range(0, max(1, len(shingles) - STRIDE + 1), STRIDE):
                part = shingles[at : at + 2 * STRIDE]
                for bucket, low in zip(self.buckets, _minima(part, np.array([0]))):
                    bucket.setdefault(int(low[0]), []).append(number)
        self.keys = [np.array(sorted(bucket), np.uint64) for bucket in self.buckets]

    def near(self, shingles: np.ndarray) -> set[tuple[int, int]]:
        """(first shingle of a window, notice) that share a band."""
        if not len(shingles):
            return set()
        starts = np.arange(0, len(shingles), STRIDE)
        found = set()
        for bucket, keys, low in zip(self.buckets, self.keys, _minima(shingles, starts)):
            low[:-1] = np.minimum(low[:-1], low[1:])
            at = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, low), len(keys) - 1)] == low)
            found.update((int(starts[i]), number) for i in at.tolist() for number in bucket[int(low[i])])
        return found


def _best(matches: Iterator[tuple[int, str, int, int, float]]) -> list[tuple[int, str, int, int, float]]:
    """Of matches that overlap, the one with the largest share, then the longest."""
    kept: dict[int, list] = {}
    for match in sorted(matches, key=lambda m: (m[0], -m[4], m[2] - m[3], m[2], m[1])):
        own = kept.setdefault(match[0], [])
        if all(match[3] <= other[2] or other[3] <= match[2] for other in own):
            own.append(match)
    return [match for own in kept.values() for match in sorted(own, key=lambda m: m[2])]


def _matches(templates: Templates, data: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, str, int, int, float]]:
    """(text, license, first byte, last byte, share contained) of each notice in some texts."""
    words, starts, ends = hash_words(plain_bytes(data))
    if len(words) < SHINGLE_WORDS:
        return
    shingles = hash_windows(words, SHINGLE_WORDS)
    firsts = np.searchsorted(starts, cuts)
    seen = set()
    for start, number in sorted(templates.near(shingles)):
        own, size = templates.shingles[number], templates.words[number]
        for text in range(int(np.searchsorted(firsts, start, side="right")) - 1, min(int(np.searchsorted(firsts, start + 2 * STRIDE)), len(firsts) - 1)):
            # The notice may begin before the window or end after it, but not in another text.
            low, high = max(start - size, firsts[text]), min(start + 2 * STRIDE + size, firsts[text + 1] - SHINGLE_WORDS + 1)
            inside = np.flatnonzero(np.isin(shingles[low:high], own)) + low
            while len(inside):
                near = inside[inside < inside[0] + size + SHINGLE_WORDS]
                share = len(np.unique(shingles[near])) / len(own)
                found = words[near[0] : near[-1] + SHINGLE_WORDS]
                if share >= MIN_CONTAINED and np.isin(templates.versions[number], found).all() and not np.isin(templates.siblings[number], found).any():
                    place = (text, templates.licenses[number], int(starts[near[0]]), int(ends[near[-1] + SHINGLE_WORDS - 1]))
                    if place not in seen:
                        seen.add(place)
                        yield *place, share
                    inside = inside[len(near):]
                else:
                    inside = inside[1:]


def find_licenses(documents: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """(doc_id, license, start, end, contained) for each notice in each text: its place in
    code points, end exclusive, and the share of the template's shingles found there.

    Upper and lower case and punctuation don't matter. A null, empty or short text has none."""
    notices = notices or TEMPLATES

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices)
        for batch in batches:
            rows = []
            for first, data, cuts in batched_bytes(batch["text"]):
                for text, license, start, end, share in _best(_matches(templates, data, cuts)):
                    points = lambda at: int(np.count_nonzero((data[cuts[text] : at] & 0xC0) != 0x80))
                    rows.append((first + text, license, points(start), points(end), share))
            places, *columns = zip(*rows) if rows else [[]] * 5
            yield pa.record_batch([batch["doc_id"].take(pa.array(places, pa.int64())), *(pa.array(c, k) for c, k in zip(
                columns, (pa.string(), pa.int64(), pa.int64(), pa.float64())))], ["doc_id", "license", "start", "end", "contained"])

    return (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(scan, "doc_id bigint, license string, start bigint, end bigint, contained double"))


def run_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all `documents`."""
    return find_licenses(read_table(spark, folder, "documents"))
