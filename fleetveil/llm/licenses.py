"""Find license notices in texts by MinHash over overlapping windows.

Texts and templates are cut into shingles of five words.  A window is twice
as long as the template and starts at every template length, so it holds any
occurrence whole.  An occurrence with at least 0.8 of the template's shingles
then has a Jaccard similarity of at least 0.8 / 2.2 with its window, and one
of 32 single-row bands agrees with a probability above 0.999999.  Windows that
agree in a band are checked exactly: the share of the template's shingles
found in the window must reach 0.8.  A template of fewer than five words is one
shingle of its own length, looked up among the text's shingles of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetveil.llm.common import documents, text_of
from fleetveil.session import ship_package

SHINGLE, CONTAINMENT, BANDS = 5, 0.8, 32
#: Shingles of a text whose bands are held at once.
SPAN = 50_000
KEPT_WORDS = 1_000_000

#: Short notices on the use of a text, by SPDX name where there is one.
NOTICES = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 "
                 "International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
               "v. 2.0.",
}

FOUND = "doc_id bigint, license string, first_word bigint, words bigint, containment double"


class WordHashes(dict):
    """64-bit hashes of words, lower-cased and without marks at their ends."""

    def __missing__(self, word: bytes) -> int:
        bare = word.decode("utf-8", "replace").lower().strip(".,;:!?()[]{}\"'*#/<>-")
        self[word] = value = xxhash.xxh64_intdigest(bare)
        return value

    def hashes(self, text: str) -> np.ndarray:
        words = text.encode("utf-8", "replace").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words have none."""
    out = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for i in range(size):
        out = (out ^ hashes[i:i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@dataclass
class Template:
    name: str
    size: int  # words of a shingle
    shingles: np.ndarray
    places: dict[int, int]  # where a shingle stands last
    bands: np.ndarray


def _bands(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One value per shingle and band; a set's smallest one is its MinHash."""
    return shingles[:, None] * factors


def band_factors(seed: int = 7) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2 ** 63, BANDS, np.uint64) * np.uint64(2) \
        + np.uint64(1)


def make_templates(notices: dict[str, str], factors: np.ndarray) -> list[Template]:
    out = []
    for name, text in notices.items():
        hashes = WordHashes().hashes(text)
        size = min(SHINGLE, len(hashes))
        if size:
            runs = shingles_of(hashes, size)
            shingles = np.unique(runs)
            out.append(Template(name, size, shingles, {x: i for i, x in enumerate(runs.tolist())},
                                _bands(shingles, factors).min(axis=0)))
    return out


def first_end(places: list[int], enough: float) -> int:
    """How many hits belong to the first occurrence.

    ``places`` are the hits' positions in the template.  Once the occurrence
    has enough of it, a known position that lies further back starts the next.
    """
    seen: set[int] = set()
    for i, place in enumerate(places):
        if len(seen) >= enough and place in seen and place <= places[i - 1]:
            return i
        seen.add(place)
    return len(places)


def scan(shingles: np.ndarray, templates: list[Template],
         factors: np.ndarray) -> Iterator[tuple[str, int, int, float]]:
    """Occurrences: template, first shingle, shingles covered, containment.

    Overlapping windows that hold the same occurrence give it once, and a
    notice that is repeated at once gives each of its occurrences.
    """
    longest = max((len(t.shingles) for t in templates), default=0)
    last: dict[str, int] = {}
    for at in range(0, len(shingles), SPAN):
        part = shingles[at:at + SPAN + 2 * longest]
        bands = _bands(part, factors)
        lows: dict[int, np.ndarray] = {}
        for t in templates:
            n = len(t.shingles)
            if n not in lows:
                low = np.minimum.reduceat(bands, np.arange(0, len(part), n)) if n > 1 else bands
                lows[n] = np.minimum(low, np.vstack([low[1:], low[-1:]]))
            for window in np.flatnonzero((lows[n] == t.bands).any(axis=1)):
                start = max(at + window * n, last.get(t.name, -1) + 1)
                while True:
                    inside = shingles[start:at + (window + 2) * n]
                    if np.isin(t.shingles, inside).mean() < CONTAINMENT:
                        break
                    # The occurrence may end after the window.
                    start += int(np.flatnonzero(np.isin(inside, t.shingles))[0])
                    inside = shingles[start:start + 2 * n]
                    hits = np.flatnonzero(np.isin(inside, t.shingles))
                    places = [t.places[x] for x in inside[hits].tolist()]
                    end = first_end(places, CONTAINMENT * n)
                    size = int(hits[end - 1]) + 1
                    yield t.name, start, size, len(set(places[:end])) / n
                    start += size
                    last[t.name] = start - 1


def occurrences(hashes: np.ndarray, templates: list[Template],
                factors: np.ndarray) -> Iterator[tuple[str, int, int, float]]:
    """Occurrences in a text given by its words' hashes: template, first word,
    words, containment."""
    for size in sorted({t.size for t in templates}):
        shingles, own = shingles_of(hashes, size), [t for t in templates if t.size == size]
        if size == SHINGLE:
            for name, first, n, share in scan(shingles, own, factors):
                yield name, first, n + size - 1, share
        else:
            for t in own:
                for first in np.flatnonzero(shingles == t.shingles[0]):
                    yield t.name, int(first), size, 1.0


def find_licenses(docs: DataFrame, notices: dict[str, str]) -> DataFrame:
    """One row per occurrence of a notice in ``docs`` (``doc_id``, ``text``).

    ``first_word`` counts words from 0; ``words`` is the length of the
    occurrence.  A null or empty text has none, and a notice of up to five
    words only matches its exact words.  Repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)
    factors = band_factors()
    templates = make_templates(notices, factors)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if len(words) > KEPT_WORDS:
                    words.clear()
                rows += [(doc_id, *x) for x in
                         occurrences(words.hashes(text.as_py()), templates, factors)]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)],
                [x.split()[0] for x in FOUND.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text")).mapInArrow(
        found, FOUND)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in the whole ``documents`` table."""
    return find_licenses(documents(spark, root), NOTICES)
