"""Search for license notices in documents.

Texts are read in overlapping windows, a little longer than the template looked
for. Windows and templates get MinHash signatures over five-word shingles, cut
into bands; a template is a candidate for a window when any band is equal. With
64 bands of 2 values, a window that holds four fifths of a template's shingles
misses it less than once in a million times. Candidates are then confirmed by
the exact share of the template's shingles in the window, and by the words that
tell one license or version from another, which must all be there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm import words as W

SHINGLE = 5
BANDS, ROWS = 64, 2
_NORMAL = W.byte_table(lower=True, alphanumeric=True)
_SEEDS = W.mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))

_GNU = {"GPL-2.0": "GNU General Public License, version 2", "GPL-3.0": "GNU General Public License, version 3",
        "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
        "LGPL-3.0": "GNU Lesser General Public License, version 3", "AGPL-3.0": "GNU Affero General Public License, version 3"}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu_header(name: str) -> str:
    title, _, version = name.partition(", ")
    return ("This program is free software: you can redistribute it and/or modify it under the terms of {the " + title
            + "} as published by the {Free Software Foundation, either " + version + "} of the License")


# Notices by which authors put a text under a license, in one or more wordings.
# Words in braces, five at least, must be found exactly.
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "Apache-2.0": "Licensed under the {Apache License, Version 2.0}.",
    "Apache-2.0 header": (
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met"),
    "CC0-1.0": (
        "Licensed under CC0 1.0.", "This work is marked with CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"),
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of {the GNU General"
        " Public License} as published by the Free Software Foundation"),
    "ISC": ("Released under the ISC License.", "Licensed under the ISC License.", "Distributed under the ISC License."),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, {provided that the above copyright notice} and this permission notice appear in all copies"),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "Distributed under the MIT License.",
            "terms of the MIT License"),
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction"),
    "MPL-1.1": "The contents of this file are subject to the {Mozilla Public License Version 1.1}",
    "MPL-2.0": "Licensed under the {Mozilla Public License, version 2.0}.",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
}
TEMPLATES |= {key: f"This work is licensed under the {{{name}}}." for key, name in _GNU.items()}
TEMPLATES |= {f"{key} header": _gnu_header(name) for key, name in _GNU.items()}
TEMPLATES |= {
    f"CC-{code}-{version}": (
        f"This work is licensed under a {{Creative Commons {name} {version}}} {area} License.",
        f"{{Licensed under CC {code} {version}}}.")
    for code, name in _CREATIVE_COMMONS.items() for version, area in (("3.0", "Unported"), ("4.0", "International"))}


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles in order, and each text's bounds."""
    words = W.split(texts, _NORMAL)
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    starts = np.flatnonzero(np.arange(len(words)) + SHINGLE <= ends)
    return W.Spans(words.hashes()).of(starts, starts + SHINGLE), np.searchsorted(starts, words.bounds)


def signature(hashes: np.ndarray) -> list[tuple[int, int, int]]:
    """The bands of a set of shingles."""
    least = W.mix(hashes[:, None] ^ _SEEDS).min(0).reshape(BANDS, ROWS)
    return [(band, int(a), int(b)) for band, (a, b) in enumerate(least)]


class Templates:
    """Templates by band, and the window lengths that fit them."""

    def __init__(self, texts: dict[str, str | tuple[str, ...]]) -> None:
        wordings = [(name, x) for name, held in texts.items() for x in ([held] if isinstance(held, str) else held)]
        hashes, bounds = shingles(pa.array([x for _, x in wordings], pa.string()))
        self.names = [name for name, _ in wordings]
        self.sets = {k: np.unique(hashes[a:b]) for k, (a, b) in
                     enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a}
        self.exact = [shingles(pa.array(re.findall(r"{(.*?)}", x), pa.string()))[0] for _, x in wordings]
        self.known = np.unique(hashes)
        self.bands = defaultdict(set)
        for k, held in self.sets.items():
            for band in signature(held):
                self.bands[band].add(k)
        self.sizes = {size: np.unique(np.concatenate([x for x in self.sets.values() if len(x) == size]))
                      for size in sorted({len(x) for x in self.sets.values()})}

    def search(self, hashes: np.ndarray, least: float) -> Iterator[tuple[str, int, int, float]]:
        """Template, first and last shingle and share found, of every match in a text."""
        hits = np.flatnonzero(np.isin(hashes, self.known))
        best: dict[tuple[str, int], tuple[float, int]] = {}
        for size, held in self.sizes.items():
            known = hits[np.isin(hashes[hits], held)]
            if len(known) < least * size:
                continue
            step = max(1, size // 4)
            length = size + 2 * step
            # Windows without a single shingle of a template need no signature.
            begins = np.unique(np.maximum((known[:, None] // step - np.arange(length // step + 1)) * step, 0))
            for begin in begins:
                window = hashes[begin:begin + length]
                for k in set().union(*(self.bands.get(x, ()) for x in signature(window))):
                    if len(self.sets[k]) != size or not np.isin(self.exact[k], window).all():
                        continue
                    at = np.flatnonzero(np.isin(window, self.sets[k]))
                    share = len(np.unique(window[at])) / size
                    if share >= least:
                        key = (self.names[k], int(begin + at[0]))
                        best[key] = max(best.get(key, (0, 0)), (share, int(begin + at[-1])))
        done: dict[str, int] = {}
        for (name, first), (share, last) in sorted(best.items(), key=lambda x: (x[0][1], -x[1][0])):
            if first > done.get(name, -1):
                done[name] = last
                yield name, first, last, share


def _search(templates: dict[str, str | tuple[str, ...]], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Templates(templates)
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                hashes, bounds = shingles(part["text"])
                hits = np.flatnonzero(np.isin(hashes, held.known))
                rows = [(part["doc_id"][row].as_py(), name, first, last + SHINGLE, share)
                        for row in np.unique(np.searchsorted(bounds, hits, "right") - 1).tolist()
                        for name, first, last, share in held.search(hashes[bounds[row]:bounds[row + 1]], least)]
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(
                        columns, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()), strict=True)],
                    ["doc_id", "license", "start_word", "end_word", "share"])
    return run


def find_licenses(docs: DataFrame, templates: dict[str, str | tuple[str, ...]] | None = None, least: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices in texts: ``doc_id``, ``license``, ``start_word``, ``end_word``, ``share``.

    A notice is found where a window holds at least the share ``least`` of its
    template's shingles, and all words that the template has in braces. A
    template may have several wordings. Words are runs of letters and digits. Overlapping finds
    of one template count once, different templates each. Null and short texts
    have no finds; every row is searched by itself.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _search(templates or TEMPLATES, least),
        "doc_id long, license string, start_word long, end_word long, share double")
