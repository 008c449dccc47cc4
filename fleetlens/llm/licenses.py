"""License notices in documents, by conditional compression against notice templates.

A text that repeats a known notice compresses far better when the notice is the compressor's
dictionary.  Each template is aligned, word by word, with the parts of the document that resemble it
most, so line breaks, comment marks and the text around a notice play no role.  Where several
templates fit one place, the one that saves the most bytes as a raw zstandard dictionary names it.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GNU = {"GPL": ("General", ("2.0", "3.0")), "LGPL": ("Lesser General", ("2.1", "3.0")),
       "AGPL": ("Affero General", ("3.0",))}
CREATIVE = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike",
            "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# What the licenses are called in notices.
NAMES = [("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License, Version 2.0"),
         ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "Simplified BSD License"),
         ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "New BSD License"),
         ("BSD-3-Clause", "Modified BSD License"), ("BSD", "BSD License"),
         ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("MPL-2.0", "MPL 2.0"),
         ("CC0-1.0", "CC0 1.0 License")]
for short, (long, versions) in GNU.items():
    for key, end in [(short, ""), *((f"{short}-{v}", f", version {v}") for v in versions)]:
        NAMES += [(key, f"GNU {long} Public License{end}"), (key, f"GNU {short} License{end}"),
                  (key, f"{short} License{end}")]
for kind, long in CREATIVE.items():
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES += [(f"CC-{kind}-{version}", f"CC {kind} {version}"),
                  (f"CC-{kind}-{version}", f"Creative Commons {long} {version} License")]
GNU_HEADER = ("This program is free software; you can redistribute it and/or modify it under the terms "
              "of the GNU {} Public License as published by the Free Software Foundation; {}")
LATER = "either version {} of the License, or (at your option) any later version."
# Notices that the licenses' own texts recommend, and common ones without a license's name.
PASSAGES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
     "use this file except in compliance with the License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files (the \"Software\"), to deal in the Software "
     "without restriction."),
    ("BSD", "Redistribution and use in source and binary forms, with or without "
     "modification, are permitted provided that the following conditions are met."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
     "v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related "
     "or neighboring rights to this work."),
    ("All-rights-reserved", "All rights reserved."),
] + [(f"{short}-{version}", GNU_HEADER.format(long, way.format(version)))
     for short, (long, versions) in GNU.items() for version in versions
     for way in (LATER, "version {} of the License.")]
TEXTS = resources.files(__package__) / "license_texts"
# A template without a closing full stop is a title and counts only alone on its line.
TEMPLATES = (PASSAGES + NAMES + [(key, f"Licensed under the {name}.") for key, name in NAMES]
             + [(key, f"SPDX-License-Identifier: {key}.") for key in dict(NAMES) if key != "BSD"]
             + [(file.name.removesuffix(".txt"),
                 file.read_text("utf-8").split("END OF TERMS AND CONDITIONS")[0] + ".")
                for file in sorted(TEXTS.iterdir(), key=lambda f: f.name)])
# Every template, in any wording this operator can confirm, holds one of these.
MARKS = (r"licen[cs]|copyright|permission|redistribut|free software|rights\s+reserved|"
         r"\b(?:mit|isc|apache|bsd|mozilla|mpl|cc0?|creative|gnu|[al]?gpl)(?:\b|v|\d)")
# Words that may differ without changing which license a notice names.
FREE_WORDS = {"a", "an", "the", "this", "work", "file", "code", "software", "program", "project",
              "document", "text", "library", "is", "are", "was", "licensed", "released", "available",
              "distributed", "published", "terms", "of", "and", "or", "by", "version", "v", "license",
              "international"}
# Words, besides numbers, that tell licenses of similar wording apart.
TELLING = {"not", "lesser", "affero", "gnu", "apache", "mozilla", "mit", "endorse", "advertising"}
FREE, OTHER, NEVER = 1, 10_000, 10 ** 9  # what a differing word costs
LONG = 100  # words from which numbers are those of clauses, not of versions
OTHER_SHARE = 12  # one word in so many may differ otherwise, such as a holder's name
WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
SPELLED = {"licence": "license", "licenced": "licensed", "gplv": "gpl", "lgplv": "lgpl", "agplv": "agpl"}
SCHEMA = ("doc_id long, block int, start int, end int, license string, reduction double, "
          "missing array<string>, added array<string>, text string")


def words_of(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """The words of a text in one spelling, and where they stand."""
    found = list(WORD.finditer(text))
    words = [m[0].lower().removesuffix(".0") for m in found]
    return [SPELLED.get(w, w) for w in words], [m.span() for m in found]


class Template:
    """A notice's wording, and its text as a compressor's dictionary."""

    def __init__(self, license: str, text: str):
        self.license, self.title = license, not text.rstrip().endswith(".")
        self.words = words_of(text)[0]
        self.others = len(self.words) // OTHER_SHARE
        self.free = 0 if self.title else len(self.words) // 2 + 2
        self.needed = {w for w in self.words if self.title or self.cost(w) > FREE}
        self.telling = {w for w in self.words if self.cost(w) == NEVER}
        raw = zstandard.ZstdCompressionDict(" ".join(self.words).encode(),
                                            dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=raw, write_content_size=False,
                                               write_dict_id=False)

    def cost(self, word: str) -> int:
        if word in TELLING or word[0].isdigit() and len(self.words) < LONG:
            return NEVER
        return FREE if word in FREE_WORDS else OTHER

    def possible(self, held: set[str]) -> bool:
        """Whether a text with these words can hold the notice."""
        return self.telling <= held and len(self.needed - held) <= self.others

    def places(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Spans of `words` that differ from the notice by no more than is allowed, none twice.

        The least costly alignment of the whole notice with any span, for every end of a span.
        """
        number = {w: i for i, w in enumerate(dict.fromkeys(words))}
        text = np.array([number[w] for w in words])
        prices = np.array([self.cost(w) for w in number])[text]
        before = np.concatenate([[0], np.cumsum(prices)])
        cost, start = np.zeros(len(words) + 1, np.int64), np.arange(len(words) + 1)
        at = np.arange(len(words) + 1)
        for word in self.words:
            own = self.cost(word)
            swapped = cost[:-1] + np.where(text == number.get(word, -1), 0, np.maximum(own, prices))
            dropped = cost + own
            use = np.concatenate([[False], swapped <= dropped[1:]])
            cost = np.where(use, np.concatenate([[0], swapped]), dropped)
            start = np.where(use, np.concatenate([[0], start[:-1]]), start)
            level = cost - before
            lowest = np.minimum.accumulate(level)
            origin = np.maximum.accumulate(np.where(level == lowest, at, 0))
            cost, start = lowest + before, start[origin]
        fits = np.flatnonzero((cost // OTHER <= self.others) & (cost % OTHER <= self.free)
                              & (start < at))
        taken = np.zeros(len(words), bool)
        for end in fits[np.argsort(cost[fits], kind="stable")]:
            if not taken[start[end]:end].any():
                taken[start[end]:end] = True
                yield int(start[end]), int(end)


def alone(text: str, start: int, end: int, words: set[str]) -> bool:
    """Whether the lines of a span hold no other words than `words` and free ones."""
    before = text[text.rfind("\n", 0, start) + 1:start]
    after = text[end:].split("\n", 1)[0]
    return not set(words_of(f"{before} {after}")[0]) - words - FREE_WORDS


class NoticeMatcher:
    """Finds the notices of a text and names each by its best template."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.templates = [Template(*t) for t in templates]

    def find(self, text: str) -> list[tuple]:
        """(start, end, license, reduction, missing words, added words) in text order."""
        words, spans = words_of(text)
        held, found = set(words), []
        for template in self.templates:
            if not template.possible(held):
                continue
            for a, b in template.places(words):
                start, end = spans[a][0], spans[b - 1][1]
                if template.title and not alone(text, start, end, set(template.words)):
                    continue
                raw = " ".join(words[a:b]).encode("utf-8", "surrogatepass")
                size = len(self.plain.compress(raw))
                saved = size - len(template.packer.compress(raw))
                found.append((saved, b - a, saved / size, a, b, template))
        taken, chosen = np.zeros(len(words), bool), []
        for _, _, reduction, a, b, template in sorted(found, key=lambda f: f[:3], reverse=True):
            if taken[a:b].any():
                continue
            taken[a:b] = True
            missing, added = [], []
            steps = difflib.SequenceMatcher(None, template.words, words[a:b], autojunk=False)
            for step, i, j, k, m in steps.get_opcodes():
                if step != "equal":
                    missing += template.words[i:j]
                    added += words[a + k:a + m]
            chosen.append((spans[a][0], spans[b - 1][1], template.license, reduction, missing, added))
        return sorted(chosen, key=lambda c: c[:2])


def notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every license notice in `docs` (doc_id, text).

    Returns doc_id, block (its number among the document's notices), start and end (code points),
    license, reduction (the share of the compressed size that the template saves), missing and added
    (the words that differ from the template), and text.  Null and empty texts have no notices;
    repeated rows report theirs each time.
    """
    wanted = templates or TEMPLATES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = NoticeMatcher(wanted)
        for batch in batches:
            found = []
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = value.as_py() or ""
                for number, (a, b, *hit) in enumerate(matcher.find(text)):
                    found.append((doc_id, number, a, b, *hit, text[a:b]))
            columns = list(zip(*found)) or [[]] * 9
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.float64(),
                     pa.list_(pa.string()), pa.list_(pa.string()), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                [c.split()[0] for c in SCHEMA.split(", ")])

    text = F.col("text").cast("string")
    marked = F.lower(text).rlike(MARKS)
    return docs.where(marked).select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        run, SCHEMA)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of all documents."""
    return notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
