"""License notices in text, by exact set-similarity join with templates.

A template's words are ordered by how many documents of the corpus have them,
rarest first.  A block of text that holds enough of a template's words must
hold one of its few rarest, so only blocks around those words are compared,
and only in texts with enough of the template's words at all.  The templates
are a short fixed list that every task holds; texts never move.

Notices of related licenses share most of their words, so a text block often
meets several templates.  Every block that meets one is found; of those that
overlap, the best match alone is the notice.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Share of a template's words that a block must hold.
CONTAINMENT = 0.9

#: Phrases that name a license outright.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Opening words of public license notices, and the label each stands for.
TEMPLATES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License":
        "apache",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the"
    " Free Software Foundation": "gpl",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by"
    " the Free Software Foundation": "lgpl",
    "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by"
    " the Free Software Foundation": "agpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "has waived all copyright and related or neighboring rights to this work": "cc0",
    "licensed under CC BY 4.0": "cc-by",
    "licensed under CC BY-SA 4.0": "cc-by-sa",
    "licensed under CC BY-NC 4.0": "cc-by-nc",
    "licensed under CC BY-ND 4.0": "cc-by-nd",
    "licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
    "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
    "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
    "Lesser General Public License": "lgpl",
    "Affero General Public License": "agpl",
}

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("places", T.ArrayType(T.StructType([
        T.StructField("word", T.LongType()), T.StructField("label", T.StringType())]))),
    T.StructField("notices", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
        T.StructField("label", T.StringType()), T.StructField("containment", T.DoubleType())]))),
    T.StructField("labels", T.ArrayType(T.StringType())), T.StructField("score", T.DoubleType())])
_ARROW = pa.struct([("n_words", pa.int64()),
                    ("places", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                    ("notices", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()),
                                                    ("containment", pa.float64())]))),
                    ("labels", pa.list_(pa.string())), ("score", pa.float64())])

# Words of lower-cased UTF-8: letters, digits and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: bytes | None) -> list[bytes]:
    return _WORD.findall((text or b"").lower())  # bytes know ASCII letters only


class Template(NamedTuple):
    label: str
    words: frozenset[bytes]
    pairs: frozenset[tuple[bytes, bytes]]  # neighbours
    prefix: frozenset[bytes]  # one of these is in every block that meets the template
    need: int
    width: int


class Notice(NamedTuple):
    """Words ``start`` to before ``end`` of a text, which meet a template."""
    start: int
    end: int
    template: Template
    containment: float


class Templates:
    """Templates ready for comparison, given the corpus's word frequencies."""

    def __init__(self, templates: Mapping[str, str], frequency: Mapping[bytes, int], containment: float = CONTAINMENT):
        self.templates = []
        self.rare: set[bytes] = set()
        for text, label in templates.items():
            sequence = words_of(text.encode())
            ordered = sorted(set(sequence), key=lambda w: (frequency.get(w, 0), w))
            need = math.ceil(containment * len(ordered) - 1e-9)
            prefix = ordered[:len(ordered) - need + 1]
            self.templates.append(Template(label, frozenset(ordered), frozenset(pairwise(sequence)), frozenset(prefix),
                                           need, math.ceil(1.25 * len(sequence))))
            self.rare.update(prefix)

    def found(self, words: list[bytes], present: set[bytes]) -> list[Notice]:
        """Notices in order of place: of all blocks that meet a template, the
        best match first, each that overlaps none before it."""
        blocks = []
        for template in self.templates:
            if not template.prefix.isdisjoint(present) and len(template.words & present) >= template.need:
                blocks += self._blocks(words, template)

        def rank(block: Notice) -> tuple:
            # Words in the template's order tell "CC BY-NC 4.0", which also
            # holds all of "CC BY 4.0", and a block across two notices.
            template = block.template
            ordered = template.pairs.intersection(pairwise(words[block.start:block.end]))
            return (-block.containment, -len(ordered) / max(1, len(template.pairs)), -len(template.words),
                    block.end - block.start, block.start)

        taken, out = bytearray(len(words)), []
        for block in sorted(blocks, key=rank):
            if not any(taken[block.start:block.end]):
                taken[block.start:block.end] = b"\1" * (block.end - block.start)
                out.append(block)
        return sorted(out, key=lambda block: block.start)

    @staticmethod
    def _blocks(words: list[bytes], template: Template) -> Iterator[Notice]:
        """For each end and each sufficient number of template words, the
        shortest block, if it is no longer than the template's width."""
        latest: dict[bytes, int] = {}  # where each template word was last, in that order
        rare = -template.width
        for at, word in enumerate(words):
            if word not in template.words:
                continue
            latest.pop(word, None)
            latest[word] = at
            if word in template.prefix:
                rare = at
            if len(latest) >= template.need and at - rare < template.width:
                starts = [*reversed(latest.values())]
                for held in range(template.need, len(starts) + 1):
                    if at - starts[held - 1] < template.width:
                        yield Notice(starts[held - 1], at + 1, template, held / len(template.words))


def _phrase_places(words: list[bytes], phrases: list[tuple[list[bytes], str]]) -> list[tuple[int, str]]:
    places = []
    for phrase, label in phrases:
        at = -1
        for _ in range(words.count(phrase[0])):
            at = words.index(phrase[0], at + 1)
            if words[at:at + len(phrase)] == phrase:
                places.append((at, label))
    return places


def word_frequencies(docs: DataFrame, vocabulary: Iterable[bytes], text: str = "text") -> dict[bytes, int]:
    """Documents of the whole corpus that hold each word of a short list."""
    wanted = frozenset(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(wanted.intersection(words_of(value.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         names=["word", "n"])

    rows = (docs.select(F.col(text).cast("binary")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())  # at most the vocabulary
    return {bytes(r["word"]): r["n"] for r in rows}


def license_notices(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, phrases: Mapping[str, str] = PHRASES,
                    containment: float = CONTAINMENT, text: str = "text") -> Column:
    """(n_words, places, notices, labels, score) of a text column of ``docs``.

    ``places`` has each phrase by its first word, ``notices`` the words from
    ``start`` to before ``end`` of every notice with its label and the share of
    its template that it holds.  ``labels`` are the sorted labels of both: the
    notice of the Lesser GPL also names the GPL.  ``score`` is the largest share of a template
    found (1 for a phrase, 0 for none).  Null texts have no words.
    """
    frequency = word_frequencies(docs, {w for t in templates for w in words_of(t.encode())}, text)
    ready = Templates(templates, frequency, containment)
    spelled = [(words_of(phrase.encode()), label) for phrase, label in phrases.items()]
    last = {phrase[-1] for phrase, _ in spelled}

    @F.arrow_udf(RESULT)
    def scanned(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            words = words_of(value.as_py())
            present = set(words)
            places = [] if last.isdisjoint(present) else _phrase_places(words, spelled)
            found = [] if ready.rare.isdisjoint(present) else ready.found(words, present)
            out.append({"n_words": len(words), "places": [{"word": at, "label": label} for at, label in places],
                        "notices": [{"start": n.start, "end": n.end, "label": n.template.label,
                                     "containment": n.containment} for n in found],
                        "labels": sorted({label for _, label in places} | {n.template.label for n in found}),
                        "score": 1.0 if places else max((n.containment for n in found), default=0.0)})
        return pa.array(out, _ARROW)

    return scanned(F.col(text).cast("binary"))
