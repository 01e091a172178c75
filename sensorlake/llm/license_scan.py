"""Licence scans: licence notices and phrases in texts, by matching statistics.

The words of all notices and phrases form one generalised suffix automaton.
Streaming a text through it gives, at every word, the longest run of words that
also stands in a notice. Long runs in the same notice are chained into a span;
the share of the notice's words that a span covers decides on its label.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.storage import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: (phrase, label): found wherever the words stand together.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: (notice, label): found when enough of the notice is there.
NOTICES = (
    ("Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.", "apache"),
    ("Licensed under the Apache License, Version 2.0.", "apache"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.", "mit"),
    ("Released under the MIT License.", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted.", "bsd"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.", "gpl"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl"),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
    ("Licensed under CC BY-SA 4.0.", "cc-by-sa"),
    ("This is free and unencumbered software released into the public domain.", "public-domain"),
)
#: Runs of fewer words are chance; runs of a notice further apart than this are not one span.
LEAST_RUN, MOST_GAP = 3, 12
LEAST_COVERAGE = 0.75

LICENSE_PHRASES_SQL = r"""
WITH words AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
  FROM documents
), places AS (
  SELECT doc_id, w, list_filter(range(len(w)), lambda i: w[i+1:i+2] = ['cc', 'by']) AS cc,
         list_filter(range(len(w)), lambda i: w[i+1:i+3] = ['general', 'public', 'license']) AS gpl,
         list_filter(range(len(w)), lambda i: w[i+1:i+3] = ['all', 'rights', 'reserved']) AS res
  FROM words
)
SELECT doc_id, len(w) AS n_words, len(cc) + len(gpl) + len(res) AS n_base,
       list_min(cc || gpl || res) AS first_word, list_max(cc || gpl || res) AS last_word,
       concat_ws(',', CASE WHEN len(cc) > 0 THEN 'cc-by' END, CASE WHEN len(gpl) > 0 THEN 'gpl' END,
                 CASE WHEN len(res) > 0 THEN 'reserved' END) AS base_labels
FROM places
"""


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


class NoticeAutomaton:
    """Suffix automaton over the words of several notices and phrases.

    ``longest[s]`` is the length of state s's longest run of words, ``link[s]``
    the state of its longest suffix that goes on in another way, ``ends[s]``
    where its runs end in each notice, and ``phrases[s]`` the phrases that end there.
    """

    def __init__(self, notices: Iterable[tuple[str, str]], phrases: Iterable[tuple[str, str]]):
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.notices = [(words_of(text), label) for text, label in notices]
        self.wanted = [(words_of(text), label) for text, label in phrases]
        for sequence, _ in self.notices + self.wanted:
            last = 0
            for word in sequence:
                last = self._append(last, word)
        self.ends: list[dict[int, list[int]]] = [{} for _ in self.link]
        self.phrases: list[list[int]] = [[] for _ in self.link]
        for k, (sequence, _) in enumerate(self.notices):
            state = 0
            for end, word in enumerate(sequence):
                state = above = self.steps[state][word]
                while above > 0:
                    self.ends[above].setdefault(k, []).append(end)
                    above = self.link[above]
        for k, (sequence, _) in enumerate(self.wanted):
            state = 0
            for word in sequence:
                state = self.steps[state][word]
            self.phrases[state].append(k)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.phrases[state] = self.phrases[state] + self.phrases[max(0, self.link[state])]
        self.known = frozenset(self.steps[0])

    def _append(self, last: int, word: bytes) -> int:
        """The state of the run at ``last`` followed by ``word``, made if needed."""
        if word in self.steps[last]:
            there = self.steps[last][word]
            return there if self.longest[there] == self.longest[last] + 1 else self._split(last, word, there)
        new = self._state({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            there = self.steps[last][word]
            self.link[new] = there if self.longest[there] == self.longest[last] + 1 else self._split(last, word, there)
        return new

    def _split(self, last: int, word: bytes, there: int) -> int:
        """A state of its own for the shorter runs of ``there``."""
        short = self._state(dict(self.steps[there]), self.link[there], self.longest[last] + 1)
        self.link[there] = short
        while last >= 0 and self.steps[last].get(word) == there:
            self.steps[last][word] = short
            last = self.link[last]
        return short

    def _state(self, steps: dict[bytes, int], link: int, longest: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.link) - 1

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrases as (phrase, first word), and long runs as (state, length, last word)."""
        found, runs = [], []
        state = length = 0
        steps, link, longest, phrases, known = self.steps, self.link, self.longest, self.phrases, self.known
        for at, word in enumerate(words):
            if word not in known:
                if length >= LEAST_RUN:
                    runs.append((state, length, at - 1))
                state = length = 0
                continue
            if word not in steps[state]:
                if length >= LEAST_RUN:
                    runs.append((state, length, at - 1))
                while word not in steps[state]:
                    state = link[state]
                    length = longest[state]
            state = steps[state][word]
            length += 1
            for k in phrases[state]:
                if len(self.wanted[k][0]) <= length:
                    found.append((k, at + 1 - len(self.wanted[k][0])))
        if length >= LEAST_RUN:
            runs.append((state, length, len(words) - 1))
        return found, runs

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chained runs as (label, first word, last word, share of the notice covered).

        A chain goes on only with a later part of its notice, wherever that part is repeated.
        """
        chains: dict[int, list[tuple[int, int, int, set[int]]]] = defaultdict(list)
        for state, length, last in runs:
            for k, ends in self.ends[state].items():
                first, end, before = last + 1 - length, ends[0], set()
                if chains[k] and first - chains[k][-1][1] <= MOST_GAP:
                    later = [x for x in ends if x > chains[k][-1][2]]
                    if later:
                        first, _, _, before = chains[k].pop()
                        end = later[0]
                chains[k].append((first, last, end, before | set(range(end + 1 - length, end + 1))))
        return sorted(
            (self.notices[k][1], first, last, len(covered) / len(self.notices[k][0])) for k, own in chains.items() for first, last, _, covered in own
        )


SCANNED = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label: string, first: long, last: long, coverage: double>>"
)


def scan_licenses(
    docs: DataFrame, text_col: str = "text", notices: Iterable[tuple[str, str]] = NOTICES, phrases: Iterable[tuple[str, str]] = PHRASES
) -> DataFrame:
    """``docs`` with the licences that each text names.

    Added columns: n_words; n_base, first_word and last_word, the number of
    phrases and the smallest and largest of their first words, counted from 0;
    base_labels and labels, those of the phrases and of phrases and notices,
    distinct, sorted and joined by commas; score, the largest share of a notice
    that the text covers, 1 at a phrase; and spans, the notices found. Null and
    empty texts have no words, empty labels and score 0.
    """
    automaton = NoticeAutomaton(notices, phrases)

    @F.arrow_udf(SCANNED)
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = words_of(text.as_py())
            found, runs = automaton.scan(words)
            spans = [x for x in automaton.spans(runs) if x[3] >= LEAST_COVERAGE]
            base = {automaton.wanted[k][1] for k, _ in found}
            starts = [at for _, at in found]
            out.append(
                {
                    "n_words": len(words),
                    "n_base": len(found),
                    "first_word": min(starts, default=None),
                    "last_word": max(starts, default=None),
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | {x[0] for x in spans})),
                    "score": 1.0 if found else max((x[3] for x in automaton.spans(runs)), default=0.0),
                    "spans": [dict(zip(("label", "first", "last", "coverage"), x)) for x in spans],
                }
            )
        span = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("coverage", pa.float64())])
        numbers = [(x, pa.int64()) for x in ("n_words", "n_base", "first_word", "last_word")]
        strings = [("base_labels", pa.string()), ("labels", pa.string())]
        return pa.array(out, pa.struct([*numbers, *strings, ("score", pa.float64()), ("spans", pa.list_(span))]))

    found = docs.withColumn("__found", scan(F.coalesce(F.col(text_col), F.lit(""))))
    names = [x.split()[0] for x in SCANNED.split(", ")[:7]] + ["spans"]
    return found.withColumns({x: F.col(f"__found.{x}") for x in names}).drop("__found")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
