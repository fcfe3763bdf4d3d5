"""Find licence notices: standard wordings with optional and replaceable regions.

A template is a notice in plain words with markup: ``<<beginOptional>>`` ... ``<<endOptional>>``
encloses wording that may be left out, and ``<<var;words=1-3>>`` stands for that many words of
any kind, such as a name or a year. All templates and plain phrases are compiled into one
automaton over words, which reads each text once; a notice is accepted where its mandatory
wording stands word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from encore.llm.words import LOWER_WORD_CHARS, encoded

#: Phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices by licence identifier.
TEMPLATES = (
    ("Apache-2.0", "licensed under the <<beginOptional>>terms of the<<endOptional>> Apache License, Version 2.0"),
    ("MIT", "under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "<<var;words=1-8>> and associated documentation files (the <<var;words=1-2>>), to deal in the <<var;words=1-2>> "
            "without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the <<var;words=1-2>>"),
    ("GPL-2.0", "GNU General Public License <<beginOptional>>as published by the Free Software Foundation; either"
                "<<endOptional>> version 2"),
    ("GPL-3.0", "GNU General Public License <<beginOptional>>as published by the Free Software Foundation, either"
                "<<endOptional>> version 3"),
    ("CC-BY-4.0", "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> CC BY-NC 4.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
)

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;words=(\d+)-(\d+))>>")
#: Remembered word-set states before the memory of them is started afresh.
_MOST_STATES = 20_000


def words_of(text: str | None) -> list[bytes]:
    return encoded(text).translate(LOWER_WORD_CHARS).split()


class _State(dict):
    """Next states by word number (None: a word of no template), and what ends here."""

    def __init__(self, automaton: "NoticeAutomaton", places: frozenset):
        super().__init__()
        self.automaton, self.places = automaton, places
        self.ends = tuple(sorted({automaton.ends[p] for p in places if p in automaton.ends}))

    def __missing__(self, word):
        self[word] = found = self.automaton.step(self.places, word)
        return found


@dataclass
class NoticeAutomaton:
    """Places in all templates, joined in one machine that starts a match at every word.

    ``arrows[p]`` lists (word number or None for any word, next place); ``skips[p]`` lists places
    reached without a word; ``ends[p]`` is the number of the pattern that ends at p.
    """

    numbers: dict[bytes, int] = field(default_factory=dict)
    arrows: list[list] = field(default_factory=list)
    skips: list[list] = field(default_factory=list)
    ends: dict[int, int] = field(default_factory=dict)
    starts: list[int] = field(default_factory=list)
    states: dict[frozenset, _State] = field(default_factory=dict)

    def _place(self) -> int:
        self.arrows.append([])
        self.skips.append([])
        return len(self.arrows) - 1

    def _words(self, at: int, words: list) -> int:
        for word in words:
            after = self._place()
            self.arrows[at].append((word if word is None else self.numbers.setdefault(word, len(self.numbers)), after))
            at = after
        return at

    def add(self, pattern: int, template: str) -> None:
        """Compile one template; optional regions may be nested."""
        at, opened, read = self._place(), [], 0
        self.starts.append(at)
        for mark in _MARKUP.finditer(template):
            at = self._words(at, words_of(template[read:mark.start()]))
            read = mark.end()
            if mark[1] == "beginOptional":
                opened.append(at)
            elif mark[1] == "endOptional":
                after = self._place()
                self.skips[at].append(after)
                self.skips[opened.pop()].append(after)
                at = after
            else:
                least, most = int(mark[2]), int(mark[3])
                at, end = self._words(at, [None] * least), self._place()
                for _ in range(most - least):
                    self.skips[at].append(end)
                    at = self._words(at, [None])
                self.skips[at].append(end)
                at = end
        if opened:
            raise ValueError(f"an optional region does not end: {template}")
        self.ends[self._words(at, words_of(template[read:]))] = pattern

    def _closed(self, places) -> frozenset:
        known, todo = set(places), list(places)
        while todo:
            for after in self.skips[todo.pop()]:
                if after not in known:
                    known.add(after)
                    todo.append(after)
        return frozenset(known)

    def _state(self, places) -> _State:
        closed = self._closed(places)
        if closed not in self.states:
            if len(self.states) >= _MOST_STATES:
                self.states.clear()
            self.states[closed] = _State(self, closed)
        return self.states[closed]

    def start(self) -> _State:
        return self._state(self.starts)

    def step(self, places: frozenset, word: int | None) -> _State:
        return self._state(self.starts + [after for p in places for on, after in self.arrows[p] if on is None or on == word])


def compiled(templates, phrases) -> NoticeAutomaton:
    """One automaton; patterns are numbered phrases first, then templates."""
    machine = NoticeAutomaton()
    for number, text in enumerate([*phrases, *(notice for _, notice in templates)]):
        machine.add(number, text)
    return machine


def notices(words: list[bytes], machine: NoticeAutomaton) -> list[tuple[int, int]]:
    """(last word's position, pattern) of every place where a pattern ends, in one pass over the words."""
    found, state = [], machine.start()
    for at, number in enumerate(map(machine.numbers.get, words)):
        state = state[number]
        if state.ends:
            found.extend((at, pattern) for pattern in state.ends)
    return found


def license_notices(spark: SparkSession, text: Column, templates=TEMPLATES, phrases=None) -> Column:
    """Struct of what a text says about its licence.

    n_words, n_base (places where a phrase stands), first_word and last_word (where the first
    and the last of them start; null without any), base_labels and labels (sorted,
    comma-joined; labels adds the identifiers of accepted templates) and score: 1 with an
    accepted template, 0.5 with phrases only, else 0. A null or empty text has no words and
    no labels.
    """
    phrases = PHRASES if phrases is None else phrases
    lengths = [len(words_of(phrase)) for phrase in phrases]
    labels = [*phrases.values(), *(label for label, _ in templates)]

    @F.pandas_udf("n_words BIGINT, n_base BIGINT, first_word BIGINT, last_word BIGINT, base_labels STRING, labels STRING, score DOUBLE")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machine = compiled(templates, phrases)
        for texts in batches:
            rows = []
            for value in texts:
                words = words_of(value)
                found = notices(words, machine)
                starts = [at - lengths[p] + 1 for at, p in found if p < len(lengths)]
                base = {labels[p] for _, p in found if p < len(lengths)}
                every = {labels[p] for _, p in found}
                rows.append((len(words), len(starts), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted(every)),
                             1.0 if any(p >= len(lengths) for _, p in found) else 0.5 if found else 0.0))
            frame = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text)
