"""Licence text and notices inside documents, found with one automaton of all templates.

The words of every licence template and notice, one after the other, make one suffix
automaton. A document's words stream through it; at each word the automaton knows the longest
run of words up to there that some template contains. Runs that cannot grow are chained, in
the order of document and template, into spans that cover a template.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinara.llm.automaton import SuffixAutomaton, suffix_automaton
from opinara.llm.stages import row_type
from opinara.llm.words import ALNUM, Words, find_words, slices

#: Names that say under which licence a text stands, wherever they occur.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening paragraphs of public licences and their usual short notices; whole texts are in files.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
            "later version."),
    *((label, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General "
              f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at your "
              "option) any later version.")
      for label, work, name, version in (("lgpl", "library", "Lesser", "2.1"), ("lgpl", "program", "Lesser", "3"), ("agpl", "program", "Affero", "3"))),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
            "distributed with this file, You can obtain one at"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("all-rights-reserved", "All rights reserved"),
)
#: Words of a whole licence text that tell the licence, however long the text is, and the least
#: share of them among the words from the first to the last.
LEAST_PART = 50
LEAST_DENSITY = 0.8
#: Words of a run that counts towards a template, and words that may lie between two runs.
LEAST_RUN = 3
MAX_GAP = 12


@dataclass(frozen=True)
class LicenceIndex:
    """The automaton of all templates and phrases.

    ``vocabulary`` has the sorted hashes of their words, whose places are the automaton's
    symbols, and ``pairs`` the neighbouring symbols. ``phrases_at`` lists, per state, the
    phrases (words, label) that end there; ``ends`` where in each template a state's run ends.
    """

    automaton: SuffixAutomaton
    vocabulary: np.ndarray
    pairs: np.ndarray
    phrases_at: dict[int, list[tuple[int, str]]]
    ends: list[dict[int, int]]
    labels: tuple[str, ...]
    sizes: tuple[int, ...]


def whole_texts() -> list[tuple[str, str]]:
    """Labels and full texts of common licences, from files named by label and version."""
    texts = sorted((files("opinara.llm") / "licence_texts").iterdir(), key=lambda file: file.name)
    return [(file.name.split("-")[0], file.read_text(encoding="utf-8")) for file in texts]


def build_index(phrases: Mapping[str, str] = PHRASES, templates: Sequence[tuple[str, str]] | None = None) -> LicenceIndex:
    """Index templates (label, text), by default notices and whole licences, and phrases (text to
    label) of two words or more."""
    templates = [*TEMPLATES, *whole_texts()] if templates is None else templates
    texts = [text for _, text in templates] + list(phrases)
    words = find_words(pa.array(texts), ALNUM)
    if (words.counts() < 2).any():
        raise ValueError("phrases and templates need two words or more")
    vocabulary = np.unique(words.hash)
    symbols = np.searchsorted(vocabulary, words.hash)
    parts = [symbols[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    # Negative symbols part the texts: no document word has them.
    automaton = suffix_automaton([c for i, part in enumerate(parts) for c in (*part, -1 - i)])
    ends: list[dict[int, int]] = [{} for _ in automaton.steps]
    phrase_states = defaultdict(list)
    for i, part in enumerate(parts):
        state = 0
        for at, c in enumerate(part, 1):
            state = automaton.steps[state][c]
            if i < len(templates):
                ends[state].setdefault(i, at)
        if i >= len(templates):
            phrase_states[state].append((len(part), phrases[texts[i]]))
    phrases_at = {}
    for state in sorted(range(1, len(ends)), key=automaton.length.__getitem__):
        above = automaton.link[state]
        if found := phrase_states.get(state, []) + phrases_at.get(above, []):
            phrases_at[state] = found
    for state in sorted(range(1, len(ends)), key=automaton.length.__getitem__, reverse=True):
        for i, at in ends[state].items():
            ends[automaton.link[state]].setdefault(i, at)
    pairs = np.unique(np.concatenate([np.array(p[:-1]) * len(vocabulary) + p[1:] for p in parts]))
    return LicenceIndex(automaton, vocabulary, pairs, phrases_at, ends, tuple(label for label, _ in templates),
                        tuple(len(p) for p in parts[:len(templates)]))


def known_stretches(index: LicenceIndex, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of words whose neighbours all stand together in the index: symbols, begins, ends.

    Every run of two words or more that a template contains lies within one.
    """
    if len(words.hash) < 2:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, int)
    at = np.minimum(np.searchsorted(index.vocabulary, words.hash), len(index.vocabulary) - 1)
    known = index.vocabulary[at] == words.hash
    owner = words.owner()
    joined = known[:-1] & known[1:] & (owner[:-1] == owner[1:]) & np.isin(at[:-1] * len(index.vocabulary) + at[1:], index.pairs)
    edge = np.diff(np.concatenate(([0], joined.astype(np.int8), [0])))
    return at, np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + 1


def match_stretch(index: LicenceIndex, symbols: list[int], begin: int) -> tuple[list, list]:
    """Stream one stretch through the automaton.

    Returns phrases (first word, label) and the runs that cannot grow (end, words, state).
    """
    steps, link, length = index.automaton.steps, index.automaton.link, index.automaton.length
    phrases, runs = [], []
    state = size = 0
    for at, c in enumerate(symbols, begin):
        if c not in steps[state]:
            if size >= LEAST_RUN:
                runs.append((at, size, state))
            while state and c not in steps[state]:
                state = link[state]
                size = length[state]
        state = steps[state].get(c, 0)
        size = size + 1 if state else 0
        for words, label in index.phrases_at.get(state, ()):
            if words <= size:
                phrases.append((at + 1 - words, label))
    if size >= LEAST_RUN:
        runs.append((begin + len(symbols), size, state))
    return phrases, runs


def apart(chains: set[tuple[int, float, int, int, int]], least_share: float) -> list[tuple[int, float, int, int]]:
    """The chains (words covered, share, template, first word, end) that overlap no better one, in
    order of the document and without the words covered.

    More words are better, then enough of a template, then the tighter chain.
    """
    kept: list[tuple[int, int, int, float]] = []
    for _, share, i, first, end in sorted(chains, key=lambda c: (-c[0], c[1] < least_share, c[4] - c[3], c[2], c[3])):
        at = bisect_left(kept, (first,))
        if (at == 0 or kept[at - 1][1] <= first) and (at == len(kept) or kept[at][0] >= end):
            kept.insert(at, (first, end, i, share))
    return [(i, share, first, end) for first, end, i, share in kept]


def cover_templates(index: LicenceIndex, runs: list[tuple[int, int, int]], least_share: float) -> tuple[float, list[tuple[int, float, int, int]]]:
    """The largest share of a template that one chain of runs covers; and every chain that covers
    ``least_share`` of one or ``LEAST_PART`` words, and overlaps no better one: template, share,
    first word and end."""
    best = 0.0
    enough = set()
    chains: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    for end, size, state in runs:
        for i, template_end in index.ends[state].items():
            covered, first = size, end - size
            recent = [c for c in chains[i] if c[0] >= end - size - MAX_GAP]
            for chain_end, chain_at, chain_covered, chain_first in recent:
                new = min(size, end - chain_end, template_end - chain_at)
                if new > 0 and chain_covered + new > covered:
                    covered, first = chain_covered + new, chain_first
            chains[i] = [*recent, (end, template_end, covered, first)]
            share = covered / index.sizes[i]
            best = max(best, share)
            if share >= least_share or covered >= max(LEAST_PART, LEAST_DENSITY * (end - first)):
                enough.add((covered, share, i, first, end))
    return best, apart(enough, least_share)


_FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
          "score double, spans array<struct<label:string,first_word:long,end_word:long,share:double>>")


def scan_licences(documents: DataFrame, index: LicenceIndex | None = None, least_share: float = 0.6) -> DataFrame:
    """Find licence phrases and templates in ``documents`` (``doc_id``, ``text``).

    A-Z count as a-z; words are runs of ASCII letters, digits and non-ASCII characters.

    Returns one row per input row: ``n_words``; ``n_base`` places of phrases with the smallest
    and largest start (words from 0, null for none) and their ``base_labels``; ``labels``, also
    of templates of which one chain covers ``least_share`` or 50 words; ``spans`` of all those
    chains, also where a text holds a template several times, but where they overlap only of the
    one that covers most; and ``score``, the largest share of a template covered, 1 with a phrase. Null and empty texts
    have no words and score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index or build_index())

    def judge(phrases: list, runs: list, first: int) -> dict:
        best, covers = cover_templates(shared.value, runs, least_share)
        spans = [{"label": shared.value.labels[i], "first_word": a - first, "end_word": b - first, "share": share}
                 for i, share, a, b in covers]
        base = {label for _, label in phrases}
        starts = [at - first for at, _ in phrases]
        return {"n_base": len(phrases), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                "base_labels": sorted(base), "labels": sorted(base | {s["label"] for s in spans}), "spans": spans,
                "score": 1.0 if phrases else best}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), ALNUM)
                symbols, begins, ends = known_stretches(shared.value, words)
                found = defaultdict(lambda: ([], []))
                for text, a, b in zip(np.searchsorted(words.first, begins, "right") - 1, begins.tolist(), ends.tolist(), strict=True):
                    for into, new in zip(found[text], match_stretch(shared.value, symbols[a:b].tolist(), a), strict=True):
                        into.extend(new)
                nothing = judge([], [], 0)
                rows = [{"n_words": n} | (judge(*found[i], first) if i in found else nothing)
                        for i, (n, first) in enumerate(zip(words.counts().tolist(), words.first.tolist()))]
                measures = pa.RecordBatch.from_pylist(rows, schema=_FOUND_ARROW)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *measures.columns], ["doc_id", *measures.schema.names])

    return documents.select("doc_id", "text").mapInArrow(scan, row_type([documents.schema["doc_id"]], _FOUND))


_FOUND_ARROW = pa.schema([
    *((name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")),
    ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("share", pa.float64())])))])
