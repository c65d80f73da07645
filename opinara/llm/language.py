"""Language of a text, from how few phrases of each language it can be parsed into.

For every language a suffix automaton of sample text recognises exactly the strings that
occur in the sample. A text is cut greedily into the longest phrases the automaton knows.
Text of the sample's own language needs the fewest phrases; counts are normalised by the
size of the sample, since a larger one knows longer phrases by chance.

Many pieces of many texts walk through the automata side by side, one byte at a time, as
NumPy lookups. A piece holds at most ``PIECE`` bytes, so long texts need no longer walks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinara.llm.automaton import suffix_automaton
from opinara.llm.labelled import sample_per_label, with_texts
from opinara.llm.stages import row_type
from opinara.llm.words import slices, text_bytes

PIECE = 192
#: Marks a transition that had to start a new phrase.
CUT = np.int32(1 << 30)


@dataclass(frozen=True)
class LanguageModel:
    """Automata of all languages, one after the other, in one transition table.

    ``codes`` maps bytes to columns of ``steps``; ``roots`` holds each language's first state.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    steps: np.ndarray
    roots: np.ndarray
    weights: np.ndarray


def plain(text) -> F.Column:
    """Lower case, with every run of ASCII characters other than letters as one space."""
    return F.regexp_replace(F.lower(text), r"[\x00-\x60\x7B-\x7F]+", " ")


def build_model(samples: dict[str, bytes]) -> LanguageModel:
    """A model of languages from sample texts in the form that :func:`plain` gives."""
    languages = tuple(sorted(samples))
    codes = np.zeros(256, np.int32)
    known = sorted(set(b"".join(samples.values())))
    codes[known] = np.arange(1, len(known) + 1)
    tables, roots, states = [], [], 0
    for language in languages:
        automaton = suffix_automaton(samples[language]).steps
        first = np.full(len(known) + 1, states, np.int32) | CUT
        for c, to in automaton[0].items():
            first[codes[c]] = (states + to) | CUT
        table = np.tile(first, (len(automaton), 1))
        for state, out in enumerate(automaton):
            for c, to in out.items():
                table[state, codes[c]] = states + to
        tables.append(table)
        roots.append(states)
        states += len(automaton)
    sizes = np.array([max(len(samples[x]), 2) for x in languages], float)
    return LanguageModel(languages, codes, np.concatenate(tables) if tables else np.zeros((0, 1), np.int32),
                         np.array(roots, np.int32), np.log2(sizes))


def phrase_counts(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Phrases that each text (row) needs in each language (column)."""
    data, offsets = text_bytes(texts)
    width = model.steps.shape[1]
    pieces = -(-np.diff(offsets) // PIECE)
    owner = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = offsets[owner] + nth * PIECE
    size = np.minimum(offsets[owner + 1] - begin, PIECE)
    order = np.argsort(-size, kind="stable")
    owner, begin, size = owner[order], begin[order], size[order]
    steps, codes = model.steps.ravel(), model.codes[data]
    state = np.repeat(model.roots[:, None], len(owner), axis=1)
    cuts = np.ones(state.shape, np.int32)
    for i in range(int(size[0]) if len(size) else 0):
        live = np.searchsorted(-size, -i)
        to = steps[state[:, :live] * width + codes[begin[:live] + i]]
        cuts[:, :live] += to >> 30
        state[:, :live] = to & (CUT - 1)
    return np.stack([np.bincount(owner, row, len(texts)) for row in cuts], axis=1)


def fit_languages(documents: DataFrame, labels: DataFrame, texts_per_language: int = 60,
                  bytes_per_text: int = 300) -> LanguageModel:
    """Fit a model on documents whose language is known (``labels``: ``doc_id``, ``label``).

    Each language's sample is bounded: one passage of at most ``bytes_per_text`` characters
    from each of at most ``texts_per_language`` documents.
    """
    sample = with_texts(documents, sample_per_label(labels, texts_per_language)).withColumn("text", plain("text"))
    room = F.greatest(F.length("text") - bytes_per_text, F.lit(0)) + 1
    passages = sample.select("label", "doc_id", F.expr("text").substr(F.pmod(F.xxhash64("doc_id"), room).cast("int") + 1,
                                                                      F.lit(bytes_per_text)).alias("passage"))
    samples: dict[str, bytes] = {}
    for row in sorted(passages.where("passage IS NOT NULL").collect()):
        samples[row["label"]] = samples.get(row["label"], b"") + row["passage"].encode() + b" "
    return build_model(samples)


def identify_languages(documents: DataFrame, model: LanguageModel, unknown: str = "und") -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the margin by which the best language needs fewer phrases than
    the next one. Texts that are null or have no letter, and all texts where no language was
    learned, get ``unknown`` and score 0. Ties go to the language that sorts first.
    """
    kept = [f for f in documents.schema.fields if f.name != "text"]
    shared = documents.sparkSession.sparkContext.broadcast(model)
    count = len(model.languages)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                has_letter = part.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
                names = np.full(part.num_rows, unknown, object)
                score = np.zeros(part.num_rows)
                if count and part.num_rows:
                    costs = phrase_counts(shared.value, part.column("text")) * shared.value.weights
                    best = np.argmin(costs, axis=1)
                    names[has_letter] = np.array(shared.value.languages, object)[best[has_letter]]
                    ranked = np.sort(costs, axis=1)
                    margin = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if count > 1 else np.ones(len(costs))
                    score[has_letter] = margin[has_letter]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), pa.array(names, pa.string()), pa.array(score)],
                    [*(f.name for f in kept), "lang_pred", "score"])

    return (documents.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
            .withColumn("text", plain("text")).mapInArrow(parse, row_type(kept, "lang_pred string, score double")))
