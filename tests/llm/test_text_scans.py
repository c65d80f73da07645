"""Scans of single texts against brute force: benchmark overlap, quality counts, licences, passages, token files."""

from __future__ import annotations

import argparse
import importlib
import inspect
import os
import random
import re
import statistics
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from opinara.llm.automaton import suffix_automaton
from opinara.llm.compression_bands import compression_rules, measure_texts, within_bands
from opinara.llm.contamination import benchmark_overlap
from opinara.llm.jobs import repeated_passages_job
from opinara.llm.licences import PHRASES, TEMPLATES, scan_licences, whole_texts
from opinara.llm.repeated_passages import remove_passages, repeated_passages
from opinara.llm.token_files import Boundaries, WordEncoder, token_documents, write_tokens
from opinara.session import scratch_path

ODD = [None, "", " \n\t", "One", "é É ñ", "a b c d e f g h i", "x " * 30000, "　wide  spaces \x1c here ", "<|endoftext|> it's 12,3", "tail "]
ALNUM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS n_words", "'x' AS labels", "'y' AS ref")


def invented(rng, n, size=300):
    return " ".join(rng.choices([f"W{i}" if i % 9 else f"w{i}.\n" for i in range(size)], k=n))


def test_benchmark_overlap(spark):
    rng = random.Random(5)
    items = [invented(rng, n) for n in (40, 13, 14, 5, 1)] + [None, "", "..."]
    texts = [*ODD]
    for _ in range(60):
        parts = [invented(rng, rng.randrange(30))]
        for item in rng.sample(items[:5], 2):
            words = item.split()
            begin = rng.randrange(len(words))
            parts += [" ".join(words[begin:begin + rng.choice([12, 13, 20])]), invented(rng, rng.randrange(20))]
        texts.append(" ".join(parts))
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(ALNUM, folded(text))
        hit, found = set(), set()
        for k, item in enumerate(items):
            own = re.findall(ALNUM, folded(item))
            size = min(13, len(own))
            windows = {tuple(own[a:a + size]) for a in range(len(own) - size + 1)} if own else set()
            for a in range(len(words) - size + 1 if windows else 0):
                if tuple(words[a:a + size]) in windows:
                    hit.update(range(a, a + size))
                    found.add(str(k))
        expected.append((i, len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted(map(tuple, benchmark_overlap(table(spark, texts), benchmark).collect())) == expected
    nothing = benchmark_overlap(table(spark, texts), benchmark.limit(0)).collect()
    assert len(nothing) == len(texts) and not any(r["n_hit"] for r in nothing)


def test_quality_counts(spark):
    rng = random.Random(6)
    texts = [*ODD, "a\na\n \n \na b\n a", "#1 $2 <b>\n" * 3]
    for _ in range(40):
        part = invented(rng, rng.choice([7, 8, 9, 30]), 12)
        texts.append(invented(rng, 20) + " " + " ".join([part] * rng.choice([1, 2, 3])))
    rows = {r["doc_id"]: r for r in compression_rules(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[a:a + 8]) for a in range(len(words) - 7)]
        counts = {w: windows.count(w) for w in windows} if len(windows) < 5000 else dict.fromkeys(windows, 2)
        repeated = {a + k for a, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        row = rows[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected, i
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_compression_rejects_garbled_text(spark):
    rng = random.Random(7)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(900))
    noise = " ".join("".join(rng.choices("".join(map(chr, range(33, 127))), k=12)) for _ in range(900))
    kept = {r["doc_id"]: r["kept"] for r in compression_rules(table(spark, [prose, noise, prose[:3000] + noise])).collect()}
    assert kept == {0: True, 1: False, 2: False}


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"])
def test_compression_rejects_random_letters(spark, letters):
    """The garbled texts are made up for the test."""
    rng = random.Random(10)
    texts = [" ".join("".join(rng.choices(letters, k=rng.randrange(2, 10))) for _ in range(n)) for n in (200, 1000, 20000)]
    short = "".join(rng.choices("".join(map(chr, range(33, 127))), k=200))
    texts.append(" ".join(short[i:i + 8] for i in range(0, 200, 8)))
    assert not any(r["kept"] or r["base_failed"] for r in compression_rules(table(spark, texts)).collect())


def test_compression_keeps_prose(spark):
    text = " ".join(inspect.cleandoc(m.__doc__) for m in (argparse, random, re, statistics, textwrap.TextWrapper, zlib.compressobj))
    texts = [text[:n] for n in (180, 300, 600, 1300, 2500, 5000)]
    assert all(r["kept"] for r in compression_rules(table(spark, texts)).collect())


def test_compression_keeps_long_prose(spark):
    """English documentation, and Hindi-like text that is made up for the test. Documentation repeats
    many phrases, which other rules judge."""
    modules = [importlib.import_module(m) for m in ("argparse", "asyncio", "collections", "decimal", "logging", "pathlib", "random", "statistics",
                                                    "subprocess", "tarfile", "threading", "unittest", "numpy", "pandas", "pyarrow")]
    found = (inspect.getdoc(x) or "" for m in modules for _, x in [("", m), *inspect.getmembers(m, callable)])
    english = "\n\n".join(dict.fromkeys(d for d in found if len(d) > 300))[:400_000]
    rng = random.Random(14)
    syllables = [a + b for a in "कखगचजटडतदनपबमयरलवसह" for b in ["", "ा", "ि", "ी", "े", "ो", "ं"]]
    vocabulary = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(3000)]
    hindi = " ".join(rng.choices(vocabulary, [1 / k for k in range(1, 3001)], k=5000))
    assert len(english) > 300_000 and len(hindi.encode()) > 50_000
    again = english[5000:9000] * 20
    measured = measure_texts(table(spark, [english, hindi, again]).select("doc_id", "text")).select("doc_id", within_bands().alias("ordinary"))
    assert {r["doc_id"]: r["ordinary"] for r in measured.collect()} == {0: True, 1: True, 2: False}


def test_licences(spark):
    rng = random.Random(8)
    phrases = list(PHRASES)
    texts = [*ODD, "cc", "CC-BY-NC cc by cc by", "the GNU General Public License, version 3, or the Apache License"]
    for _ in range(60):
        parts = [rng.choice([invented(rng, 4), rng.choice(phrases).title(), "gnu general", "public license", "apache"]) for _ in range(9)]
        texts.append(" ".join(parts))
    texts += [invented(rng, 5) + " " + text + " " + invented(rng, 5) for _, text in TEMPLATES]
    rows = {r["doc_id"]: r for r in scan_licences(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(ALNUM, folded(text))
        places = [(a, label) for phrase, label in PHRASES.items() for a in range(len(words)) if words[a:a + len(phrase.split())] == phrase.split()]
        starts = [a for a, _ in places]
        row = rows[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places})), i
        assert set(row["base_labels"]) <= set(row["labels"]) and 0 <= row["score"] <= 1
    for i, (label, _) in enumerate(TEMPLATES, len(texts) - len(TEMPLATES)):
        assert label in rows[i]["labels"], label


def test_every_copy_of_a_notice_has_a_span(spark):
    rng = random.Random(13)
    notice = dict(TEMPLATES)["isc"]
    size = len(re.findall(ALNUM, notice))
    part = " ".join(notice.split()[:size * 3 // 4])
    row = scan_licences(table(spark, [" ".join([notice, invented(rng, 50), notice, notice, invented(rng, 3), part])])).first()
    found = [(s["first_word"], s["end_word"]) for s in row["spans"] if s["label"] == "isc"]
    gap = len(re.findall(ALNUM, folded(" ".join([notice, invented(random.Random(13), 50)]))))
    assert len(found) == 4 and found[:3] == [(0, size), (gap, gap + size), (gap + size, gap + 2 * size)]


def test_whole_licences_and_their_parts(spark):
    whole = whole_texts()
    parts = [(label, text[len(text) // 2:len(text) // 2 + 3000]) for label, text in whole if label in ("apache", "gpl", "mpl", "mit", "bsd")]
    notices = [(label, text) for label, text in TEMPLATES if label in ("lgpl", "agpl", "gpl")]
    cases = [*whole, *parts, *notices]
    prose = " ".join(inspect.getdoc(m) for m in (argparse, random, re, statistics, textwrap.TextWrapper))
    *rows, last = scan_licences(table(spark, [text for _, text in cases] + [prose]).coalesce(1)).orderBy("doc_id").collect()
    for (label, text), row in zip(cases, rows, strict=True):
        assert {s["label"] for s in row["spans"]} == {label}, (label, text[:80], row["spans"])
        assert sum(s["end_word"] - s["first_word"] for s in row["spans"]) > 0.9 * row["n_words"] - 5, label
    assert last["spans"] == []


def test_automaton_knows_every_substring():
    text = "abcbcabbca"
    a = suffix_automaton(text)
    known = {text[i:j] for i in range(len(text)) for j in range(i + 1, len(text) + 1)}
    for word in known | {"cc", "acb", "bcabc"}:
        state = 0
        for c in word:
            state = a.steps[state].get(c) if state is not None else None
        assert (state is not None) == (word in known)


def test_repeated_passages(spark):
    rng = random.Random(9)
    passage = [invented(rng, 60, 5000).replace("\n", " ") for _ in range(6)]
    texts = [*ODD] + [f"{invented(rng, 9, 10**5)} {passage[i % 6].upper()} {invented(rng, 9, 10**5)}" for i in range(30)]
    docs = table(spark, texts)
    found = repeated_passages(docs)
    repeats = {r["doc_id"]: r for r in found.where(f"doc_id >= {len(ODD)}").collect()}
    assert sorted(repeats) == list(range(len(ODD) + 6, len(texts)))
    for i, row in repeats.items():
        cut = texts[i][row["start"]:row["end"]]
        assert row["first_doc_id"] < i and (i - row["first_doc_id"]) % 6 == 0
        strangers = set(cut.split()) - set(passage[(i - len(ODD)) % 6].upper().split())
        assert len(strangers) <= 3 and len(cut.split()) == row["n_words"] >= 20
    for row in remove_passages(docs, found).collect():
        text = texts[row["doc_id"]]
        assert row["text"] == (None if text is None else "".join(text[a:b] for a, b in row["kept_spans"])) or text is None
    assert repeated_passages(docs.limit(0)).count() == 0


def test_phrases_of_several_texts_are_no_passage(spark):
    rng = random.Random(11)
    phrases = [invented(rng, 12, 10**5).replace("\n", " ") for _ in range(12)]
    passage = invented(rng, 40, 10**5).replace("\n", " ")
    texts = [f"{invented(rng, 9, 10**5)}\n{phrase}\n{invented(rng, 9, 10**5)}" for phrase in phrases]
    texts += [passage, "\n".join(phrases), "\n".join([*phrases[:6], passage, *phrases[6:]])]
    found = {r["doc_id"]: (r["start"], r["end"], r["first_doc_id"]) for r in repeated_passages(table(spark, texts)).where("first_doc_id = 12 OR doc_id = 13").collect()}
    start = texts[14].index(passage)
    assert found == {14: (start, start + len(passage), 12)}


def test_rows_that_share_an_id_lose_their_own_passages_only(spark, tmp_path):
    rng = random.Random(12)
    passage, *others = (invented(rng, 40, 10**5).replace("\n", " ") for _ in range(5))
    rows = [(1, passage), (2, f"{others[0]}\n{passage}"), (2, others[1]), (None, f"{passage}\n{others[2]}"), (None, others[3]), (3, None), (4, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = repeated_passages_job(spark, str(tmp_path)).collect()
    left = [(1, passage), (2, f"{others[0]}\n"), (2, others[1]), (None, f"\n{others[2]}"), (None, others[3]), (3, None), (4, "")]
    assert sorted(((r["doc_id"], r["text"]) for r in got), key=str) == sorted(left, key=str)
    assert sorted(len(r["passages"]) for r in got) == [0] * 5 + [1] * 2
    originals = {text for _, text in rows}
    for row in got:
        for cut in row["passages"]:
            assert cut["first_doc_id"] == 1 and any(text and text[cut["start"]:cut["end"]] == passage for text in originals)


@pytest.mark.parametrize("steps", [[], [0], [5], [0, 0, 0], [1] * 1000, [1, 10**6, 0, 3] * 300])
def test_boundaries(steps):
    values = np.cumsum(np.array(steps, np.int64))
    packed = Boundaries.encode(values)
    assert packed.all().tolist() == values.tolist() == [packed.select(i) for i in range(len(values))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files(spark, name):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*ODD, *(invented(random.Random(i), 50) for i in range(20))]
    write_tokens(table(spark, texts).repartition(3), path := scratch_path(spark, "tokens"), vocabulary, 2)
    rows = sorted(map(tuple, token_documents(spark, path).collect()))
    at, expected = 0, []
    for i, text in enumerate(texts):
        ids = [*Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert rows == expected


def test_pieces_of_texts_have_the_ids_of_whole_texts():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), room=500)
    assert encoder.by_word
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\u00a0", "\u0085", "\u2003", "\u3000", "\x1c", "\x00", ".", ",", "'", "'s", "!", "\u2014", "\u201d",
             "a", "The", "word", "7", "42", "\u00b2", "\u00e9", "\u00e0", "\u00df", "\u0436", "\u03c9", "\u4e2d", "\u0301", "\U0001f600", "<|endoftext|>", "</s>"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(6000)]  # made up for the test
    for i in range(0, len(texts), 1000):
        some = texts[i:i + 1000]
        whole = [np.array(found.ids, "<u4").tobytes() for found in encoder.tokenizer.encode_batch(some, add_special_tokens=False)]
        assert encoder.encode(pa.array(some)) == whole


def test_words_are_encoded_once_and_few_are_kept(monkeypatch):
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), room=100)
    learned, encode = [], encoder._encode_pieces
    monkeypatch.setattr(encoder, "_encode_pieces", lambda pieces: learned.extend(pieces.to_pylist()) or encode(pieces))
    first = encoder.encode(pa.array(["one two, two", "one two", None]))
    assert sorted(learned) == [" two", ",", "one"]
    assert encoder.encode(pa.array(["one two, two", "one two", None])) == first and len(learned) == 3
    for i in range(50):
        encoder.encode(pa.array([f"w{i}x{j}" for j in range(20)]))
    assert len(encoder.known) <= 120
    encoder.encode(pa.array(["x" * 100_000]))
    assert encoder.known.nbytes < 10_000
