from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from clinical_lake.llm import collocations as C

DOCS = "doc_id long, text string, lang string, PHRASE int, words string"


def _brute_force(rows, least, most):
    found, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, counts in found.items():
        cover = Counter()
        for p, a in counts.items():
            for k in range(2, len(p) if a >= least else 0):
                for i in range(len(p) - k + 1):
                    cover[p[i : i + k]] = max(cover[p[i : i + k]], a)
        scored = []
        for p, a in counts.items():
            if len(p) > 1 and a >= least and 100 * cover[p] < 80 * a:
                score, cut = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(result)


def _rows():
    rng = random.Random(3)
    words = ["The", "of", "new", "york", "city", "é", "a\x00b", "a\x01", "a", "\x1f", "$"]
    texts = [None, "", " \t\n", "...", "x" * 5000]
    for _ in range(300):
        made = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", "\n"]) for _ in range(rng.randint(1, 40)))
        texts.append(made + rng.choice(["new york city hall", "of the", ""]))
    texts += ["very common pair here"] * 200
    return [(i, t, [None, "en", "de", "und"][i % 4], 1, "w") for i, t in enumerate(texts)]


def test_equal_to_counting_every_phrase(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    for least, most in ((5, 2000), (30, 7)):
        assert sorted(map(tuple, C.collocations(docs, least, most).collect())) == _brute_force(rows, least, most)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(C, "SLICE_BYTES", 4)
    text = b"one two. three. four five six"
    assert list(C._slices(text)) == [b"one two.", b" three.", b" four five six"]


def test_no_documents_have_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_subtree_counts_add_up_leaves():
    counts = {p: n for _, p, n in C.subtree_counts([b"a", b"a\0b", b"a\0b\0c", b"a\x01"], [1, 2, 3, 4])}
    assert counts == {b"a": 6, b"a\0b": 5, b"a\0b\0c": 3, b"a\x01": 4}
