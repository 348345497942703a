from __future__ import annotations

import random

from clinical_lake.llm import suffix_dedup
from clinical_lake.llm.suffix_array import permuted_common_prefixes, suffix_array


def _removed(texts: dict[int, bytes], length: int) -> dict[int, bytes]:
    """Byte-wise flags by looking up every string among all earlier ones."""
    seen, flags = set(), {}
    for doc_id in sorted(texts):
        text = texts[doc_id]
        flag = bytearray(len(text))
        for i in range(len(text) - length + 1):
            string = text[i : i + length]
            if string in seen:
                flag[i : i + length] = b"\1" * length
            seen.add(string)
        flags[doc_id] = bytes(flag)
    return flags


def test_suffix_array_and_common_prefixes():
    rng = random.Random(3)
    for _ in range(400):
        size = rng.choice([1, 2, 3, 8, 250])
        symbols = [rng.randint(1, size) for _ in range(rng.randint(0, 50))] + [0]
        array = suffix_array(symbols)
        assert array == sorted(range(len(symbols)), key=lambda i: symbols[i:])
        shared = permuted_common_prefixes(symbols, array)
        for a, b in zip(array, array[1:]):
            n = shared[b]
            assert symbols[a : a + n] == symbols[b : b + n] and symbols[a + n] != symbols[b + n]


def _corpus() -> dict[int, str | None]:
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(30) for _ in range(4)]
    docs: dict[int, str | None] = {i: text(rng.randint(0, 60)) + rng.choice(shared) + text(rng.randint(0, 40)) for i in range(60)}
    docs |= {100 + i: docs[i] for i in range(5)} | {200 + i: docs[7][: 150 + i] + text(9) for i in range(20)}
    docs |= {310: "-=" * 900, 311: "+" + "-=" * 700 + text(20), 312: "-=" * 400}
    docs |= {300: "abc, " * 60, 301: "z" * 500, 302: None, 303: "", 304: "short", 305: "z" * 99, 306: shared[0] * 3}
    for i in range(400, 440, 2):  # the second of these only matches around the second of two equal parts of the first
        part, end = text(11), text(30)
        docs |= {i: text(20) + part + part + end, i + 1: text(20) + part + end}
    return docs


def test_removed_bytes_match_a_lookup_of_every_string(spark, monkeypatch):
    docs = _corpus()
    expected = _removed({k: (v or "").encode() for k, v in docs.items()}, 100)
    rows = spark.createDataFrame([(k, v, "x") for k, v in docs.items()], "doc_id long, text string, found string").repartition(5)
    for most in (suffix_dedup.MAX_PASSAGES, 3):  # also with shards that are dealt out again
        monkeypatch.setattr(suffix_dedup, "MAX_PASSAGES", most)
        got = {r.doc_id: r for r in suffix_dedup.remove_repeats(rows).collect()}
        assert got.keys() == docs.keys()
        for doc_id, flags in expected.items():
            found = bytearray(len(flags))
            for start, stop in got[doc_id].spans:
                found[start:stop] = b"\1" * (stop - start)
            assert bytes(found) == flags, doc_id
            text = (docs[doc_id] or "").encode()
            assert bytes(got[doc_id].kept) == bytes(b for b, gone in zip(text, flags) if not gone)


def test_no_documents(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
