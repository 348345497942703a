from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import sentencepiece
import xxhash

from clinical_lake.llm import backoff_lm, exact_dedup, host_quality, mixing, sentencepiece_codec, simhash, token_counts

# Odd texts that no real document has to look like.
ODD = [None, "", " ", "\n\t ", "a", "A b", "a b", "a  b", "É é", "x" * 3000, "no no no no no no no no no no no no", "#$ %& <> | *\n#$ %& <> | *", "🙂 tail", "a\x00b", "<s> </s>"]


def _frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves, and the first row twice."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "digest", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, digest string, TEXT_ int").repartition(4)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["the", "of", "Wort", "été", "stone", "river", "x1", "and,"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 80))) + rng.choice(["", "\n", "."]) for _ in range(60)]
    return ODD + made + [t.upper().replace("É", "é") for t in made[:10]] + made[:5]


def test_exact_duplicates(spark, texts):
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    last, sizes = {t: i for i, t in enumerate(lowered)}, Counter([*lowered, lowered[0]])
    for most in (1, exact_dedup.MAX_LIVE):  # also with an index that must delete all the time
        got = exact_dedup.exact_duplicates(_frame(spark, texts), max_live=most).collect()
        assert len(got) == len(texts) + 1
        for r in got:
            text = lowered[r.doc_id]
            assert (r.keep_id, r.group_size, r.kept) == (last[text], sizes[text], last[text] == r.doc_id)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_cuckoo_index_grows_and_deletes():
    index = exact_dedup.CuckooIndex(buckets=2)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for d in digests:
        assert index.find(d) is None
        index.insert([d, 1, 1])
    assert len(index.entries) > 2 and index.size == 3000 == len(list(index))
    assert all(index.delete(d)[0] == d for d in digests[::2])
    assert [index.find(d) is not None for d in digests] == [i % 2 == 1 for i in range(3000)]


def _simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, texts, monkeypatch):
    base = " ".join(f"w{i}" for i in range(400))
    texts = texts + [base] + [base.replace(f"w{i}", f"v{i}") for i in range(0, 400, 9)]
    marks = [_simhash(t) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, j in product(range(len(texts)), repeat=2):
            if label[j] < label[i] and (marks[i] ^ marks[j]).bit_count() <= 3:
                label[i], changed = label[j], True
    for most in (2, simhash.SPLIT_ABOVE):  # also with lists that are split further
        monkeypatch.setattr(simhash, "SPLIT_ABOVE", most)
        got = simhash.near_duplicates(_frame(spark, texts)).collect()
        assert len(got) == len(texts) + 1
        for r in got:
            assert (r.fingerprint, r.component_id) == (f"{marks[r.doc_id]:016x}", label[r.doc_id])
    assert len(set(label[-45:])) < 45


def test_quality_measures(spark, texts):
    got = host_quality.judge_documents(_frame(spark, texts)).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {i + n for i, w in enumerate(windows) if counts[w] > 1 for n in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_bad_host_takes_its_documents_along(spark):
    good = "one two three four five six seven eight nine ten eleven"
    rows = [(i, good if i % 20 == 0 else "short", "bad.example") for i in range(200)]
    rows += [(200 + i, good if i % 20 else "short", f"h{i % 5}.example") for i in range(400)] + [(900, "short", "new.example"), (901, good, "new.example")]
    kept = {r.doc_id for r in host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert not kept & set(range(200))
    assert kept == {i for i, text, _ in rows if i >= 200 and text == good}


def test_host_rates_lean_on_those_of_all_hosts(spark):
    def rates(hosts):
        rows = [(name, i < bad) for name, (n, bad) in hosts.items() for i in range(n)]
        judged = host_quality.host_verdicts(spark.createDataFrame(rows, "source string, failed boolean"))
        return {r.host: r.failure_rate for r in judged.collect()}

    # Hosts that differ by no more than chance all have the common rate, as has a single one.
    assert rates({"a": (40, 10), "b": (4000, 1000), None: (4, 1)}) == pytest.approx({"a": 0.25, "b": 0.25, None: 0.25})
    assert rates({"a": (10, 7)}) == pytest.approx({"a": 0.7})
    hosts = {"a": (100, 90), "b": (100, 10), "c": (10, 9), "d": (50, 20)}
    mean = sum(bad for _, bad in hosts.values()) / sum(n for n, _ in hosts.values())
    spread = sum((bad / n - mean) ** 2 - mean * (1 - mean) / n for n, bad in hosts.values()) / len(hosts)
    weight = max(1.0, mean * (1 - mean) / spread - 1)
    assert rates(hosts) == pytest.approx({h: (bad + mean * weight) / (n + weight) for h, (n, bad) in hosts.items()})


def test_sentencepiece_ids_and_texts(spark, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL))
    for r in sentencepiece_codec.encode_texts(_frame(spark, texts)).collect():
        ids = model.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert (r.ids, r.decoded) == (ids, model.decode(ids))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL), "rb") as file:
        codec = sentencepiece_codec.PieceCodec(file.read())
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "▁", "a", "th", "ing", "é", "日", "🙂", "<0x0A>", "\x00", "12", "!", "http://", "\u00a0"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert codec.encode(text) == model.encode(text, add_bos=True, add_eos=True), text


def test_unigram_counts_are_those_of_the_best_segmentation(spark, texts):
    scores = {b"a": -1.0, b"b": -1.5, b"ab": -2.0, b"ba": -2.2, b"aba": -3.9, b"bb": -9.0}
    trie = token_counts.ForwardTrie(scores)
    for n in range(1, 8):
        for letters in product(b"ab", repeat=n):
            word = bytes(letters)
            best = {0: (0.0, 0)}
            for end in range(1, n + 1):
                best[end] = max((best[s][0] + scores[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in scores)
            assert trie.count(word) == trie.count_long(word) == -best[n][1], word
    whole = {r.doc_id: r for r in token_counts.token_counts(_frame(spark, texts)).collect()}
    small = {r.doc_id: r for r in token_counts.token_counts(_frame(spark, texts), max_trie_nodes=3).collect()}
    assert whole == small and all(r.n_bytes == len((texts[i] or "").encode()) for i, r in whole.items())
    assert all(r.n_bytes >= r.n_tokens >= r.n_pre_tokens for r in whole.values())


def test_long_words_are_not_held():
    # Made-up words of a million letters, and ones that all differ.
    trie = token_counts.ForwardTrie({b"a": -1.0, b"b": -1.5, b"ab": -2.0})
    assert trie.pieces("ab" * 500_000, 10**6) == 500_000
    assert trie.nodes == 1 and not trie.known
    with open(os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL), "rb") as file:
        codec = sentencepiece_codec.PieceCodec(file.read())
    for i in range(40):
        text = f"{i}ab" * 50_000
        assert codec.encode(text) == codec.processor.encode(text, add_bos=True, add_eos=True)
        assert sum(len(w) * 4 + len(ids) * 8 for w, ids in codec.known.items()) <= sentencepiece_codec.MAX_KNOWN_BYTES


def test_backoff_scores_follow_counts_of_other_occurrences(spark):
    from math import log

    rows = [(1, "a b a b"), (2, "A c"), (3, ""), (4, None), (5, "z")]
    got = {r.doc_id: r for r in backoff_lm.backoff_scores(spark.createDataFrame(rows, "doc_id long, text string"), order=2).collect()}
    # Counts: a 3, b 2, c 1, z 1; start-a 2, start-z 1, a-b 2, b-a 1, a-c 1.
    assert got[1].log_score == pytest.approx(log(1 / 2) + 2 * log(1 / 2) + log(0.4 * 2 / 6))
    assert got[2].log_score == pytest.approx(log(1 / 2) + log(0.4 * 0.5 / 6))
    assert (got[3].n_words, got[3].log_score, got[3].mean_log_score) == (0, 0.0, None) == tuple(got[4])[1:]
    trigrams = backoff_lm.backoff_scores(spark.createDataFrame(rows, "doc_id long, text string"), order=3).collect()
    assert {r.doc_id: r.n_words for r in trigrams} == {1: 4, 2: 2, 3: 0, 4: 0, 5: 1}


def test_backoff_scores_see_more_than_the_word_before(spark):
    # Made up so that b-c and b-e are equally common, but e follows a-b only once.
    texts = ["a b c"] * 5 + ["d b e"] * 4 + ["a b e"]
    got = {r.doc_id: r.log_score for r in backoff_lm.backoff_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0] > got[9] + 0.1


def test_backoff_scores_do_not_depend_on_how_words_are_dealt_out(spark, texts):
    from math import log

    words = [(t or "").encode().lower().split() for t in [*texts, texts[0]]]
    for order in (1, 2, 3, 4):
        grams = [[tuple([b""] * (order - 1) + w)[i : i + order] for i in range(len(w))] for w in words]
        seen = [Counter(g[order - n :] for doc in grams for g in doc) for n in range(order + 1)]
        before = [Counter(g[order - n : -1] for doc in grams for g in doc) for n in range(order + 1)]

        def score(g):
            if len(g) == 1:
                return log(max(seen[1][g] - 1, 0.5) / (seen[0][()] - 1))
            n = seen[len(g)][g]
            return log((n - 1) / (before[len(g)][g[:-1]] - 1)) if n > 1 else log(0.4) + score(g[1:])

        for common, shard in ((backoff_lm.COMMON_WORDS, backoff_lm.SHARD_WORDS), (5, 50), (0, 500)):
            scored = backoff_lm.backoff_scores(_frame(spark, texts), order=order, common_words=common, shard_words=shard).collect()
            assert len(scored) == len(texts)
            for r in scored:
                assert r.log_score == pytest.approx(sum(map(score, grams[r.doc_id])) * (2 if r.doc_id == 0 else 1))


def test_backoff_scores_move_few_bytes_a_word():
    rng = np.random.default_rng(1)
    words = np.minimum(rng.zipf(1.3, 1 << 18), 1 << 20).astype(np.int64)
    columns = np.stack([np.arange(len(words)) // 400, np.ones(len(words), np.int64), np.roll(words, 2), np.roll(words, 1), words])
    block = backoff_lm._pack(columns)
    assert len(block) < 8 * len(words)
    assert (backoff_lm._unpack(block, *columns.shape) == columns).all()


def test_mixing_reaches_targets_and_tells_domains_apart(spark):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(200)]

    def made(i):  # made-up documents: rude ones hold one of two marker words
        kind = i % 4
        text = rng.choices(words, k=60)
        if kind == 2:
            text[rng.randrange(60)] = rng.choice(["badword", "worseword"])
        return i, " ".join(text if kind != 3 else ["###"] * 60), "s", int(kind != 3), int(kind == 2)

    rows = [made(i) for i in range(800)]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(r[0], *r[3:]) for r in rows if r[0] % 8 < 4], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in mixing.mix_documents(docs, labels).collect()}
    held_out = [r for r in rows if r[0] % 8 >= 4]
    right = [max(range(3), key=got[i].posterior.__getitem__) == (2 if toxic else 1 - quality) for i, _, _, quality, toxic in held_out]
    assert sum(right) / len(right) > 0.95
    total = sum(r.rate * r.n_tokens for r in got.values())
    share = [sum(r.rate * r.n_tokens * r.posterior[k] for r in got.values()) / total for k in range(3)]
    assert share == pytest.approx([0.97, 0.03, 0.0], abs=0.02)
    assert share[1] == pytest.approx(0.03, rel=0.02)
    # Other documents look slightly toxic, too, which no rates can undo; toxic ones themselves go.
    assert share[2] * total <= 0.05 * sum(r.n_tokens * r.posterior[2] for r in got.values())
    assert sum(got[r[0]].rate for r in rows if r[4]) <= 0.02 * sum(r[4] for r in rows)
    assert min(r.rate for r in got.values()) >= 0


def test_scarce_domains_meet_their_own_targets(spark):
    # Made up: 96 % clean, 3.1 % low-quality and 0.9 % toxic documents of equal length.
    kinds = [0] * 960 + [1] * 31 + [2] * 9
    rows = [(i, 100, [float(kind == k) for k in range(3)]) for i, kind in enumerate(kinds)]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    rates = {r.doc_id: r.rate for r in mixing.fit_rates(members).collect()}
    used = [sum(rates[i] for i, kind in enumerate(kinds) if kind == k) for k in range(3)]
    assert used[:2] == pytest.approx([960, 960 * 3 / 97], rel=0.005)
    assert used[2] <= 0.005 * 9


def test_rates_are_the_closest_to_one_that_meet_the_targets(spark):
    # Made-up posteriors near those wanted, so that no rate meets its bounds.
    rng = np.random.default_rng(5)
    p = rng.dirichlet([6, 3, 2], 300)
    n = rng.integers(1, 500, 300)
    members = spark.createDataFrame([(i, int(n[i]), p[i].tolist()) for i in range(300)], "doc_id long, n_tokens long, posterior array<double>")
    targets = {"clean": 0.5, "low_quality": 0.3, "toxic": 0.2}
    wanted = (n @ p)[0] / 0.5 * np.array(list(targets.values()))
    root = np.sqrt(n)
    closest = 1 + np.linalg.lstsq((root[:, None] * p).T, wanted - n @ p, rcond=None)[0] / root
    assert closest.min() > 0
    got = {r.doc_id: r.rate for r in mixing.fit_rates(members, targets).collect()}
    assert [got[i] for i in range(300)] == pytest.approx(closest.tolist(), rel=1e-6)


def test_a_scarce_domain_is_repeated_as_often_as_its_target_asks(spark):
    # Made up: one low-quality document in a thousand.
    rows = [(i, 10, [float(i > 0), float(i == 0), 0.0]) for i in range(1000)]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    rates = {r.doc_id: r.rate for r in mixing.fit_rates(members).collect()}
    assert rates[0] == pytest.approx(999 * 3 / 97, rel=0.002) and rates[5] == pytest.approx(1)


def test_documents_kept_once_meet_the_targets(spark):
    # Made up: 77 % clean, 11 % low-quality and 12 % toxic documents of equal length.
    kinds = [0] * 770 + [1] * 110 + [2] * 120
    rows = [(i, 100, [0.98 if kind == k else 0.01 for k in range(3)]) for i, kind in enumerate(kinds)]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>")
    rates = {r.doc_id: r.rate for r in mixing.fit_rates(members, max_copies=1).collect()}
    assert min(rates[i] for i in range(770)) > 0.99 and max(rates.values()) <= 1
    used = [sum(rates[i] * p[k] for i, _, p in rows) for k in range(3)]
    assert used[1] / sum(used) == pytest.approx(0.03, rel=0.03)


def test_mixing_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (2, None, None)], "doc_id long, text string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert mixing.mix_documents(docs, none).count() == 2
    assert mixing.mix_documents(docs.limit(0), none).count() == 0


def test_labels_of_other_documents_do_not_count(spark):
    # Made-up documents of two kinds.
    docs = spark.createDataFrame([(i, ("good text " if i % 2 else "bad junk ") * 9, "s") for i in range(60)], "doc_id long, text string, source string")
    others = [(i, 1, 0) for i in range(1000, 3000)]
    kind = "doc_id long, quality int, toxic int"
    unknown = mixing.mix_documents(docs, spark.createDataFrame(others, kind)).collect()
    assert [(r.rate, r.copies) for r in unknown] == [(1.0, 1)] * 60
    labels = spark.createDataFrame([*others, *((i, i % 2, 0) for i in range(40))], kind)
    for r in mixing.mix_documents(docs, labels, max_labelled=30).collect():
        assert r.posterior[0 if r.doc_id % 2 else 1] > 0.8


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    for operator in (exact_dedup.exact_duplicates, simhash.near_duplicates, host_quality.judge_documents, sentencepiece_codec.encode_texts, token_counts.token_counts, backoff_lm.backoff_scores):
        assert operator(docs).count() == 0
