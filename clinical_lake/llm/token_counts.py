"""Token counts under a unigram model over a fixed vocabulary.

A text is split into pre-tokens, and each pre-token into the vocabulary pieces with the
highest total log probability. Distinct pre-tokens share a trie: the best score of a
prefix is computed once, however many pre-tokens begin with it, and the node where a
pre-token ends stores its number of pieces. Nothing is shuffled; a task holds one trie
of bounded size.

Piece probabilities follow Zipf's law over the ranks of the vocabulary file, so no
tokenizer is trained.
"""

from __future__ import annotations

import base64
import math
import os
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clinical_lake.llm.frames import utf8_texts

VOCABULARY = "byte_bpe_50k.tiktoken"
# The split pattern published with the vocabulary.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_TRIE_NODES = 700_000
LONG_WORD = 256  # bytes; longer pre-tokens hardly share prefixes and are scored outside the trie
COUNTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_pre_tokens", pa.int64()), ("n_bytes", pa.int64())])


def zipf_scores(rank_file: bytes) -> dict[bytes, float]:
    """Log probability of each piece of a rank file, as 1 / (rank + 2.7) up to a constant."""
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, rank_file.splitlines())}
    total = math.log(sum(1 / (rank + 2.7) for rank in ranks.values()))
    return {piece: -math.log(rank + 2.7) - total for piece, rank in ranks.items()}


class ForwardTrie:
    """Best unigram segmentations of byte strings, computed once per shared prefix.

    Equal scores go to the segmentation with fewer pieces. A byte that is no piece of
    the vocabulary counts as one piece with a score below all others.
    """

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.known: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        self.root = [0.0, 0, {}]
        self.nodes = 1
        self.known.clear()

    def pieces(self, word: str, max_nodes: int) -> int:
        """`count` of a pre-token, looked up if it was counted before; at `max_nodes` the trie starts afresh."""
        found = self.known.get(word)
        if found is None:
            if len(word) > LONG_WORD:
                return self.count_long(word.encode())
            if self.nodes > max_nodes:
                self.clear()
            found = self.known[word] = self.count(word.encode())
        return found

    def count(self, word: bytes) -> int:
        """Number of pieces of `word`, as stored where it ends in the trie."""
        path = [self.root]
        node = self.root
        for end, byte in enumerate(word, 1):
            below = node[2]
            if below is None:
                below = node[2] = {}
            node = below.get(byte)
            if node is None:
                node = below[byte] = self._forward(word, end, path)
                self.nodes += 1
            path.append(node)
        return node[1]

    def count_long(self, word: bytes) -> int:
        """The same number without storing anything: only prefixes that the next piece can follow are held."""
        window = deque([self.root], self.longest)
        for end in range(1, len(word) + 1):
            window.append(self._forward(word, end, window))
        return window[-1][1]

    def _forward(self, word: bytes, end: int, path: Sequence[list]) -> list:
        """[best score, pieces, children] of the prefix of `word` that ends at `end`, after those in `path`."""
        scores = self.scores
        best, pieces, _ = path[-1]
        best += scores.get(word[end - 1 : end], self.unknown)
        for start in range(max(0, end - self.longest), end - 1):
            score = scores.get(word[start:end])
            if score is not None:
                before = path[start - end]
                score += before[0]
                if score > best or (score == best and before[1] < pieces):
                    best, pieces = score, before[1]
        return [best, pieces + 1, None]


@lru_cache(2)
def shared_trie(rank_file: bytes) -> ForwardTrie:
    """The trie for a vocabulary, kept by a Python worker from task to task."""
    return ForwardTrie(zipf_scores(rank_file))


def _count_batches(rank_file, max_nodes: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared_trie(rank_file.value)
        split = regex.compile(PRE_TOKENS).findall
        for batch in batches:
            tokens, pre_tokens, sizes = [], [], []
            for text in batch.column("text"):
                data = text.as_py()
                words = split(data.decode("utf-8", "replace"))
                known = trie.known
                tokens.append(sum([known.get(word) or trie.pieces(word, max_nodes) for word in words]))
                pre_tokens.append(len(words))
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tokens, pa.int64()), pa.array(pre_tokens, pa.int64()), pa.array(sizes, pa.int64())],
                schema=COUNTS,
            )

    return count


def token_counts(docs: DataFrame, tokenizer_dir: str | None = None, max_trie_nodes: int = MAX_TRIE_NODES) -> DataFrame:
    """One row per row of `docs` (doc_id, text): its tokens, pre-tokens and bytes.

    A null or empty text has zero of each. Repeated rows are counted one by one. When a
    task's trie reaches `max_trie_nodes` it starts afresh, which changes no count.
    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    return utf8_texts(docs).mapInArrow(_count_batches(ranks, max_trie_nodes), "doc_id long, n_tokens long, n_pre_tokens long, n_bytes long")
