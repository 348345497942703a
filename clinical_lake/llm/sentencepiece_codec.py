"""SentencePiece encoding and decoding with a merge-type (BPE) model.

Merging pairs by score gives the one sequence of pieces in which every two neighbours
come out unchanged when their joined text is merged anew. That sequence is searched from
the left: an Aho-Corasick automaton finds the pieces that begin at each position, the
longest is tried first, and a bitfield marks positions from which no way leads to the
end, so none is tried twice.

White space separates words that no piece of the model crosses, so each distinct word is
searched once per task. The ids are exactly those of the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from clinical_lake.llm.frames import utf8_texts

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
MAX_KNOWN_BYTES = 180_000_000  # about what a Python worker spends on known words
ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


class PieceCodec:
    """Encoder and decoder for one merge-type model with byte fallback and unchanged (identity) normalisation."""

    def __init__(self, model: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.byte_ids = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = [p.is_control, p.is_unknown, p.is_byte, p.is_unused]
        self.ids = {p.id_to_piece(i): i for i in range(p.vocab_size()) if not any(test(i) for test in special)}
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        crossed = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        ends_word = "\n" if not any("\n" in piece for piece in self.ids) else ""
        self.words = re.compile("(?s).+" if crossed else f"{ends_word}|{SPACE}*[^{SPACE}{ends_word}]+|{SPACE}+" if ends_word else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, list[int]] = {}
        self.known_bytes = 0
        self.compatible = lru_cache(1 << 19)(self._compatible)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored pair, the leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        return self.merged(left + right) == ([left, right] if left else [right])

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word; a character that the vocabulary lacks is a piece of its own."""
        if word in self.scores and self.compatible("", word):
            return [word]
        lengths = [2] * len(word)  # bit n: a piece of n characters begins here
        for end, length in self.automaton.iter(word):
            lengths[end - length + 1] |= 1 << length
        failed = bytearray(len(word) // 8 + 1)
        found: list[str] = []
        untried: list[int] = []
        at, left = 0, lengths[0]
        while at < len(word):
            before = found[-1] if found else ""
            while left:
                length = left.bit_length() - 1
                left ^= 1 << length
                end = at + length
                if not failed[end >> 3] >> (end & 7) & 1 and self.compatible(before, word[at:end]):
                    found.append(word[at:end])
                    untried.append(left)
                    at, left = end, lengths[end] if end < len(word) else 0
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(found.pop())
                left = untried.pop()
        return found

    def _word_ids(self, word: str) -> list[int]:
        ids: list[int] = []
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            if known is None:
                ids.extend(self.byte_ids[b] for b in piece.encode())
            else:
                ids.append(known)
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text between the begin and end ids; an empty text has only these two."""
        ids = [self.processor.bos_id()]
        if text:
            known = self.known
            for word in self.words.findall(SPACE + text.replace(" ", SPACE)):
                found = known.get(word)
                if found is None:
                    found = self._word_ids(word)
                    # An entry of a short word takes about 250 bytes; a character up to 4, an id 8.
                    size = 250 + 4 * len(word) + 8 * len(found)
                    if self.known_bytes + size > MAX_KNOWN_BYTES:
                        known.clear()
                        self.known_bytes = 0
                    known[word] = found
                    self.known_bytes += size
                ids += found
        ids.append(self.processor.eos_id())
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


@lru_cache(2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per Python worker."""
    return PieceCodec(model)


def _encode_batches(model, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [pieces.encode(t.as_py().decode("utf-8", "replace")) for t in part.column("text")]
                texts = [pieces.decode(ids) for ids in rows]
                if digests:
                    columns = [
                        pa.array([len(ids) for ids in rows], pa.int64()),
                        pa.array([hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest() for ids in rows]),
                        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in texts]),
                    ]
                else:
                    columns = [pa.array(rows, pa.list_(pa.int32())), pa.array(texts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], schema=DIGESTS if digests else ENCODED)

    return run


def _with_model(docs: DataFrame, tokenizer_dir: str | None, digests: bool, kind: str) -> DataFrame:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    return utf8_texts(docs).mapInArrow(_encode_batches(model, digests), kind)


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) for each row of `docs` (doc_id, text), begin and end ids included.

    A null text is empty and has the two ids alone. Repeated rows are encoded one by one.
    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    return _with_model(docs, tokenizer_dir, False, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The same encoding as (doc_id, n_tokens, ids_sha256, decoded_sha256), to compare two corpora or codecs.

    Ids are hashed as little-endian unsigned 32-bit integers, the decoded text as UTF-8.
    """
    return _with_model(docs, tokenizer_dir, True, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
