"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a text's prefix ends in exactly one token.  For every end
position, the automaton over the vocabulary gives the tokens that end there;
the right one is that which may follow the last token of the prefix before it.
Going back from the end through these last tokens gives the ids, with no merge
loop.  Whether two tokens may stand side by side depends on the two alone.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's training cut text into pieces: endings after an apostrophe, words, numbers, other signs, space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words and token pairs that a process remembers at least, of those used last; at most twice as many.
REMEMBERED = 300_000


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabulary files, as sign to byte.

    Printable Latin-1 characters stand for themselves, the others in order for 256, 257 and so on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class _Memo(dict):
    """A dictionary that computes missing values and forgets those not used for long."""

    def __init__(self, make):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key, self)
        self[key] = value = self.make(key) if value is self else value
        return value


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE vocabulary in the JSON form of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        signs = byte_signs()
        vocab = parts["model"]["vocab"]
        self.bytes = {i: bytes(signs[c] for c in token) for token, i in vocab.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(parts["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.merged[pair] = rank
            self.rank[whole], self.halves[whole] = rank, pair
        self.automaton = ahocorasick.Automaton()
        for i, raw in self.bytes.items():
            if len(raw) == 1 or i in self.halves:
                self.automaton.add_word(raw.decode("latin-1"), (len(raw), i))
        self.automaton.make_automaton()
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens") or []}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.split_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.find_pieces = regex.compile(PIECES).findall
        self.fits = _Memo(lambda pair: self._fits(pair >> 32, pair & 0xFFFFFFFF))
        self.after_space = _Memo(self._after_space)

    def _fits(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' bytes gives these two tokens.

        Undoes the merges inside both, latest first, and looks whether the
        tokens then at the border would have merged before.  At equal rank the
        merge further left comes first.
        """
        limit = len(self.merged)
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = a, self.halves[left][1]
            else:
                limit, right = b + 1, self.halves[right][0]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece of text."""
        raw = piece.encode().decode("latin-1")
        fits, tokens, sizes, done = self.fits, [-1] * (len(raw) + 1), [0] * (len(raw) + 1), -1
        for end, (size, token) in self.automaton.iter(raw):
            if end > done and (size > end or fits[tokens[end + 1 - size] << 32 | token]):
                done = end
                tokens[end + 1], sizes[end + 1] = token, size
        ids, at = [], len(raw)
        while at:
            ids.append(tokens[at])
            at -= sizes[at]
        ids.reverse()
        return ids

    def pieces(self, text: str) -> Iterator[list[str] | int]:
        """Runs of ordinary pieces, and the ids of special tokens written out in the text."""
        at = 0
        for match in self.split_special.finditer(text):
            yield self.find_pieces(text[at:match.start()])
            yield self.special[match[0]]
            at = match.end()
        yield self.find_pieces(text[at:] if at else text)

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        out: list[int] = []
        for run in self.pieces(text):
            out += [run] if isinstance(run, int) else [i for piece in run for i in self.encode_piece(piece)]
        return out

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 text of ids."""
        return b"".join([self.bytes[i] for i in ids])

    def _round_trip(self, text: str) -> tuple[str, str]:
        """Ids of ordinary text, joined by commas, and the text decoded from them."""
        ids = [i for piece in self.find_pieces(text) for i in self.encode_piece(piece)]
        return ",".join(map(str, ids)), self.decode(ids).decode()

    def _after_space(self, word: str) -> tuple[str, str] | None:
        """The same for a word and the space before it, or None where more white space touches that space."""
        return None if not word or word[0].isspace() or word[-1].isspace() else self._round_trip(" " + word)

    def _parts(self, text: str) -> list[tuple[str, str]]:
        """A text's round trip in parts: a single space between two signs always begins a piece."""
        first, *words = text.split(" ")
        parts = [self.after_space[word] for word in words]
        if None in parts or first[-1:].isspace():
            return [self._round_trip(text)]
        return [self._round_trip(first), *parts]

    def digests(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids joined by commas, and SHA-256 of the text decoded from them."""
        parts, at = [], 0
        for match in self.split_special.finditer(text):
            token = self.special[match[0]]
            parts += [*self._parts(text[at:match.start()]), (str(token), self.decode([token]).decode())]
            at = match.end()
        parts += self._parts(text[at:])
        joined = ",".join([ids for ids, _ in parts if ids]).encode()
        return (joined.count(b",") + 1 if joined else 0, hashlib.sha256(joined).hexdigest(),
                hashlib.sha256("".join([back for _, back in parts]).encode()).hexdigest())


_codecs: dict[str, BytePairCodec] = {}


def _codec(definition: str) -> BytePairCodec:
    """The process's codec for a vocabulary; it keeps what it remembers from task to task."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(definition)
    return _codecs[key]


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _with_column(docs: DataFrame, text: str, vocabulary: str | None, names: dict[str, str], make) -> DataFrame:
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c not in names]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column(0), *make(codec, part.column(1))], names=["row", *names])

    schema = ", ".join([f"row {packed.schema['row'].dataType.simpleString()}", *[f"{n} {t}" for n, t in names.items()]])
    return packed.mapInArrow(run, schema).select(*[F.col("row").getField(c).alias(c) for c in kept], *names)


def encode_documents(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids array<int>`` and ``decoded string``, the text decoded from them.

    Special tokens written out in a text get their own id.  A null text counts
    as empty and has no ids; columns named as the new ones are replaced.
    """
    def make(codec: BytePairCodec, texts: pa.Array) -> list[pa.Array]:
        ids = [codec.encode(t or "") for t in texts.to_pylist()]
        return [pa.array(ids, pa.list_(pa.int32())), pa.array([codec.decode(i).decode() for i in ids], pa.string())]

    return _with_column(docs, text, vocabulary, {"token_ids": "array<int>", "decoded": "string"}, make)


def encoding_digests(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, to compare encodings without keeping them."""
    def make(codec: BytePairCodec, texts: pa.Array) -> list[pa.Array]:
        n, ids, decoded = zip(*[codec.digests(t or "") for t in texts.to_pylist()])
        return [pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]

    return _with_column(docs, text, vocabulary, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, make)
