"""Byte-level BPE as a finite-state transducer.

The merges decide which tokens may stand side by side: two neighbours are final
exactly if no merge would have joined their touching ends earlier. A sequence
of tokens in which all neighbours fit is the one that merging produces, so the
tokens of a piece can be found from left to right. ``Transducer`` has a state
for each token and builds its moves to the tokens that may follow on demand.
Several of them can match the bytes ahead; the longest after which the input
can go on is right.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.llm.common import table, text_udf

#: Split pattern published with the rank files; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
#: A space with white space on both sides; the pattern then splits by what is around it.
INNER_SPACE = re.compile(r" (?<=\s )(?=\s)")
#: Sizes at which what a Python worker remembers is forgotten and built anew; together some 200 MB.
MAX_MOVES = 600_000
MAX_WORDS = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes bytes with the merges given by ``ranks``; moves are built when first needed.

    What it has built is left out when it is pickled, and stays in a Python
    worker from task to task when the transducer is broadcast.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.sizes.values(), default=0)
        # The tokens as a tree: a node's children by byte, and under -1 the token that ends there.
        self.tree: dict = {}
        for token, rank in ranks.items():
            node = self.tree
            for byte in token:
                node = node.setdefault(byte, {})
            node[-1] = rank
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.moves: dict[int, tuple[int, ...]] = {}

    def __reduce__(self):
        return type(self), (self.ranks,)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte or a token no merge reaches."""
        if token not in self.halves:
            parts = [bytes([b]) for b in self.tokens[token]]
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda i: (self.ranks.get(parts[i] + parts[i + 1], 1 << 40), i))
                if self.ranks.get(parts[best] + parts[best + 1], 1 << 40) >= token:
                    break
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _fit(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when their bytes are merged together.

        Undo the later of the two tokens' merges again and again. At each moment
        the touching ends must not have a merge that comes before the next one
        that was really made; of equal merges the leftmost comes first.
        """
        if len(self.tokens[right]) > 1 and not self._halves(right):
            return False
        a, b, until = left, right, 1 << 40
        while left >= 0:
            if self.ranks.get(self.tokens[a] + self.tokens[b], 1 << 40) < until:
                return False
            undo_a, undo_b = self._halves(a), self._halves(b)
            if undo_a and (a > b or not undo_b):
                until, a = a, undo_a[1]
            elif undo_b:
                until, b = b + 1, undo_b[0]
            else:
                break
        return True

    def _build(self, state: int, match: int) -> tuple[int, ...]:
        """The beginnings of the token ``match`` that may follow the token ``state``, longest first."""
        if len(self.moves) >= MAX_MOVES:
            self.moves.clear()
        text = self.tokens.get(match, b"")
        starts = [self.ranks.get(text[:n]) for n in range(len(text), 0, -1)]
        self.moves[state << 32 | match] = found = tuple(t for t in starts if t is not None and self._fit(state, t))
        return found

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece.

        A place from which no token leads on is a dead end for good, because
        only one sequence of tokens leads to it; so each is met at most once.
        """
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        tree, longest, sizes, moves = self.tree, self.longest, self.sizes, self.moves
        out, state, at, dead = [], -1, 0, set()
        while at < len(piece):
            node, match = tree, -1
            for byte in piece[at : at + longest]:
                node = node.get(byte)
                if node is None:
                    break
                match = node.get(-1, match)
            found = moves.get(state << 32 | match)
            for token in self._build(state, match) if found is None else found:
                if at + sizes[token] not in dead:
                    out.append(token)
                    at += sizes[token]
                    state = token
                    break
            else:
                if not out:
                    raise ValueError("no tokens give these bytes: the ranks lack a single byte")
                dead.add(at)
                at -= sizes[out.pop()]
                state = out[-1] if out else -1
        return out


class Utf8Stream:
    """Decodes UTF-8 that arrives in chunks cut anywhere.

    The state is the unfinished character at the end of the last chunk. Bytes
    that can't be UTF-8 become U+FFFD.
    """

    def __init__(self) -> None:
        self.open = b""

    def feed(self, chunk: bytes) -> str:
        chunk = self.open + chunk
        end = len(chunk)
        for back in range(1, min(3, end) + 1):
            lead = chunk[end - back]
            if lead >= 0xC0:  # a lead byte: 2, 3 or 4 bytes make the character
                if back < 2 + (lead >= 0xE0) + (lead >= 0xF0):
                    end -= back
                break
            if lead < 0x80:
                break
        self.open = chunk[end:]
        return chunk[:end].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.open = self.open, b""
        return rest.decode("utf-8", "replace")


class Encoder:
    """Turns whole texts into ids, packed as little-endian unsigned 32-bit integers.

    A text is cut before single spaces, where the split pattern starts anew
    whatever follows. Frequent words are remembered: of two generations the
    older one is dropped when the younger is full, so words in use stay.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def __reduce__(self):
        return type(self), (self.transducer.ranks,)

    def _pack(self, text: str) -> bytes:
        encode, ids = self.transducer.encode, []
        for piece in SPLIT.findall(text):
            ids += encode(piece.encode("utf-8", "replace"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        """The ids of a space and ``word``."""
        ids = self.old.get(word) or self._pack(" " + word)
        if len(word) < 64:
            if len(self.young) >= MAX_WORDS:
                self.old, self.young = self.young, {}
            self.young[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if INNER_SPACE.search(text):
            return self._pack(text)
        first, *words = text.split(" ")
        return self._pack(first) + b"".join([self.young.get(word) or self._word(word) for word in words])


def token_table(ranks: dict[bytes, int]) -> np.ndarray:
    """The tokens by id."""
    tokens = np.full(max(ranks.values(), default=-1) + 1, b"", object)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decode_stream(tokens: np.ndarray, ids: np.ndarray, chunk: int = 4096) -> Iterator[str]:
    """Decode ids chunk by chunk; a character split over tokens waits for its last byte."""
    stream = Utf8Stream()
    for at in range(0, len(ids), chunk):
        yield stream.feed(b"".join(tokens[ids[at : at + chunk]].tolist()))
    yield stream.close()


def decoded_text(tokens: np.ndarray, packed: bytes | None) -> str:
    """The text that packed ids stand for."""
    return "".join(decode_stream(tokens, np.frombuffer(packed or b"", "<u4")))


def with_ids(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the ids of each whole text as a binary column of little-endian 32-bit integers.

    A null or empty text has no ids. All rows and columns stay; a column
    already called ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))
    encode = text_udf("ids binary", lambda: lambda t: (shared.value.encode(t or ""),))
    return docs.withColumn(ids, encode(F.col(text)).getField("ids"))


def with_decoded(rows: DataFrame, ranks: dict[bytes, int], ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the packed ids stand for; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(ranks)

    def make():
        tokens = token_table(shared.value)
        return lambda packed: (decoded_text(tokens, packed),)

    return rows.withColumn(text, text_udf("text string", make)(F.col(ids)).getField("text"))


def with_round_trip(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``ids`` as ``with_ids`` does, and ``decoded``, the text found by decoding them.

    One Python worker per core does both, so what an encoder remembers is held
    once, and the ids don't travel to Python again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    def make():
        encoder = shared.value
        tokens = token_table(encoder.transducer.ranks)

        def round_trip(value: str | None) -> tuple[bytes, str]:
            packed = encoder.encode(value or "")
            return packed, decoded_text(tokens, packed)

        return round_trip

    both = text_udf("ids binary, decoded string", make)
    return docs.withColumn("_codec", both(F.col(text))).withColumns({"ids": F.col("_codec.ids"), "decoded": F.col("_codec.decoded")}).drop("_codec")


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual 50k ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests tell whether both are exact."""
    ranks = tokenizer_ranks()
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return with_round_trip(docs, ranks).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
