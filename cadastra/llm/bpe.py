"""Byte-level BPE: encode whole texts to token ids and decode ids back to bytes.

A text is cut into pieces by the vocabulary's split pattern.  A piece that is
no token itself is encoded by backtracking: an Aho-Corasick automaton over the
vocabulary (token bytes mapped to Latin-1 characters, one character a byte)
gives the longest token at a position, shorter ones are tried after it, and a
token may follow another only if merging their joined bytes gives exactly
these two tokens.  A sequence whose neighbours all agree in this way is the
one that the merges produce, and every prefix has one such sequence, so a
position that once led nowhere never has to be tried again: the work is linear
in the length of the piece.  Whether two tokens agree is remembered.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.documents import read_documents, read_ranks, tokenizer_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Cuts a text into pieces that are encoded on their own; belongs to the vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces and token pairs remembered at most; beyond that the memory is emptied and filled anew.
REMEMBERED = 400_000

#: Longer pieces are rare and large, so they are not remembered.
LONGEST_REMEMBERED = 64

ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>"


class BytePairCodec:
    """Encoder and decoder for one table of token ranks (a token's id is its rank).

    Inside, a byte is the Latin-1 character of the same number, so that the
    automaton, which works on text, sees one character a byte.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.letters = {rank: token for token, rank in self.ranks.items()}
        self.widest = max(map(len, self.ranks))
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.pieces: dict[str, list[int]] = {}
        self.agreeing: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int] = {}

    def merge(self, data: str) -> list[int]:
        """Token ids of a short byte string by merging the pair of lowest rank again and again."""
        rank_of = self.ranks.get
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = [rank_of(a + b, sys.maxsize) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < sys.maxsize:
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] + parts[at], sys.maxsize)
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] + parts[at + 1], sys.maxsize)
        return [self.ranks[p] for p in parts]

    def agree(self, left: int, right: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` as they are when they stand side by side.

        ``left`` is -1 at the start of a piece: then ``right`` must be what
        the merges make of its own bytes.
        """
        known = self.agreeing.get((left, right))
        if known is None:
            if len(self.agreeing) >= REMEMBERED:
                self.agreeing.clear()
            alone = [right] if left < 0 else [left, right]
            known = self.merge("".join(self.letters[t] for t in alone)) == alone
            self.agreeing[left, right] = known
        return known

    def longest(self, letters: str) -> int:
        """The longest token that ``letters`` begin with."""
        size = self.automaton.longest_prefix(letters)
        while (token := self.ranks.get(letters[:size])) is None:
            size -= 1
        return token

    def next_shorter(self, token: int) -> int:
        """The longest token that ``token`` begins with, itself left out; -1 if there is none."""
        known = self.shorter.get(token)
        if known is None:
            start = self.letters[token][:-1]
            known = self.shorter[token] = self.longest(start) if start else -1
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        letters = piece.decode("latin-1")
        whole = self.ranks.get(letters)
        if whole is not None:
            return [whole]
        sizes, agreeing = self.letters, self.agreeing.get
        path: list[int] = []
        dead: set[int] = set()
        at, n = 0, len(letters)
        token = self.longest(letters)
        while True:
            before = path[-1] if path else -1
            while token >= 0:
                if at + len(sizes[token]) not in dead:
                    known = agreeing((before, token))
                    if known or known is None and self.agree(before, token):
                        break
                token = self.next_shorter(token)
            if token >= 0:
                path.append(token)
                at += len(sizes[token])
                if at == n:
                    return path
                token = self.longest(letters[at:at + self.widest])
            else:
                dead.add(at)
                token = path.pop()
                at -= len(sizes[token])
                token = self.next_shorter(token)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens in it are ordinary text."""
        ids: list[int] = []
        known = self.pieces
        for piece in self.split(text):
            tokens = known.get(piece)
            if tokens is None:
                tokens = self.encode_piece(piece.encode("utf-8"))
                if len(piece) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = tokens
            ids += tokens
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


def _shared_vocabulary(ranks_path: str) -> Broadcast:
    """The vocabulary as a broadcast value (a fixed table of about a megabyte)."""
    return SparkSession.getActiveSession().sparkContext.broadcast({"ranks": read_ranks(ranks_path)})


def _codec(vocabulary: dict) -> BytePairCodec:
    """The codec of a broadcast vocabulary.

    A Python worker keeps broadcast values from task to task; the codec is
    kept with them, and so are the pieces and pairs that it remembers.
    """
    if "codec" not in vocabulary:
        vocabulary["codec"] = BytePairCodec(vocabulary["ranks"])
    return vocabulary["codec"]


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every whole text: doc_id, ids.

    A null or empty text has no tokens.  Every input row gives one row, also
    rows that repeat an id.  Only doc_id and text are read; other columns may
    have any name.
    """
    shared = _shared_vocabulary(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in small_batches(batch):
                ids = pa.array([codec.encode(t.as_py() or "") for t in part["text"]], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(encode, ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Bytes of encoded documents: doc_id, data.  A null list of ids gives no bytes."""
    shared = _shared_vocabulary(ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            data = [codec.decode(ids.as_py() or []) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(data, pa.binary())], ["doc_id", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id BIGINT, data BINARY")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the bytes that they decode to.

    Encoding and decoding happen in one pass, so neither ids nor texts leave
    the task.  A null text counts as empty.
    """
    shared = _shared_vocabulary(ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        names = {rank: str(rank) for rank in codec.token_bytes}
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch["text"]:
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                text_sha.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(digest, "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING")


def encode_and_restore(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Training rows: doc_id, n_tokens, ids, and the text that the ids decode to (empty for a null text)."""
    shared = _shared_vocabulary(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part in small_batches(batch):
                ids = [codec.encode(t.as_py() or "") for t in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([codec.decode(i).decode("utf-8") for i in ids], pa.string())], ["doc_id", "n_tokens", "ids", "text"])

    return _texts(docs).mapInArrow(run, "doc_id BIGINT, n_tokens BIGINT, ids ARRAY<INT>, text STRING")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def small_batches(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in parts of a few rows, so that outputs larger than their texts stay small."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def token_digest_report(spark: SparkSession, area: str) -> DataFrame:
    """Token counts and digests of every document under the multilingual vocabulary."""
    return token_digests(read_documents(spark, area), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
