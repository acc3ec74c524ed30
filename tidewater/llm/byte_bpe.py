"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

A task gathers the distinct words of its texts. An inverted index leads from each pair of
neighbouring tokens to its places in all words, so that a pair's rank is looked up once. In
each turn every word takes its next merge in rank order, at all its places, and only the
touched neighbours are indexed anew. Words are shared by the texts of a task and remembered by
its worker, up to a fixed number.
"""

from __future__ import annotations

import os
from base64 import b64decode
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import join_values, map_texts, prepare_python, table

#: How texts are cut into pieces that no token crosses.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_MERGE = np.iinfo(np.int64).max

#: Words that a worker remembers at most, with their ids.
REMEMBERED = 200_000


def rank_file(folder: str | None = None) -> bytes:
    """The rank file of the 50k vocabulary, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class Coder:
    """Encodes and decodes with the ranks of one file."""

    def __init__(self, ranks: bytes):
        import regex

        self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.pieces = regex.compile(PIECES).findall
        # Every way to put a token together from two others, as left << 32 | right.
        ways = sorted((self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                      for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks)
        self.pairs, self.merged = np.array([*ways, (NO_MERGE, NO_MERGE)], np.int64).T.copy()
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.known: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of tokens; ``NO_MERGE`` if there is none."""
        pairs, places = np.unique(left << 32 | right, return_inverse=True)
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.merged[found], NO_MERGE)[places]

    def replay(self, pieces: list[bytes], one_place: bool = False) -> list[bytes]:
        """The token ids of each piece. ``one_place``: each turn merges only the first place in a piece."""
        if not pieces:
            return []
        size = np.array([len(p) for p in pieces])
        token = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), size)
        rank = np.full(len(token), NO_MERGE)  # of the merge of a token and the next
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        rank[inner] = self.rank(token[inner], token[inner + 1])
        done, again = [], np.zeros(len(pieces), bool)
        while len(token):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            least = np.minimum.reduceat(rank, starts)
            size = np.diff(starts, append=len(token))
            ended = np.repeat(least == NO_MERGE, size)
            done.append((piece[ended], token[ended]))
            at = np.flatnonzero((rank == np.repeat(least, size)) & ~ended)
            if one_place:
                at = at[np.diff(piece[at], prepend=-1) > 0]
            else:  # of places that overlap, as in a run of one character, every second
                first = np.diff(at, prepend=-2) > 1
                at = at[(np.arange(len(at)) - np.flatnonzero(first)[np.cumsum(first) - 1]) % 2 == 0]
            made = rank[at]
            token[at] = made
            rank[at] = rank[at + 1]
            keep = ~ended
            keep[at + 1] = False
            shift = np.cumsum(keep) - 1
            token, piece, rank, at = token[keep], piece[keep], rank[keep], shift[at]
            after = at[:-1] if len(at) and at[-1] == len(token) - 1 else at
            after = after[piece[after] == piece[after + 1]]
            before = at[at > 0] - 1
            before = before[piece[before] == piece[before + 1]]
            touched = np.concatenate([before, after])
            rank[touched] = self.rank(token[touched], token[touched + 1])
            if not one_place:  # a lower rank that has come up should have gone before the other places
                several = piece[at[1:]][np.diff(piece[at]) == 0]
                if len(several):
                    low = np.full(len(pieces), NO_MERGE)
                    np.minimum.at(low, piece[touched], rank[touched])
                    last = np.zeros(len(pieces), np.int64)
                    last[piece[at]] = made
                    again[several[low[several] < last[several]]] = True
        piece, token = (np.concatenate(x) for x in zip(*done))
        token = token[np.argsort(piece, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(piece, minlength=len(pieces)) * 4).tolist()
        ids = [token[a:b] for a, b in zip([0, *ends], ends)]
        redo = np.flatnonzero(again).tolist()
        for i, x in zip(redo, self.replay([pieces[i] for i in redo], one_place=True)):
            ids[i] = x
        return ids

    def look_up(self, words: list[str]) -> list[bytes]:
        """The ids of each word, or longer stretch of text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = {word: self.pieces(word) for word in words if word not in self.known}
        ids = {piece: piece.encode() for found in new.values() for piece in found}
        whole = {p: self.ranks[b].to_bytes(4, "little") for p, b in ids.items() if b in self.ranks}
        rest = {p: b for p, b in ids.items() if p not in whole}
        ids = whole | dict(zip(rest, self.replay(list(rest.values()))))
        coded = {word: b"".join([ids[p] for p in found]) for word, found in new.items()}
        result = [self.known[w] if w in self.known else coded[w] for w in words]
        self.known.update((w, x) for w, x in coded.items() if len(w) < 100)
        return result

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Each text's token ids as little-endian unsigned 32-bit integers.

        No piece crosses from other text into a space with a word after it, so texts are cut
        there. Those with a space before other white space or the end stay whole.
        """
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, r" ([\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\pZ]|$)")
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        ends = cut.offsets.to_numpy()
        coded = cut.values.dictionary_encode()
        firsts = pc.if_else(whole, texts, cut.values.take(cut.offsets[:-1])).to_pylist()
        index = coded.indices.to_numpy().copy()
        index[ends[:-1]] = len(coded.dictionary) + np.arange(len(texts))
        ids = self.look_up([" " + word for word in coded.dictionary.to_pylist()] + firsts)
        return join_values(pa.array(ids, pa.binary()), index, ends)


def join_tokens(ids: pa.BinaryArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    """The bytes that each row's ids stand for."""
    sizes = pc.fill_null(pc.binary_length(ids), 0).to_numpy(zero_copy_only=False) // 4
    flat = np.frombuffer(b"".join(x for x in ids.to_pylist() if x), "<u4").astype(np.int64)
    return join_values(tokens, flat, np.concatenate([[0], np.cumsum(sizes)]))


@lru_cache(1)
def coder(ranks: bytes) -> Coder:
    return Coder(ranks)


@lru_cache(1)
def token_table(ranks: bytes) -> pa.BinaryArray:
    """The bytes of each token, by id."""
    tokens = {int(rank): b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``: little-endian unsigned 32-bit integers.

    Gives the ids of the tiktoken library without special tokens. A null text has no ids.
    """
    return map_texts(docs, lambda texts: [coder(ranks).encode(texts)], "token_ids binary")


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """As ``encode``, with ``decoded`` as well: the bytes that the ids stand for, made in the same Python process."""
    def both(texts):
        ids = coder(ranks).encode(texts)
        return [ids, join_tokens(ids, token_table(ranks))]

    return map_texts(docs, both, "token_ids binary, decoded binary")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` with ``decoded``, the text's bytes (ids may end within a character), in place of ``token_ids``."""
    prepare_python(tokens.sparkSession)
    kept = [f for f in tokens.schema if f.name != "token_ids"]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                decoded = join_tokens(part.column("token_ids"), token_table(ranks))
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [decoded], names=[f.name for f in kept] + ["decoded"])

    return tokens.mapInArrow(run, T.StructType([*kept, T.StructField("decoded", T.BinaryType())]))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(table(spark, root, "documents").select("doc_id", "text"), rank_file())
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
