"""Token ids in seekable Zstandard files.

A file holds independent Zstandard frames of whole documents' ids (little-endian unsigned
32-bit integers), then a skippable frame that lists the documents, then a seek table in the
format of Zstandard's seekable files: each frame's sizes and checksum, found from the end of
the file. A reader decompresses only the frames with documents that it wants; any Zstandard
tool can decompress the whole.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache, reduce
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import work_dir

from .common import join_values, prepare_python, slices, table, words
from .files import FILE_BYTES, read_files, write_files

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 1 << 7
#: Bytes of ids at which a frame ends.
FRAME_BYTES = 1 << 20
#: Words that a worker remembers at most, with their ids.
REMEMBERED = 400_000
#: A control character that has a token of its own.
MARK = "\x01"


def tokenizer_file(folder: str | None = None) -> str:
    """The lower-case word tokenizer, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@lru_cache(10_000)
def stays_letter(char: str) -> bool:
    """Whether ``char`` still ends with a letter in normal form and lower case; some end with a mark then."""
    return normalize("NFC", char).lower()[-1:].isalpha()


class WordCoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that drop white space and lower-case their input, and so give a text the ids
    of its words in a row. Texts that spell out a special token are encoded as a whole.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # words are in lower case, where ordinary text can look like one
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def learn(self, new: list[str]) -> None:
        """Encode words that aren't known yet, many in one text with a mark between them."""
        marked = [word for word in new if MARK in word]
        plain = [word for word in new if MARK not in word]
        texts = [f" {MARK} ".join(plain[i : i + 1000]) for i in range(0, len(plain), 1000)]
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        ids = [np.array(x.ids + mark, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(ids) if ids else np.empty(0, "<u4")
        ends, data = np.flatnonzero(ids == mark[0]).tolist(), ids.tobytes()
        self.known.update((w, data[4 * a + 4 : 4 * b]) for w, a, b in zip(plain, [-1, *ends], ends))
        for word in marked:
            self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        has_special = reduce(pc.or_, (pc.match_substring(texts, token) for token in self.special), pa.nulls(len(texts), pa.bool_()).fill_null(False))
        if whole := pc.indices_nonzero(has_special.fill_null(False)).to_pylist():
            rest = self.encode(pc.if_else(has_special, None, texts)).to_pylist()
            self.tokenizer.encode_special_tokens = False
            for i in whole:
                rest[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
            self.tokenizer.encode_special_tokens = True
            return pa.array(rest, pa.binary())
        coded, ends = words(texts)
        # No token crosses from a letter to a full stop or comma, so these are split off.
        parts = [(w[:-1], w[-1]) if w[-1] in ".," and stays_letter(w[-2:-1]) else (w, "") for w in coded.dictionary.to_pylist()]
        self.known[""] = b""
        self.learn([w for w in {w for part in parts for w in part} if w not in self.known])
        ids = pa.array([self.known[word] + self.known[stop] for word, stop in parts], pa.binary())
        return join_values(ids, coded.indices.to_numpy(), ends)


@lru_cache(1)
def word_coder(tokenizer: str) -> WordCoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return WordCoder(tokenizer)


class FileBuilder:
    """Gathers documents into the content of one file, without the last four bytes."""

    def __init__(self, part: int, number: int):
        self.place, self.frames, self.seek, self.listed, self.open, self.size = (part, number), [], [], [], [], 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.listed.append(struct.pack("<?qIQ", doc_id is None, doc_id or 0, len(self.seek), len(ids)))
        self.open.append(ids)
        if sum(map(len, self.open)) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        from xxhash import xxh64_intdigest
        from zstandard import ZstdCompressor

        if self.open:
            ids = b"".join(self.open)
            frame = ZstdCompressor(level=1).compress(ids)
            self.seek.append(struct.pack("<III", len(frame), len(ids), xxh64_intdigest(ids) & 0xFFFFFFFF))
            self.frames.append(frame)
            self.size += len(frame)
            self.open = []

    def content(self) -> bytes:
        self.end_frame()
        listed = struct.pack("<II", *self.place) + b"".join(self.listed)
        listed = struct.pack("<II", SKIPPABLE, len(listed)) + listed
        seek = b"".join(self.seek) + struct.pack("<III", len(listed), 0, 0)
        footer = struct.pack("<IB", len(self.seek) + 1, HAS_CHECKSUMS)
        return b"".join([*self.frames, listed, struct.pack("<II", SEEK_TABLE, len(seek) + 9), seek, footer])


def read_listed(content: bytes):
    """A file's place among the others, its documents and where its frames lie, from its end."""

    frames, _, magic = struct.unpack("<IBI", content[-9:])
    if magic != SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    seek = np.frombuffer(content, "<u4", 3 * frames, len(content) - 9 - 12 * frames).reshape(-1, 3)
    starts = np.concatenate([[0], np.cumsum(seek[:, 0], dtype=np.int64)])
    place = struct.unpack("<II", content[starts[-2] + 8 : starts[-2] + 16])
    kind = np.dtype([("none", "?"), ("doc_id", "<i8"), ("frame", "<u4"), ("bytes", "<u8")])
    return place, np.frombuffer(content[starts[-2] + 16 : starts[-1]], kind), starts, seek


def read_ids(content: bytes, wanted: set | None = None):
    """``(position, doc_id, ids)`` of a file's documents, or of those wanted, frame by frame.

    Raises ``ValueError`` if a frame that it decompresses doesn't have its checksum.
    """
    from xxhash import xxh64_intdigest
    from zstandard import ZstdDecompressor

    _, listed, starts, seek = read_listed(content)
    cuts = np.flatnonzero(np.diff(listed["frame"], prepend=-1)).tolist()
    for first, end in zip(cuts, [*cuts[1:], len(listed)]):
        docs = [None if none else i for none, i in zip(listed["none"][first:end].tolist(), listed["doc_id"][first:end].tolist())]
        if wanted is not None and wanted.isdisjoint(docs):
            continue
        frame = int(listed["frame"][first])
        ids = ZstdDecompressor().decompress(content[starts[frame] : starts[frame + 1]], max_output_size=int(seek[frame, 1]))
        if xxh64_intdigest(ids) & 0xFFFFFFFF != seek[frame, 2]:
            raise ValueError(f"frame {frame} is damaged")
        at = 0
        for position, (doc, size) in enumerate(zip(docs, listed["bytes"][first:end].tolist()), first):
            if wanted is None or doc in wanted:
                yield position, doc, ids[at : at + size]
            at += size


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode ``text`` and write the ids, ``end_id`` after each document, in ascending ``doc_id`` order.

    Null ids come first; rows with equal ids stay, in any order. A null text counts as empty.
    """
    prepare_python(docs.sparkSession)
    end = struct.pack("<I", end_id)

    def pack(batches):
        from pyspark import TaskContext

        out = lambda f: pa.RecordBatch.from_arrays([pa.array([f.content()], pa.binary())], names=["content"])
        part, number = TaskContext.get().partitionId(), 0
        file = FileBuilder(part, number)
        for batch in batches:
            for rows in slices(batch):
                ids = word_coder(tokenizer).encode(rows.column("text"))
                for doc_id, x in zip(rows.column("doc_id").to_pylist(), ids.to_pylist()):
                    file.add(doc_id, x + end)
                    if file.size >= FILE_BYTES:
                        yield out(file)
                        number += 1
                        file = FileBuilder(part, number)
        if file.listed:
            yield out(file)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id")
    write_files(ordered.sortWithinPartitions("doc_id").mapInArrow(pack, "content binary"), struct.pack("<I", SEEKABLE), path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``part``, ``number``, ``position``, ``doc_id``, ``token_ids`` of all documents, or of those given.

    ``part``, ``number`` and ``position`` give the order in which they were written.
    """
    prepare_python(spark)
    wanted = None if doc_ids is None else set(doc_ids)

    def unpack(batches):
        for batch in batches:
            for content in batch.column("content"):
                content = content.as_py()
                place = read_listed(content)[0]
                rows, size = [], 0
                for row in read_ids(content, wanted):
                    rows.append((*place, *row))
                    size += len(row[-1])
                    if size >= FILE_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    def as_batch(rows):
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["part", "number", "position", "doc_id", "token_ids"]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    return read_files(spark, path).mapInArrow(unpack, "part long, number long, position long, doc_id long, token_ids binary")


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``number``, ``before``: the ids in all files before each one. Reads no frame."""
    prepare_python(spark)

    def count(batches):
        for batch in batches:
            for content in batch.column("content"):
                (part, number), listed, *_ = read_listed(content.as_py())
                row = [part, number, int(listed["bytes"].sum()) // 4]
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in row], names=["part", "number", "ids"])

    sizes = read_files(spark, path).mapInArrow(count, "part long, number long, ids long")
    # One row for each part of the table goes through a single task here, not one for each document.
    parts = sizes.groupBy("part").agg(F.sum("ids").alias("all")).select(
        "part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("earlier"))
    within = F.sum("ids").over(Window.partitionBy("part").orderBy("number")) - F.col("ids")
    return sizes.withColumn("within", within).join(parts, "part").select(
        "part", "number", (F.col("earlier") + F.col("within")).alias("before"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids to files, then read back where each one starts, its length and checksum."""
    path = work_dir(spark, "tokens")
    write_tokens(table(spark, root, "documents"), tokenizer_file(), path)
    docs = read_tokens(spark, path).select("part", "number", "position", "doc_id", F.crc32("token_ids").alias("ids_crc32"),
                                           (F.length("token_ids") / 4).cast("long").alias("n_tokens"))
    earlier = F.sum("n_tokens").over(Window.partitionBy("part", "number").orderBy("position")) - F.col("n_tokens")
    return docs.withColumn("earlier", earlier).join(file_starts(spark, path), ["part", "number"]).select(
        "doc_id", (F.col("before") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32")
