"""Token ids in files of length-delimited binary records.

A record frames one sequence, all numbers little-endian:

    uint64 n | uint32 check(n) | n bytes of payload | uint32 check(payload) | newline

The payload is the sequence's key (int64), the bytes per id (uint8: 2 or 4) and its ids.
``check`` is the CRC-32 rotated right by 15 bits plus a constant, so that a record which
itself holds checksums is still checked well.  Spark's text writer stores the records,
with the newline as its line separator, so they reach every file system that Spark
writes to and a lost executor leaves no half-written file.  An index beside the data,
``<folder>/index``, has each record's file, offset and size for reading in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airmart.llm.running import with_start
from airmart.llm.textscan import Texts, group_sizes, slices, spread, texts
from airmart.session import run_location

RECORDS_PER_FILE = 1 << 14
CACHED_WORDS = 2_000_000
_LENGTH, _CHECK, _HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<qB")


def check(data: bytes) -> int:
    """The masked checksum of some bytes."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(key: int, ids: np.ndarray, width: int) -> bytes:
    """One record, without the newline that ends it."""
    payload = _HEAD.pack(key, width) + ids.astype(f"<u{width}").tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join((length, _CHECK.pack(check(length)), payload, _CHECK.pack(check(payload))))


def unframe(data: bytes, at: int) -> tuple[int, np.ndarray, int]:
    """The key and ids of the record at an offset, and the next record's offset."""
    length = data[at:at + 8]
    begin = at + 12
    if len(length) < 8 or _CHECK.unpack_from(data, at + 8)[0] != check(length):
        raise ValueError(f"damaged record length at byte {at}")
    end = begin + _LENGTH.unpack(length)[0]
    payload = data[begin:end]
    if _CHECK.unpack_from(data, end)[0] != check(payload):
        raise ValueError(f"damaged record at byte {at}")
    key, width = _HEAD.unpack_from(payload)
    return key, np.frombuffer(payload, f"<u{width}", offset=_HEAD.size), end + 5


@dataclass
class KnownWords:
    """Ids of words by the hash of the word, in ascending order of hashes."""

    words: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    ids: np.ndarray

    def merged(self, other: KnownWords) -> KnownWords:
        words = np.concatenate([self.words, other.words])
        order = np.argsort(words)
        return KnownWords(words[order],
                          np.concatenate([self.begin, other.begin + len(self.ids)])[order],
                          np.concatenate([self.size, other.size])[order],
                          np.concatenate([self.ids, other.ids]))


PROBES = ("word", "Word", "12", "...", "don't", "\u00e9t\u00e9", "\u4f60\u597d", "<a>", "_")
"""Words of different kinds that show what a tokenizer does at white space."""


def open_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file, set to encode whole texts and nothing else."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def id_width(tokenizer: Tokenizer) -> int:
    """The bytes that hold any id of the tokenizer."""
    return 2 if max(tokenizer.get_vocab().values(), default=0) < 1 << 16 else 4


def splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Whether the ids of a text are those of its words, so that white space leaves no trace."""
    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if any(t.lstrip or t.rstrip or t.content.split() != [t.content]
           for t in tokenizer.get_added_tokens_decoder().values()):
        return False
    alone = {word: ids(word) for word in ("", *PROBES)}
    return all(ids(f"{a}{space}{b}") == alone[a] + alone[b]
               for a in alone for b in alone for space in (" ", "  ", "\n", "\t", "\r\n", "\v\f"))


class TextEncoder:
    """Encodes texts whole, which is right for every tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.width = id_width(tokenizer)

    def encode(self, t: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where those of each text begin and end."""
        data = t.data.tobytes()
        found = [np.array(self.tokenizer.encode(data[a:b].decode(), add_special_tokens=False).ids, f"<u{self.width}")
                 for a, b in zip(t.offsets[:-1].tolist(), t.offsets[1:].tolist(), strict=True)]
        return (np.concatenate([*found, np.empty(0, f"<u{self.width}")]),
                np.cumsum([0, *map(len, found)]))


class WordEncoder:
    """Encodes texts word by word, for tokenizers that split at white space and drop it.

    Each different word is encoded once and its ids are remembered, as tables whose
    sizes at least double from the last to the first.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.width = id_width(tokenizer)
        self.known: list[KnownWords] = []

    def _learn(self, words: np.ndarray, texts_: list[str]) -> None:
        found = []
        for at in range(0, len(texts_), 4096):
            found += [e.ids for e in self.tokenizer.encode_batch_fast(
                texts_[at:at + 4096], add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), f"<u{self.width}", int(size.sum()))
        new = KnownWords(words, np.cumsum(size) - size, size, ids)
        if sum(len(k.words) for k in self.known) > CACHED_WORDS:
            self.known = []
        while self.known and len(self.known[-1].words) < 2 * len(new.words):
            new = self.known.pop().merged(new)
        self.known.append(new)

    def encode(self, t: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where those of each text begin and end."""
        start, end, owner = t.words
        hashes = t.hashes(start, end)
        first, _, word = group_sizes(hashes)
        different = hashes[first]
        size, ids = np.zeros(len(first), np.int64), []
        missing = np.arange(len(first))
        places = []
        for turn in range(2):
            for known in self.known if turn == 0 else self.known[-1:]:
                if not len(missing) or not len(known.words):
                    continue
                at = np.searchsorted(known.words, different[missing])
                at[at == len(known.words)] = 0
                hit = known.words[at] == different[missing]
                size[missing[hit]] = known.size[at[hit]]
                ids.append(known.ids[spread(known.begin[at[hit]], known.size[at[hit]])[0]])
                places.append(missing[hit])
                missing = missing[~hit]
            if turn == 0 and len(missing):
                data = t.data.tobytes()
                self._learn(different[missing], [data[a:b].decode() for a, b in zip(
                    start[first[missing]].tolist(), end[first[missing]].tolist(), strict=True)])
        # The ids lie in the order in which the tables had the words.
        order = np.concatenate([*places, np.empty(0, np.int64)]).astype(np.int64)
        begin = np.empty(len(first), np.int64)
        begin[order] = np.cumsum(size[order]) - size[order]
        flat = np.concatenate([*ids, np.empty(0, f"<u{self.width}")])
        ends = np.concatenate([[0], np.cumsum(size[word])])
        return (flat[spread(begin[word], size[word])[0]],
                ends[np.searchsorted(owner, np.arange(len(t) + 1))])


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder | TextEncoder:
    """The encoder of a Python worker, which serves all its tasks."""
    tokenizer = open_tokenizer(path)
    return WordEncoder(tokenizer) if splits_at_spaces(tokenizer) else TextEncoder(tokenizer)


def _framer(tokenizer: str, end_id: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for part, column in slices(batch, batch.column("text")):
                ids, begin = encoder.encode(texts(column))
                end = np.array([end_id], ids.dtype)
                records = [frame(key, np.concatenate([ids[a:b], end]), encoder.width)
                           for key, a, b in zip(part.column("doc_id").to_pylist(), begin[:-1],
                                                begin[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    return scan


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            data, at, rows = content.as_py(), 0, []
            while at < len(data):
                key, ids, after = unframe(data, at)
                rows.append((key, at, after - at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                at = after
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array([path.as_py()] * len(rows), pa.string()),
                 *(pa.array(c, pa.int64()) for c in columns)],
                ["path", "doc_id", "offset", "n_bytes", "n_tokens", "ids_crc32"])


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{folder}/data").select("path", "content")


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write ``<folder>/data`` in ascending ``doc_id`` order, then the index.

    ``end_id`` is appended to each sequence.  A null or blank text gives a sequence of
    that id alone; rows that share a ``doc_id`` stand side by side.  Other columns are
    ignored.  The index is made from the written files, whose checksums this verifies.
    """
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_framer(tokenizer, end_id), "record binary")
     .select(F.col("record").cast("string"))
     .write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("lineSep", "\n")
     .text(f"{folder}/data"))
    (_files(docs.sparkSession, folder)
     .mapInArrow(_index, "path string, doc_id bigint, offset bigint, n_bytes bigint, "
                         "n_tokens bigint, ids_crc32 bigint")
     .write.parquet(f"{folder}/index"))


def read_records(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of all records, or of those whose ``doc_id`` is in ``wanted``.

    Only the wanted offsets of a file are decoded, in the order that the index gives.
    """
    index = spark.read.parquet(f"{folder}/index")
    if wanted is not None:
        index = index.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    offsets = index.groupBy("path").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch.column("content"), batch.column("offsets"),
                                       strict=True):
                data = content.as_py()
                found = [unframe(data, at) for at in places.as_py()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key for key, _, _ in found], pa.int64()),
                     pa.array([ids.astype(np.int64) for _, ids, _ in found],
                              pa.list_(pa.int64()))], ["doc_id", "ids"])

    return (_files(spark, folder).join(offsets, "path").select("content", "offsets")
            .mapInArrow(decode, "doc_id bigint, ids array<bigint>"))


def run_token_records(spark: SparkSession, source_dir: str, tokenizer: str | None = None,
                      end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Write all documents as token records; return each one's place, size and checksum.

    ``tokenizer`` is a tokenizer file that every executor can open, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = folder or run_location(spark, "token-records")
    write_records(spark.read.parquet(f"{source_dir}/documents.parquet"), folder, tokenizer, end_id)
    index = spark.read.parquet(f"{folder}/index")
    # Spark numbers the files in the order of the ids that they hold.
    file = F.struct(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long"),
                    F.length("path"), "path")
    return (with_start(index, [], F.col("n_tokens"), "start", [F.col("doc_id"), F.col("offset")],
                       cell=file)
            .select("doc_id", "start", "n_tokens", "ids_crc32", "path", "offset", "n_bytes"))
