"""Token ids in a compact binary format.

A file is a sequence of blocks; each holds the tokens of consecutive
documents. Within a block, ids are replaced by their rank of frequency, so that
the most frequent 256 take one byte. Ranks are written with one to four bytes
each, and the lengths lie apart from them: four 2-bit lengths to a control
byte. A reader looks up each control byte in a table and finds all values of a
block with a few array operations, without a loop over tokens.

Layout of a block, all numbers little-endian and unsigned::

    magic "TIDB" | documents u32 | tokens u64 | distinct ids u32 | data bytes u64
    document keys i64[documents] | document lengths u32[documents]
    ids by rank u32[distinct] | control bytes [ceil(tokens / 4)] | data bytes

A line feed follows each block.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.raw_files import read_files, write_bytes
from storelens.session import ensure_checkpoint_dir

HEADER = struct.Struct("<4sIQIQ")
MAGIC = b"TIDB"
BLOCK_TOKENS = 1 << 19
CACHED_WORDS = 1_200_000
FILE_BLOCKS = 64  # blocks of a file: some 100 MB
ENCODED_TEXTS = 256  # texts whose new words are encoded together

# For each control byte, the lengths of its four values.
LENGTHS = np.array([[(c >> (2 * i) & 3) + 1 for i in range(4)] for c in range(256)], dtype=np.uint8)


def encode_block(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One block with the tokens ``ids`` of documents ``keys``, ``lengths`` tokens each."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, dtype=np.int64)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    ranks = np.zeros(len(counts), dtype=np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    values = ranks[ids]
    sizes = (1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)).astype(np.uint8)
    padded = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    padded[:len(ids)] = sizes - 1
    quads = padded.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) < sizes[:, None]
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    return b"".join([HEADER.pack(MAGIC, len(keys), len(ids), len(by_rank), len(data)),
                     keys.astype("<i8").tobytes(), lengths.astype("<u4").tobytes(), by_rank.tobytes(),
                     control.tobytes(), data.tobytes()])


def decode_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (document keys, lengths, ids) for each block of a file."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        got = np.frombuffer(content, dtype=kind, count=count, offset=at)
        at += got.nbytes
        return got

    while at < len(content):
        magic, documents, tokens, distinct, size = HEADER.unpack_from(content, at)
        if magic != MAGIC:
            raise ValueError(f"no token block at byte {at}")
        at += HEADER.size
        keys, lengths = take("<i8", documents), take("<u4", documents)
        by_rank, control, data = take("<u4", distinct), take("u1", -(-tokens // 4)), take("u1", size)
        at += 1
        sizes = LENGTHS[control].reshape(-1)[:tokens]
        ends = np.cumsum(sizes, dtype=np.int64)
        starts = ends - sizes
        values = data[starts].astype(np.uint32) if tokens else np.zeros(0, dtype=np.uint32)
        for i in range(1, int(sizes.max(initial=1))):
            longer = np.flatnonzero(sizes > i)
            values[longer] |= data[starts[longer] + i].astype(np.uint32) << np.uint32(8 * i)
        yield keys, lengths, by_rank[values]


class WordwiseEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins what lies on both sides of a single space or
    line feed between two other characters, or of a stop or comma after a
    letter or digit. So a text's ids are those of its words in a row, and words
    seen before come from a cache of bounded size. Texts with other white space
    or a special token of the tokenizer are encoded whole.
    """

    _pairs = ("  ", " \n", "\n ", "\n\n", "\x00")
    _other_space = re.compile(r"[^\S \n]")
    _loose_stop = re.compile(r"[.,](?<=[\W_].)")  # looks back, since stops are rarer than what may come before them

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids
        if len(self.line_feed) != 1:
            raise ValueError("the tokenizer must have a token for a line feed")
        self.cache: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str] | None:
        """Words of a text, with the space before them; None if it must be encoded whole."""
        if (text[:1].isspace() or text[-1:].isspace() or any(pair in text for pair in self._pairs)
                or self._other_space.search(text) or any(token in text for token in self.special)):
            return None
        if not self._loose_stop.search(text):
            text = text.replace(".", "\x00.").replace(",", "\x00,")
        return text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids  # without places in the text

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._words(text) for text in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = list(set().union(*filter(None, split)).difference(self.cache, ("\n", "")))
        # One text of all new words, a line to each; a line feed is a token of its own there.
        ids = np.array(self._ids("".join(w + "\n" for w in new)), dtype="<u4")
        raw, start = ids.tobytes(), 0
        for word, end in zip(new, (4 * np.flatnonzero(ids == self.line_feed[0])).tolist(), strict=True):
            self.cache[word] = raw[start:end]
            start = end + 4
        self.cache |= {"": b"", "\n": np.array(self.line_feed, dtype="<u4").tobytes()}
        find = self.cache.__getitem__
        return [b"".join(map(find, words)) if words is not None else np.array(self._ids(text), dtype="<u4").tobytes()
                for text, words in zip(texts, split, strict=True)]


@functools.lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> WordwiseEncoder:
    """The encoder of this process, kept so that later tasks find its cache filled."""
    return WordwiseEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      key: str = "doc_id", text: str = "text", block_tokens: int = BLOCK_TOKENS,
                      file_blocks: int = FILE_BLOCKS) -> None:
    """Encode every text and write the ids to files below ``path`` in ascending order of ``key``.

    ``tokenizer_file`` holds a byte-level BPE tokenizer. Each document's ids are
    followed by ``end_id``; a null text counts as empty. A text that spells a
    special token has that token's id, as the tokenizer gives it. ``key`` is an
    integer; null keys are not allowed, and rows that repeat a key are documents
    of their own. A block ends with the document that fills ``block_tokens``,
    and a file after ``file_blocks`` blocks. Files follow each other in the order
    of their names.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = shared_encoder(tokenizer_file).encode, struct.pack("<I", end_id)
        keys: list[int] = []
        lengths: list[int] = []
        parts: list[bytes] = []
        tokens = 0

        def block() -> pa.RecordBatch:
            made = encode_block(np.array(keys, dtype=np.int64), np.array(lengths, dtype=np.int64),
                                np.frombuffer(b"".join(parts), dtype="<u4"))
            return pa.RecordBatch.from_arrays([pa.array([made], pa.binary())], ["block"])

        for batch in batches:
            for first in range(0, batch.num_rows, ENCODED_TEXTS):
                some = batch.slice(first, ENCODED_TEXTS)
                texts = [text or "" for text in some.column(1).to_pylist()]
                for doc, ids in zip(some.column(0).to_pylist(), encode(texts), strict=True):
                    keys.append(doc)
                    lengths.append(len(ids) // 4 + 1)
                    parts += (ids, end)
                    tokens += lengths[-1]
                    if tokens >= block_tokens:
                        yield block()
                        keys, lengths, parts, tokens = [], [], [], 0
        if keys:
            yield block()

    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key)
    write_bytes(ordered.mapInArrow(blocks, "block binary"), F.col("block"), path, "\n", max_records=file_blocks)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of the files below ``path``, in no particular order.

    ``doc_id``; ``start``, the tokens of all documents before it; ``n_tokens``;
    ``ids_crc32``, a checksum of its ids as little-endian 32-bit integers; and
    ``file`` and ``file_start``, its first token's place in its file.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                before = 0
                for keys, lengths, ids in decode_blocks(content.as_py()):
                    ends = np.cumsum(lengths, dtype=np.int64)
                    starts = ends - lengths
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(starts + before), pa.array(lengths.astype(np.int64)),
                         pa.array(sums, pa.int64()), pa.array([file] * len(keys), pa.string())],
                        ["doc_id", "file_start", "n_tokens", "ids_crc32", "file"])
                    before += len(ids)

    ensure_checkpoint_dir(spark)
    rows = read_files(spark, path).mapInArrow(
        documents, "doc_id long, file_start long, n_tokens long, ids_crc32 long, file string").checkpoint()
    # One row for each file, so neither the window nor the broadcast grows with the documents.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("_n"), F.min("doc_id").alias("_first"))
    before = Window.orderBy("_first", "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("_before") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32", "file", "file_start")
