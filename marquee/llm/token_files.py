"""Token ids of documents in compressed files that can be read one document at a time.

A file is a sequence of independent zstandard frames.  Each document's token
ids, little-endian unsigned 32-bit integers, form one frame.  Then comes one
frame with the directory: the ids and token counts of the documents, as
64-bit integers.  Last is a seek table in the public seekable format of
zstandard: a skippable frame that lists the compressed size, the size and the
checksum of every frame before it.  Any zstandard tool can expand a whole
file; a reader that wants some documents reads the table, the directory and
those documents' frames.
"""

from __future__ import annotations

import functools
import itertools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.stored import Stored
from marquee.sources.tables import read_table

#: Magic numbers of the seekable format: of its skippable frame and of its last four bytes.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
#: Flag in the table's footer: every entry ends in a checksum.
HAS_CHECKSUMS = 0x80
#: Follows every document.
END_ID = 0

#: Bytes of text encoded together: words repeat, so more text has fewer distinct ones to encode.
TEXT_BYTES = 12 << 20
#: Distinct pieces given to the tokenizer at a time, and joined into one text of it.
PIECES, JOINED = 20_000, 100

#: Bytes that are white space of their own.
_SPACE = np.array([b in b" \t\n\v\f\r" for b in range(256)])
#: White space of more than one byte.
_WIDE_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


class FrameWriter:
    """Writes one file of documents to an open binary stream."""

    def __init__(self, stream, level: int = 3):
        self.stream = stream
        self.packer = zstandard.ZstdCompressor(level=level)
        self.table: list[bytes] = []
        self.directory: list[tuple[int, int]] = []

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.stream.write(packed)
        self.table.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._frame(ids.astype("<u4").tobytes())
        self.directory.append((doc_id, len(ids)))

    def finish(self) -> None:
        self._frame(np.array(self.directory, "<i8").tobytes())
        table = b"".join(self.table) + struct.pack("<IBI", len(self.table), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads documents of a file, checking every frame that it expands."""

    def __init__(self, stream, size: int):
        self.stream = stream
        stream.seek(size - 9)
        frames, flags, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a file of token frames")
        stream.seek(size - 9 - 12 * frames)
        self.table = np.frombuffer(stream.read(12 * frames), "<u4").reshape(frames, 3).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0])])
        self.doc_ids, self.counts = np.frombuffer(self._frame(frames - 1), "<i8").reshape(-1, 2).T

    def _frame(self, k: int) -> bytes:
        self.stream.seek(int(self.starts[k]))
        packed, size, checksum = self.table[k].tolist()
        data = zstandard.ZstdDecompressor().decompress(self.stream.read(packed), max_output_size=size)
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return data

    def ids(self, place: int) -> np.ndarray:
        """Token ids of the document at this place of the file."""
        return np.frombuffer(self._frame(place), "<u4")

    def find(self, doc_id: int) -> Iterator[np.ndarray]:
        """Token ids of every document with this id; nothing else is expanded."""
        for place in np.flatnonzero(self.doc_ids == doc_id):
            yield self.ids(int(place))


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``TEXT_BYTES`` of text and one document at least."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // TEXT_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for begin, end in itertools.pairwise(edges):
            if begin < end:
                yield batch.slice(begin, end - begin)


@functools.lru_cache(maxsize=2)
def _encoder(definition: str):
    """The tokenizer, and how many bytes of text each of its ids stands for."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    # Byte-level vocabularies write every byte as one character; added tokens are plain text.
    sizes = {k: len(token) for token, k in tokenizer.get_vocab(with_added_tokens=False).items()}
    sizes |= {k: len(token.content.encode()) for k, token in tokenizer.get_added_tokens_decoder().items()}
    return tokenizer, np.array([sizes.get(k, 0) for k in range(max(sizes) + 1)])


def _encode_pieces(definition: str, pieces: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids of every piece, and the ids of all pieces.

    Pieces are joined before encoding, which takes far fewer calls, and told
    apart again by the bytes that each id stands for.  A piece is joined to the
    one before only where white space follows a word, as nothing is encoded
    across that place.
    """
    tokenizer, sizes = _encoder(definition)
    counts, flat = [np.empty(0, np.int64)], [np.empty(0, np.uint32)]
    for k in range(0, len(pieces), PIECES):
        part = pieces[k : k + PIECES]
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        space = _SPACE[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]]
        begins, apart = offsets[:-1] - offsets[0], np.arange(len(part)) % JOINED == 0
        apart[1:] |= ~space[begins[1:]] | space[begins[1:] - 1]
        edges = np.append(offsets[:-1][apart], offsets[-1])
        joined = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), data)
        found = tokenizer.encode_batch_fast(joined.to_pylist(), add_special_tokens=False)
        ids = np.concatenate([np.array(f.ids, np.uint32) for f in found])
        ends = np.concatenate([[0], np.cumsum(sizes[ids])])
        first = np.searchsorted(ends, offsets - offsets[0])
        if not np.array_equal(ends[first], offsets - offsets[0]):
            raise ValueError("the tokenizer does not work on bytes")
        counts.append(np.diff(first))
        flat.append(ids)
    return np.concatenate(counts), np.concatenate(flat)


def encode(definition: str, texts: pa.Array) -> Iterator[np.ndarray]:
    """Ids of each text, as the tokenizer gives them for the whole text without special tokens around it.

    Byte-level tokenizers never join a word to the space after it, so texts
    are cut there and every distinct piece is encoded once.  A text with white
    space outside ASCII is encoded whole.
    """
    tokenizer, _ = _encoder(definition)
    texts = texts.cast(pa.large_string()).fill_null("")
    whole = pc.match_substring_regex(texts, _WIDE_SPACE)
    cut = pc.if_else(whole, pa.scalar("", pa.large_string()), texts)
    _, offsets, data = cut.buffers()
    offsets = np.frombuffer(offsets, np.int64)[cut.offset : cut.offset + len(cut) + 1]
    space = _SPACE[np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[(offsets[:-1] - offsets[0])[np.diff(offsets) > 0]] = True
    begins = np.append(np.flatnonzero(begins) + offsets[0], offsets[-1])
    pieces = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), data or pa.py_buffer(b"")).dictionary_encode()

    counts, flat = _encode_pieces(definition, pieces.dictionary)
    piece = pieces.indices.to_numpy()
    ends = np.cumsum(counts[piece])
    shift = (np.cumsum(counts) - counts)[piece] - (ends - counts[piece])
    ids = flat[np.arange(len(piece) and ends[-1]) + np.repeat(shift, counts[piece])]
    first = np.concatenate([[0], ends])[np.searchsorted(begins[:-1], offsets)]
    for k, in_one in enumerate(whole.to_pylist()):
        if in_one:
            yield np.array(tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.uint32)
        else:
            yield ids[first[k] : first[k + 1]]


def write_token_files(docs: DataFrame, folder: str, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Writes the documents in ascending id order; returns one row per file.

    Columns: ``file``, ``first_id`` and ``last_id``, ``documents`` and
    ``tokens``.  Every task writes a file of its own name, so a task that runs
    again never touches a finished file, and only files named in the result
    belong to it.  ``folder`` is a path or address that Arrow's file systems
    open.  Null and empty texts hold the end id only.  Rows without an id are
    written first, as id -1; repeated rows are repeated in the files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        system, root = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.tokens.zst"
        writer = None
        for batch in _by_size(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(definition, batch.column(1))):
                if writer is None:
                    system.create_dir(root, recursive=True)
                    stream = system.open_output_stream(f"{root}/{name}", compression=None)
                    writer = FrameWriter(stream)
                writer.add(doc_id, np.append(ids, np.uint32(END_ID)))
        if writer is not None:
            writer.finish()
            stream.close()
            ids, counts = zip(*writer.directory)
            yield pa.RecordBatch.from_pylist([{"file": name, "first_id": ids[0], "last_id": ids[-1], "documents": len(ids), "tokens": sum(counts)}])

    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-1)).alias("doc_id"), F.col(text_column).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, "file string, first_id long, last_id long, documents long, tokens long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the files, from the files alone.

    Columns: ``doc_id``; ``start``, the ids of all documents before it;
    ``n_tokens``; ``ids_crc32``, the checksum of its ids; ``file`` and
    ``place``, for reading it again.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for name, start in zip(frame["file"], frame["start"]):
                path = f"{root}/{name}"
                with system.open_input_file(path) as stream:
                    reader = FrameReader(stream, system.get_file_info(path).size)
                    sums = [zlib.crc32(reader.ids(k)) for k in range(len(reader.doc_ids))]
                yield pd.DataFrame({
                    "doc_id": reader.doc_ids, "start": start + np.cumsum(reader.counts) - reader.counts, "n_tokens": reader.counts,
                    "ids_crc32": sums, "file": name, "place": np.arange(len(sums)),
                })

    before = Window.orderBy("first_id", "last_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).select("file", "start")
    spread = placed.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long, file string, place long")


def tokenizer_definition(path: str | None = None) -> str:
    """Text of a tokenizer's file; ``TOKENIZER_DIR`` names the folder of the default one."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def tokenized(docs: DataFrame, definition: str | None = None) -> DataFrame:
    """Writes the documents' token files below the checkpoint folder and reads them back."""
    store = Stored(docs.sparkSession, "token-files")
    folder = f"{store.folder}/files"
    if "://" not in folder and not folder.startswith("file:"):
        folder = os.path.abspath(folder)
    files = store(write_token_files(docs, folder, definition or tokenizer_definition()), "manifest")
    return read_token_files(files, folder)


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, with each document's place, length and checksum."""
    return tokenized(read_table(spark, folder, "documents"))
