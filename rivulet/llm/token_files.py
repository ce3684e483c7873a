"""Token ids of documents in compact binary files.

`write_tokens` turns each text into ids and codes them with a Huffman code of all ids of the collection
(`rivulet.llm.huffman`). A folder of token files holds `code`, the length of each id's code, one byte an id, and
`blocks`, files in ascending order of document ids. A file is a row of blocks that decode on their own:

    magic "TKB1", then documents, segments and bytes of code as three 64-bit integers
    per document: id, 1 if it has an id, number of tokens, first byte of its code (64-bit integers)
    per segment: the bit at which it begins, counted from its document's first byte (64-bit integers)
    the code, and a newline

All integers are little-endian.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import string
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.config import work_path
from rivulet.llm import huffman
from rivulet.llm.storage import bounded_batches, read_table, remove_folder, stored, stored_at

END_ID = 0
MAGIC = b"TKB1"
HEADER = "<4s3q"
# Blocks of at most 8 MB of code (and one longer document) in a file.
FILE_BLOCKS = 8
# Files up to which the table of their sizes is broadcast (one short row each).
BROADCAST_FILES = 500_000
# Characters of distinct pieces whose ids a worker remembers.
REMEMBERED = 8_000_000
# A byte-level tokenizer always begins anew at a space before a visible character: texts are cut there.
_CUT = re.compile(r" (?=[\w!-~])")
_OTHER_SPACE = re.compile(r" (?![\w!-~])")
# A space before a word, as byte-level vocabularies write it. Letters of ASCII stand for themselves there.
SPACE = "\u0120"
# ASCII punctuation except the apostrophe, which also begins endings such as 's.
PUNCTUATION = string.punctuation.replace("'", "")


class TextEncoder:
    """Ids of whole texts, looked up piece by piece, so that the tokenizer sees a repeated piece once."""

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # names of special tokens in a text are ordinary text
        kind = self.tokenizer.pre_tokenizer
        plain = self.tokenizer.normalizer is None and all(t.special for t in self.tokenizer.get_added_tokens_decoder().values())
        self.by_piece = plain and type(kind).__name__ == "ByteLevel" and kind.use_regex and not kind.add_prefix_space
        # A plain word is one unit of the byte-level pattern, so the model can encode it without the pattern.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.known: dict[str, bytes] = {}  # ids of pieces after a space
        self.characters = 0
        self.widths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)  # bytes of each id
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.widths[number] = len(token)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces, plain words and others each as one text."""
        plain = [piece for piece in pieces if piece.isascii() and piece.isalpha()]
        for own, space, encoder in ((list(pieces.difference(plain)), " ", self.tokenizer), (plain, SPACE, self.plain)):
            if own:
                text = space + (space if space == " " else f" {space}").join(own)
                (found,) = encoder.encode_batch_fast([text], add_special_tokens=False)
                self._remember(own, np.array(found.ids, np.uint32))

    def _remember(self, pieces: list[str], ids: np.ndarray) -> None:
        """Cut the ids of joined pieces where the bytes of each piece, and of the space before it, end."""
        ends = np.cumsum([len(piece.encode()) + 1 for piece in pieces])
        cuts = (4 * np.searchsorted(np.cumsum(self.widths[ids]), ends, side="right")).tolist()
        data = ids.tobytes()
        self.known.update(zip(pieces, map(data.__getitem__, map(slice, [0, *cuts], cuts)), strict=True))
        self.characters += int(ends[-1])

    def _known_ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces after a space. Punctuation behind a word is a unit of its own: only the word is remembered."""
        marks = {}
        for at, piece in enumerate(pieces):
            if not piece.isalpha() and (word := piece.rstrip(PUNCTUATION)).isalpha():
                pieces[at], marks[at] = word, piece[len(word) :]
        if new := set(itertools.filterfalse(self.known.__contains__, pieces)):
            self._learn(new)
        ids = list(map(self.known.__getitem__, pieces))
        if self.characters > REMEMBERED:
            self.known.clear()
            self.characters = 0
        distinct = list(set(marks.values()))
        encoded = dict(zip(distinct, (found.tobytes() for found in self._encode(distinct)), strict=True))
        for at, mark in marks.items():
            ids[at] += encoded[mark]
        return ids

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        if not self.by_piece:
            return [ids.tobytes() for ids in self._encode(texts)]
        order, other = [], []  # texts to cut at every space, and those that need the pattern
        for at, text in enumerate(texts):
            (other if _OTHER_SPACE.search(text) else order).append(at)
        rows = pc.split_pattern(pa.array([texts[at] for at in order], pa.large_string()), " ")
        rows = pa.concat_arrays([rows, pa.array([_CUT.split(texts[at]) for at in other], rows.type)])
        sizes = pc.list_value_length(rows).to_numpy()
        pieces = rows.flatten()
        begins = np.zeros(len(pieces), bool)
        begins[np.cumsum(sizes) - sizes] = True
        first = [ids.tobytes() for ids in self._encode(pieces.filter(pa.array(begins)).to_pylist())]
        # Each distinct piece is looked up once; its ids are then copied to all its places.
        found = pieces.filter(pa.array(~begins)).dictionary_encode()
        ids, ends = _copied(self._known_ids(found.dictionary.to_numpy(zero_copy_only=False).tolist()), found.indices.to_numpy())
        ends = 4 * np.append(0, ends)[np.append(0, np.cumsum(sizes - 1))]
        data = ids.tobytes()
        coded = [b""] * len(texts)
        for at, start, a, b in zip(order + other, first, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            coded[at] = start + data[a:b]
        return coded


def _copied(parts: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of `parts` in the order of `places`, joined, and where each place ends."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    sizes = lengths[places]
    ends = np.cumsum(sizes)
    shift = (np.cumsum(lengths) - lengths)[places] - (ends - sizes)
    return np.frombuffer(b"".join(parts), np.uint32)[np.arange(sizes.sum()) + np.repeat(shift, sizes)], ends


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """The encoder of this worker process: later tasks go on with the pieces it remembers."""
    return TextEncoder(tokenizer)


def _tokenized(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        for batch in batches:
            ids = [row + end for row in encode([text or "" for text in batch.column(1).to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return run


def _joined(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows in one array, and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint32), np.array([len(row) // 4 for row in rows], np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        part = np.bincount(_joined(batch.column(0))[0], minlength=len(total))
        part[: len(total)] += total
        total = part
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; as long as the vocabulary."""
    counts = tokens.select("ids").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(max((r.id for r in counts), default=0) + 1, np.int64)
    for row in counts:
        total[row.id] = row.n
    return total


CODED = "doc_id long, n_tokens long, places binary, code binary"


def _coded(lengths: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.canonical_code(lengths)
        for batch in batches:
            ids, sizes = _joined(batch.column(1))
            if not len(sizes):
                continue
            data, starts, places = huffman.encode(code, ids, sizes)
            codes = [part.tobytes() for part in np.split(data, starts[1:])]
            where = [part.tobytes() for part in np.split(places, np.cumsum(huffman.segments(sizes))[:-1])]
            columns = [batch.column(0), pa.array(sizes), pa.array(where, pa.binary()), pa.array(codes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "places", "code"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block from each batch of coded documents."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, sizes = batch.column(0), batch.column(1).to_numpy()
        places, codes = (batch.column(i).to_pylist() for i in (2, 3))
        ends = np.cumsum([len(code) for code in codes])
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        documents = np.stack([ids.fill_null(0).to_numpy(), known, sizes, np.append(0, ends[:-1])]).astype("<i8")
        header = struct.pack(HEADER, MAGIC, len(sizes), sum(map(len, places)) // 8, ends[-1])
        block = b"".join([header, documents.tobytes(), *places, *codes])
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])


def _files(df: DataFrame, path: str) -> None:
    """Write binary rows, each followed by a newline. Casting to text changes no byte."""
    rows = df.select(F.col("block").cast("string"))
    rows.write.option("compression", "none").option("lineSep", "\n").option("maxRecordsPerFile", FILE_BLOCKS).text(path)


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the token ids of `documents` (doc_id, text) to a new folder, in ascending order of doc_id.

    `tokenizer` is the JSON text of a tokenizer. Each document ends with `end_id`; a null or empty text has no other
    id. Documents without an id come first. Repeated ids are all kept, in the order of their coded bytes.
    """
    spark = documents.sparkSession
    bounded_batches(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    plain = work_path(spark, "token-ids")
    tokens = stored_at(texts.mapInArrow(_tokenized(tokenizer, end_id), "doc_id long, ids binary"), plain)
    lengths = huffman.code_lengths(count_ids(tokens))
    _files(spark.createDataFrame([(bytearray(lengths.tobytes()),)], "block binary").coalesce(1), f"{path}/code")
    # Stored before it is ordered: finding the ranges reads it once more.
    coded = stored(tokens.mapInArrow(_coded(lengths), CODED), "coded-documents")
    remove_folder(spark, plain)
    ordered = coded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "code")
    _files(ordered.mapInArrow(_blocks, "block binary"), f"{path}/blocks")


def read_blocks(content: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, memoryview]]:
    """The blocks of a file: documents (id, has an id, tokens, first byte; one column each), checkpoints and code."""
    at = 0
    while at < len(content):
        magic, documents, places, size = struct.unpack_from(HEADER, content, at)
        if magic != MAGIC:
            raise ValueError(f"no block of token ids at byte {at}")
        at += struct.calcsize(HEADER)
        about = np.frombuffer(content, "<i8", 4 * documents, at).reshape(4, -1)
        at += about.nbytes
        bits = np.frombuffer(content, "<i8", places, at)
        at += bits.nbytes
        yield about, bits, content[at : at + size]
        at += size + 1


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, memoryview]]:
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            yield path, memoryview(content.as_buffer())


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in _contents(batches):
        tokens = sum(int(about[2].sum()) for about, _, _ in read_blocks(content))
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([tokens], pa.int64())], ["path", "tokens"])


def _decoded(lengths: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.canonical_code(lengths)
        for path, content in _contents(batches):
            before = 0
            for (doc_ids, known, sizes, starts), places, data in read_blocks(content):
                ids = huffman.decode(code, np.frombuffer(data, np.uint8), starts, sizes, places)
                ends = np.cumsum(sizes)
                rows = [part.tobytes() for part in np.split(ids, ends[:-1])]
                columns = [
                    pa.array([path] * len(sizes)),
                    pa.array(doc_ids, mask=known == 0),
                    pa.array(before + ends - sizes),
                    pa.array(sizes),
                    pa.array(rows, pa.binary()),
                ]
                before += int(ends[-1])
                yield pa.RecordBatch.from_arrays(columns, ["path", "doc_id", "before", "n_tokens", "ids"])

    return run


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start, n_tokens, ids.

    `ids` are little-endian unsigned 32-bit integers, end id included; `start` counts the ids of all documents before.
    """
    lengths = np.frombuffer(b"".join(bytes(r.content)[:-1] for r in _stored_files(spark, f"{path}/code").collect()), np.uint8)
    files = _stored_files(spark, f"{path}/blocks")
    # File names count the parts in order, and the files of a part.
    numbers = [F.regexp_extract("path", pattern, 1).cast("long") for pattern in (r"part-(\d+)", r"-c(\d+)[^/]*$")]
    earlier = Window.orderBy(*numbers).rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(files.mapInArrow(_sizes, "path string, tokens long"), "token-file-sizes")
    many = sizes.count() > BROADCAST_FILES
    sizes = sizes.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("earlier"))
    rows = files.mapInArrow(_decoded(lengths), "path string, doc_id long, before long, n_tokens long, ids binary")
    return rows.join(sizes if many else F.broadcast(sizes), "path").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids")


def _stored_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")


def document_tokens(spark: SparkSession, table_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all `documents` and read them back: place, number and checksum of each document's ids.

    The tokenizer is a file that the submitting program can read: by default `byte_bpe_50k.json` in the folder
    that TOKENIZER_DIR names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = work_path(spark, "token-files")
    write_tokens(read_table(spark, table_dir, "documents"), path, tokenizer)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
