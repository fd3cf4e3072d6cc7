"""Token ids in files whose documents are compressed one by one with a shared dictionary.

A folder of token files holds

* ``dictionary``: a zstandard dictionary trained on serialised ids, and its SHA-256,
* ``data``: the files, in ascending order of their documents.  Each holds one zstandard
  frame for every document, then an index (document, place, length and number of ids of
  every frame) with the hash of the dictionary and the type of the ids, the length of the index and ``MAGIC``,
* ``files``: a table with one row for each file, saying which documents it holds and how
  many ids come before it.

Short texts compress badly alone; the dictionary supplies what they have in common.  A
single document is read from its own frame without its neighbours.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from wordloom.llm.hashing import SOLID, word_hashes
from wordloom.sources.tables import fresh_dir

MAGIC = b"TOKFILE1"
#: Compressed bytes that a file should hold; files are read whole.
FILE_BYTES = 16 << 20
#: Documents, and bytes of each, from which the dictionary is trained; it changes sizes, not results.
SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 16 << 10
DICTIONARY_BYTES = 64 << 10
#: Encoded words that a worker remembers before it starts afresh, at about 40 bytes each.
REMEMBERED = 1_000_000
#: Bytes of text encoded at a time, which bounds a worker's memory.
TEXT_BYTES = 500_000


class WordTokenizer:
    """Encodes texts word by word, each distinct word only once.

    Exact for tokenizers that lower-case, drop white space, let no token join letters with
    anything else, and mark the last token of a word with ``</w>``.  Words of Latin letters
    then need no normaliser, and many of them are merged at a time.  Equal words are found
    by 64-bit hashes; the ids of words met before are kept in arrays sorted by hash.
    """

    LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")  # without İ, whose lower case is two characters

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True  # a text that spells a special token is still text
        self.merger = Tokenizer(self.whole.model)  # the same vocabulary in memory
        bytes_only = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.merger.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), bytes_only])
        self.last = np.zeros(self.whole.get_vocab_size(), dtype=bool)
        self.last[[i for token, i in self.whole.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.begins = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of every text as unsigned 32-bit numbers."""
        hashes, bounds = word_hashes(texts, lower=True)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~self._known(distinct)
        if len(self.hashes) + np.count_nonzero(new) > REMEMBERED:
            self._forget()
            new[:] = True
        if new.any():
            data = b" ".join([b"", *((t or "").encode("utf-8", "replace") for t in texts), b""])
            solid = SOLID[np.frombuffer(data, dtype=np.uint8)]
            edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
            spans = zip(edges[::2][first[new]].tolist(), edges[1::2][first[new]].tolist())
            self._remember(distinct[new], self._encoded([data[a:b].decode() for a, b in spans]))
        at = np.searchsorted(self.hashes, distinct)[which]
        begins, counts = self.begins[at], self.sizes[at]
        ends = np.append(0, np.cumsum(counts))
        spread = self.ids[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])]
        return np.split(spread, ends[bounds[1:-1]])

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=bool)
        return self.hashes.take(np.searchsorted(self.hashes, hashes), mode="clip") == hashes

    def _remember(self, hashes: np.ndarray, encoded: list[bytes]) -> None:
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        at = np.searchsorted(self.hashes, hashes)
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.append(self.ids, np.frombuffer(b"".join(encoded), dtype=np.uint32))

    def _encoded(self, words: list[str]) -> list[bytes]:
        """The ids of every word."""
        # Most words that need more than merging only do so for the marks that end them.
        stems = [word.rstrip(punctuation) for word in words]
        latin = {stem for stem in stems if self.LATIN.fullmatch(stem)}
        marks = [word[len(stem) :] if stem in latin else word for word, stem in zip(words, stems)]
        found = {"": b""}
        for some in batched(latin, 10_000):
            ids = np.array(self.merger.encode_batch_fast([" ".join(some).lower()], add_special_tokens=False)[0].ids, dtype=np.uint32)
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            data = ids.tobytes()
            found.update(zip(some, (data[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        for some in batched(set(marks).difference(found), 1000):
            for part, encoded in zip(some, self.whole.encode_batch_fast(list(some), add_special_tokens=False)):
                found[part] = array("I", encoded.ids).tobytes()
        return [found[stem] + found[mark] if stem in latin else found[mark] for stem, mark in zip(stems, marks)]


def _texts(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a column, about ``TEXT_BYTES`` at a time."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES)) + 1
    for a, b in pairwise([0, *cuts.tolist(), len(column)]):
        yield column.slice(a, b - a).to_pylist()


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for texts like ``samples``; with too few of them, the samples themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def _sample(docs: DataFrame, encode) -> list[bytes]:
    """Serialised ids of a bounded number of documents, chosen by the hash of their ids."""
    chosen = docs.select("id").filter("id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)
    texts = docs.join(F.broadcast(chosen.distinct()), "id").select("text").limit(SAMPLE_DOCUMENTS)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in encode(batch.column(0)):
                yield pa.RecordBatch.from_pydict({"ids": [ids[:SAMPLE_BYTES]]})

    return [bytes(row.ids) for row in texts.mapInArrow(begin, "ids binary").collect()]


def write_tokens(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encodes every whole text and writes the ids, each document closed by ``end_id``, into ``folder``.

    ``tokenizer_path`` names a definition for the tokenizers library.  A null or empty text
    is a document of ``end_id`` alone.  Documents without an id come first; documents with
    equal ids are all kept, side by side.  An empty table gives no files.  ``folder`` must
    not exist.  Texts are encoded once, and only compressed ids are moved and sorted.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    shared = spark.sparkContext.broadcast(definition)
    # Two bytes are enough for the ids of most vocabularies.
    width = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def encode(column: pa.Array) -> Iterator[bytes]:
        for texts in _texts(column):
            for ids in _tokenizer(shared.value).encode(texts):
                yield np.append(ids, end_id).astype(width).tobytes()

    content = train_dictionary(_sample(docs, encode))
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content))], "sha256 string, content binary").coalesce(1).write.parquet(
        f"{folder}/dictionary"
    )

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content))
        for batch in batches:
            counts, frames = [], []
            for ids in encode(batch.column(1)):
                counts.append(len(ids) // int(width[2]))
                frames.append(packer.compress(ids))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(frames, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "frame"])

    id_type = docs.schema["id"].dataType.simpleString()
    staged = fresh_dir(spark, "token_frames")
    docs.mapInArrow(compressed, f"id {id_type}, n_tokens long, frame binary").write.parquet(staged)
    frames = spark.read.parquet(staged)
    size = frames.select(F.sum(F.octet_length("frame"))).first()[0] or 0

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _tokenizer.cache_clear()  # a worker that encoded texts before needs its memory for files now
        index, at = [], 0
        for batch in batches:
            lengths = np.array([len(x) for x in batch.column("frame").to_pylist()], dtype=np.int64)
            ends = at + np.cumsum(lengths + 1)  # Spark ends every value with a line feed
            places = [pa.array(ends - lengths - 1), pa.array(lengths)]
            columns = [batch.column("id"), *places, batch.column("n_tokens")]
            index.append(pa.RecordBatch.from_arrays(columns, ["id", "at", "size", "n_tokens"]))
            at = int(ends[-1]) if len(ends) else at
            yield pa.RecordBatch.from_arrays([batch.column("frame")], ["value"])
        if at:
            table = pa.Table.from_batches(index).replace_schema_metadata({"dictionary": digest, "ids": width})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table)
            footer = sink.getvalue().to_pybytes()
            yield pa.RecordBatch.from_pydict({"value": [footer + len(footer).to_bytes(8, "little") + MAGIC]})

    ordered = frames.repartitionByRange(1 + size // FILE_BYTES, "id").sortWithinPartitions("id", "n_tokens", "frame")
    lines = ordered.mapInArrow(filed, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\n").text(f"{folder}/data")
    _list_files(spark, folder, id_type)


def read_index(data: bytes) -> pa.Table:
    """The index of a token file: ``id``, ``at``, ``size`` and ``n_tokens`` of every document."""
    tail = bytes(data[-17:-1])
    if tail[8:] != MAGIC:
        raise ValueError("not a token file, or cut short")
    end = len(data) - 17
    return pa.ipc.open_stream(data[end - int.from_bytes(tail[:8], "little") : end]).read_all()


def _list_files(spark: SparkSession, folder: str, id_type: str) -> None:
    """Writes the table of files.  Their numbers, given by Spark, follow the order of the documents."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _tokenizer.cache_clear()
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                index = read_index(data.as_buffer())
                ids = index.column("id").combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), ids[:1], ids[-1:], pa.array([len(ids)]), pa.array([sum(index.column("n_tokens").to_pylist())])],
                    ["file", "first_id", "last_id", "n_docs", "n_tokens"],
                )

    files = spark.read.format("binaryFile").load(f"{folder}/data").select("_metadata.file_name", "content")
    schema = f"file string, first_id {id_type}, last_id {id_type}, n_docs long, n_tokens long"
    # One row for each file of many megabytes, so one task can number them.
    before = Window.orderBy(F.regexp_extract("file", r"part-(\d+)", 1).cast("long")).rowsBetween(Window.unboundedPreceding, -1)
    listed = files.mapInArrow(summed, schema).withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    listed.write.parquet(f"{folder}/files")


def read_tokens(spark: SparkSession, folder: str, only: list | None = None, ids: bool = True) -> DataFrame:
    """Documents read back from a folder of token files.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers) and, unless left
    out, ``ids``.  With ``only``, a list of document ids, other files aren't opened and
    other frames not unpacked.  Files written with another dictionary raise an error.
    """
    digest, content = spark.read.parquet(f"{folder}/dictionary").first()
    content = bytes(content)
    files = spark.read.parquet(f"{folder}/files")
    if only is not None:
        held = F.exists(F.array([F.lit(x) for x in only]), lambda x: x.between(F.col("first_id"), F.col("last_id")))
        files = files.filter(held) if only else files.limit(0)
    id_type = files.schema["first_id"].dataType.simpleString()

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _tokenizer.cache_clear()
        packer = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        for batch in batches:
            for before, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = data.as_buffer()
                index = read_index(data)
                if index.schema.metadata[b"dictionary"].decode() != digest:
                    raise ValueError("a token file was written with another dictionary")
                width = index.schema.metadata[b"ids"].decode()
                counts = index.column("n_tokens").to_numpy()
                index = index.append_column("start", pa.array(before + np.cumsum(counts) - counts))
                if only is not None:
                    index = index.filter(pc.is_in(index.column("id"), value_set=pa.array(only, index.schema.field("id").type)))
                for part in index.to_batches(max_chunksize=1000):
                    places = zip(part.column("at").to_pylist(), part.column("size").to_pylist())
                    texts = [np.frombuffer(packer.decompress(data[at : at + size]), dtype=width).astype("<u4") for at, size in places]
                    columns = [part.column("id"), part.column("start"), part.column("n_tokens"),
                               pa.array([zlib.crc32(x) for x in texts], pa.int64())]
                    if ids:
                        ends = np.cumsum([0] + [len(x) for x in texts])
                        flat = np.concatenate(texts).astype(np.int32)
                        columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * ids
    data = spark.read.format("binaryFile").load(f"{folder}/data").select(F.col("_metadata.file_name").alias("file"), "content")
    # The table of files has one short row for each file of many megabytes.
    found = data.join(F.broadcast(files.select("file", "start")), "file").select("start", "content")
    schema = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids
    return found.mapInArrow(unpacked, schema)
