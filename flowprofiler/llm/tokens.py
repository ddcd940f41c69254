"""Token ids in a compact store whose documents can be read one by one.

The store is a folder of two Parquet tables, written and read through Spark, so
it can lie wherever Spark can write and a lost executor leaves no half file:

``dictionary``
    One row: the shared zstandard dictionary, its SHA-256, and the bytes per id.
``shards``
    Rows of up to about a megabyte, ordered by (``shard``, ``block``).  Each has
    the dictionary's hash, the ids stored before it in its shard, and for each of
    its documents the ``doc_id``, the number of ids, and the offset in
    ``payload`` where its bytes end.  Every document is compressed on its own.

The dictionary is trained on id arrays, so that even a text of a few words packs
well and none needs its neighbours to be unpacked.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W
from pyspark.taskcontext import TaskContext

from flowprofiler.operators.joins import join_small
from flowprofiler.sources.storage import fresh_folder

SAMPLE_DOCUMENTS = 400  # about so many documents' ids train the dictionary
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
CACHED_WORDS = 1_000_000
ENCODED_AT_ONCE = 4 << 20  # bytes of text
BORDER = "\0"  # hardly a part of any word
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts word by word, each distinct word once while it is remembered.

    For tokenizers that drop white space: a text's ids are then those of its
    words in order.  Only a batch's distinct words are looked up; their ids are
    dealt out to all places at once.  The memory is emptied when it is full.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        self.known: dict[str, bytes] = {}
        self.border = self._ids([BORDER])[0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> None:
        """Encode many words as one text with borders between them, or one by one where borders are not clear."""
        for at in range(0, len(words), 1000):
            some = words[at : at + 1000]
            ids = np.frombuffer(self._ids([f" {BORDER} ".join(some)])[0], self.dtype)
            borders = np.flatnonzero(ids == np.frombuffer(self.border, self.dtype)[0]) if len(self.border) == self.dtype.itemsize else []
            if len(borders) == len(some) - 1:
                content, ends = ids.tobytes(), [*(borders * self.dtype.itemsize).tolist(), len(ids) * self.dtype.itemsize]
                starts = [0, *(end + self.dtype.itemsize for end in ends[:-1])]
                self.known.update(zip(some, (content[a:b] for a, b in zip(starts, ends))))
            else:
                self.known.update(zip(some, self._ids(some)))

    def _learn(self, words: set[str]) -> None:
        # A word that ends in letters and then plain stops has the ids of both parts.
        parts = {w: (h, w[len(h) :]) for w in words if len(h := w.rstrip(".,;:!?")) < len(w) and (h[-1:].isalpha() or h[-1:].isdecimal())}
        self._encode_words(sorted((words - parts.keys()).union(*parts.values()).difference(self.known)))
        self.known.update((w, self.known[head] + self.known[tail]) for w, (head, tail) in parts.items())

    def encode(self, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
        """The serialized ids of all texts in a row, and the bytes up to each text's start and the last one's end."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(distinct).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = set(distinct)
        self._learn(new)
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(words.indices)
        _, ends, content = ids.buffers()
        first_words = split.offsets.to_numpy()
        return content, np.frombuffer(ends, np.int64)[first_words - first_words[0]]


def id_type(vocabulary_size: int) -> np.dtype:
    """The narrowest little-endian type that holds every id."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that they share its memory of words."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]


def _ids(documents: DataFrame, vocabulary, end_id: int, dictionary: bytes | None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the serialized ids of every text, compressed if there is a dictionary."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        pack = compressor(dictionary).compress if dictionary is not None else bytes
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
            cuts = np.flatnonzero(np.diff(sizes // ENCODED_AT_ONCE)) + 1
            for at, until in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                part = batch.slice(at, until - at)
                content, places = encoder.encode(part["text"])
                sizes = np.diff(places) // encoder.dtype.itemsize + 1
                ids = [content[a:b].to_pybytes() + end for a, b in zip(places[:-1].tolist(), places[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes), pa.array(map(pack, ids), pa.binary())], ["doc_id", "n_tokens", "ids"])
            # A worker process lives on between tasks; it keeps its words, but not the room that batches took.
            del part, content, ids
            pa.default_memory_pool().release_unused()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(kernel, f"doc_id {kind}, n_tokens long, ids binary")


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary for such samples; the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


_SHARDS = "shard int, block int, dictionary_sha256 string, ids_before long, doc_ids array<{kind}>, n_tokens array<long>, ends array<long>, payload binary"


def _pack(sha: str):
    """Kernel that packs sorted documents into blocks."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        names = ["shard", "block", "dictionary_sha256", "ids_before", "doc_ids", "n_tokens", "ends", "payload"]
        for batch in batches:
            at = 0
            ends = np.cumsum([len(x) for x in batch["ids"].to_pylist()] or [0])
            while at < batch.num_rows:
                start = int(ends[at - 1]) if at else 0
                last = max(at + 1, int(np.searchsorted(ends, start + BLOCK_BYTES, "right")))
                part = batch.slice(at, last - at)
                one = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([sha]), pa.array([before], pa.int64()), one(part["doc_id"]),
                     one(part["n_tokens"]), one(pa.array(ends[at:last] - start)), pa.array([b"".join(part["ids"].to_pylist())], pa.binary())], names)
                before += int(np.sum(part["n_tokens"].to_numpy()))
                block, at = block + 1, last

    return kernel


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, end each with ``end_id``, and store the ids in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a ``tokenizers`` file whose tokenizer drops
    white space; the tasks get its content, not the path.  Null and empty texts
    are stored as the end id alone.  Repeated ``doc_id``s are stored side by
    side.  Texts are encoded where they lie; only packed ids are sorted.
    """
    spark = documents.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    vocabulary = spark.sparkContext.broadcast(content)
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) < int(share * (1 << 31)))
    dictionary = train_dictionary(_ids(sample, vocabulary, end_id, None).toArrow()["ids"].to_pylist())
    sha = hashlib.sha256(dictionary).hexdigest()
    width = _encoder(content).dtype.itemsize
    spark.createDataFrame([(sha, bytearray(dictionary), width)], "sha256 string, content binary, id_bytes int").coalesce(1).write.parquet(f"{folder}/dictionary")
    packed = _ids(documents, vocabulary, end_id, dictionary).checkpoint()
    kind = documents.schema["doc_id"].dataType.simpleString()
    ordered = packed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_pack(sha), _SHARDS.format(kind=kind)).write.parquet(f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and the ids' CRC-32 as 32-bit integers."""
    sha, dictionary, width = spark.read.parquet(f"{folder}/dictionary").first()
    shards = spark.read.parquet(f"{folder}/shards")
    sizes = shards.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("_size"))
    before = F.sum("_size").over(W.Window.orderBy("shard").rowsBetween(W.Window.unboundedPreceding, -1))
    starts = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = decompressor(bytes(dictionary)).decompress
        for batch in batches:
            for row in range(batch.num_rows):
                if batch["dictionary_sha256"][row].as_py() != sha:
                    raise ValueError("the shard was packed with another dictionary")
                payload, ends = batch["payload"][row].as_buffer(), batch["ends"][row].values.to_numpy()
                ids = [np.frombuffer(unpack(payload[a:b]), f"<u{width}") for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist())]
                sizes = np.array([len(x) for x in ids], np.int64)
                start = batch["start"][row].as_py() + np.cumsum(sizes) - sizes
                crc = np.array([zlib.crc32(x.astype("<u4")) for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][row].values, *map(pa.array, (start, sizes, crc))], ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = join_small(shards, starts, "shard").withColumn("start", F.col("shard_start") + F.col("ids_before"))
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.select("dictionary_sha256", "doc_ids", "ends", "payload", "start").mapInArrow(kernel, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def store_tokens(documents: DataFrame, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the documents' ids to a new store in the shared folder and return what its files hold.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    folder = fresh_folder(documents.sparkSession, "tokens")
    write_tokens(documents, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    return read_tokens(documents.sparkSession, folder)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store the token ids of every document of the folder, and describe them from the files."""
    return store_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
