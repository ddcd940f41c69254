"""Fill-in-the-middle training texts, cut from a seekable store of compressed frames.

The store has a row for each document.  Its text lies in frames of whole lines, each
compressed on its own with zstandard, beside the number of lines and of code points
before it.  To cut a text at a line, only the frame that holds the line is
decompressed.  The rearranged text is then put together frame by frame, so that a
store written once serves any number of epochs with other seeds.
"""

from __future__ import annotations

import bisect
import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprofiler.sources.storage import fresh_folder

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"  # stand before the three parts of a rearranged text
FRAME_BYTES = 1 << 16
FRAME_TYPE = pa.list_(pa.struct([("lines_before", pa.int64()), ("chars_before", pa.int64()), ("payload", pa.binary())]))
_STORE = "doc_id {kind}, n_lines long, marked boolean, frames array<struct<lines_before: long, chars_before: long, payload: binary>>"


def cut_frames(text: bytes, frame_bytes: int = FRAME_BYTES) -> list[tuple[int, bytes]]:
    """(lines before, content) of consecutive frames of whole lines; one passes ``frame_bytes`` only for a longer line."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    frames, line, start = [], 0, 0
    while line < len(ends):
        after = max(line + 1, int(np.searchsorted(ends, start + frame_bytes, "right")))
        stop = int(ends[after - 1])
        frames.append((line, text[start:stop]))
        line, start = after, stop
    return frames


def write_frames(documents: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES) -> None:
    """Store every whole text as compressed frames in ``folder``, a new folder that all executors see.

    Rows are stored one by one, whatever their ``doc_id``.  A null or empty text has
    no frames.  Other columns are not read.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                lines, marked, stored = [], [], []
                for value in part["text"]:
                    text, chars, frames = value.as_py() or b"", 0, []
                    for before, content in cut_frames(text, frame_bytes):
                        frames.append({"lines_before": before, "chars_before": chars, "payload": pack(content)})
                        chars += len(content.decode())
                    lines.append(text.count(b"\n") + (text[-1:] not in (b"", b"\n")))
                    marked.append(any(m in text for m in marks))
                    stored.append(frames)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(lines, pa.int64()), pa.array(marked), pa.array(stored, FRAME_TYPE)], ["doc_id", "n_lines", "marked", "frames"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(kernel, _STORE.format(kind=kind)).write.parquet(folder)


class FramedText:
    """One stored text, of which frames are decompressed when they are needed."""

    def __init__(self, frames: list[dict]):
        self.frames = frames
        self.starts = [f["lines_before"] for f in frames]
        self.unpack = zstandard.ZstdDecompressor().decompress

    def locate(self, line: int) -> tuple[int, int, int]:
        """Frame, byte in the frame, and code points before the start of a line."""
        frame = bisect.bisect_right(self.starts, line) - 1
        content, at = self.unpack(self.frames[frame]["payload"]), 0
        for _ in range(line - self.starts[frame]):
            at = content.find(b"\n", at) + 1 or len(content)
        return frame, at, self.frames[frame]["chars_before"] + len(content[:at].decode())

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int] | None) -> Iterator[bytes]:
        """The text from one located line to another, or to the end, frame by frame."""
        last = len(self.frames) - 1 if end is None else end[0]
        for frame in range(start[0], min(last, len(self.frames) - 1) + 1):
            content = self.unpack(self.frames[frame]["payload"])
            yield content[start[1] if frame == start[0] else 0 : end[1] if end and frame == end[0] else len(content)]


def rearrange(store: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id``, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars``, ``output`` and its SHA-256, for every stored text.

    ``rate`` percent of the texts are cut at two of their lines, drawn from ``seed``
    and ``doc_id`` alone, and put together as ``psm`` (prefix, suffix, middle) or,
    for ``suffix_first`` percent of them, ``spm``, each part after its mark.  The
    others stay as they are (``plain``), as do empty texts and those that hold a
    mark themselves; their ``prefix_chars`` and ``middle_chars`` are null.  Repeated
    ``doc_id``s are cut by the same draw, a null one as if it were empty; an empty
    store gives an empty table.
    """

    def one(doc_id, n_lines: int, marked: bool, frames: list[dict]) -> tuple:
        draws = struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])
        text, start = FramedText(frames), (0, 0, 0)
        if not frames or marked or draws[2] % 100 >= rate:
            form, chars, parts = "plain", (None, None), [(b"", start, None)]
        else:
            a, b = (text.locate(line) for line in sorted(x % (n_lines + 1) for x in draws[:2]))
            prefix, middle, suffix = (PREFIX.encode(), start, a), (MIDDLE.encode(), a, b), (SUFFIX.encode(), b, None)
            form = "spm" if draws[3] % 100 < suffix_first else "psm"
            chars, parts = (a[2], b[2] - a[2]), [suffix, prefix, middle] if form == "spm" else [prefix, suffix, middle]
        digest, output = hashlib.sha256(), []
        for mark, first, last in parts:
            for content in (mark, *text.between(first, last)):
                digest.update(content)
                output.append(content)
        return form, *chars, b"".join(output), digest.hexdigest()

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found = list(zip(*(one(*(part[c][row].as_py() for c in ("doc_id", "n_lines", "marked", "frames"))) for row in range(part.num_rows))))
                types = pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()
                columns = [pa.array(values, kind) for values, kind in zip(found, types)]
                columns[3] = columns[3].cast(pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_lines"], *columns], names)

    kind = store.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_lines long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    return store.select("doc_id", "n_lines", "marked", "frames").mapInArrow(kernel, schema)


def restored(output: str = "output", form: str = "form"):
    """The original text as an expression over a rearranged text and its form.

    Each mark stands once in a rearranged text, so the marks part it.
    """
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(F.col(form) == "plain", F.col(output))
        .when(F.col(form) == "spm", F.concat(second, middle, first))
        .otherwise(F.concat(first, middle, second))
    )


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Store every document of the folder in frames, rearrange them all, and describe the outputs by digests."""
    store = fresh_folder(spark, "frames")
    write_frames(spark.read.parquet(f"{folder}/documents.parquet"), store)
    return rearrange(spark.read.parquet(store)).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2(restored(), 256).alias("restored_sha256")
    )
