"""Token ids in length-delimited binary record files, each with an offset index.

A record is a 64-bit length, a masked checksum of the length, the payload, and a
masked checksum of the payload, all little-endian.  The payload is the document's
64-bit id followed by its token ids.  Beside ``part-N.records`` stands
``part-N.index``: the 64-bit offset of each record, for reads in shuffled order.

Files are numbered in the order of the document ids that they hold.  A task
writes under a name of its own and renames the finished file, so a repeated or
lost task leaves no half-written one.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import text_lists
from starmart.llm.text_encoder import text_encoder
from starmart.session import materialize

_MASK_DELTA = 0xA282EAD8
#: Stands for a NULL document id inside a record.
_NO_ID = -(1 << 63)
_READ_BYTES = 8 << 20


def masked_checksum(data: bytes) -> int:
    """CRC-32 rotated by 15 bits plus a constant, so that checksums of data that holds checksums stay useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload))))


def read_frame(source: pa.NativeFile) -> bytes | None:
    """The next record's payload, or None at the end of the file; damaged records raise ValueError."""
    head = source.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_checksum(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = source.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_checksum(body[:size]):
        raise ValueError("damaged record")
    return body[:size]


def read_positions(path: str, positions: Iterable[int]) -> Iterator[bytes]:
    """Payloads of the records at ``positions`` of a record file, in that order, found through its index."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name.removesuffix(".records") + ".index") as index:
        offsets = np.frombuffer(index.read(), "<u8")
    with store.open_input_file(name) as source:
        for position in positions:
            source.seek(int(offsets[position]))
            yield read_frame(source)


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end: int, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Write every document's ids and ``end`` to record files in ``folder``, in ascending order of ``doc_id``.

    Returns one row per file: ``part``, ``path``, ``records``, ``tokens``.  A NULL
    text is an empty one.  Rows with a NULL id come first; rows with equal ids all
    stay, in the order of their texts.  An empty table writes no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, own = f"{root}/part-{part:06d}", f"{root}/attempt-{uuid.uuid4().hex}"
        encoder, offsets, tokens, at = text_encoder(tokenizer_file), [], 0, 0
        with store.open_output_stream(own) as out:
            for batch in batches:
                ids = iter(batch.column(0).to_pylist())
                for texts in text_lists(batch.column(1)):
                    for sequence in encoder.encode(texts, end):
                        one = next(ids)
                        record = frame(struct.pack("<q", _NO_ID if one is None else one) + sequence.tobytes())
                        offsets.append(at)
                        at += out.write(record)
                        tokens += len(sequence)
        if not offsets:
            store.delete_file(own)
            return
        with store.open_output_stream(f"{own}-index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        store.move(f"{own}-index", f"{name}.index")
        store.move(own, f"{name}.records")
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/part-{part:06d}.records"],
                                          "records": [len(offsets)], "tokens": [tokens]})

    ordered = (docs.select(F.col(doc_id).cast("long"), F.col(text)).toDF("id", "text")
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    return materialize(ordered.mapInArrow(write, "part long, path string, records long, tokens long"))


def read_records(files: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read every record of ``files`` (the result of ``write_records``) back, one task per file.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the checksum of the ids as 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = text_encoder(tokenizer_file).dtype
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                rows: list[tuple] = []
                with store.open_input_stream(name, buffer_size=_READ_BYTES) as source:
                    while (payload := read_frame(source)) is not None:
                        ids = np.frombuffer(payload, dtype, offset=8)
                        doc = struct.unpack_from("<q", payload)[0]
                        rows.append((None if doc == _NO_ID else doc, start, len(ids),
                                     zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return (placed.repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
