"""Web archives in WARC form, with an index that allows reading single records.

The index comes first: while records are written, each one's archive, offset,
length, URL and digest are noted.  Reading sorts the wanted entries by place,
joins neighbours into one byte range, and fetches range by range.  Every record
is a gzip member of its own, so a range can be unpacked by itself and a whole
archive is a valid ``.warc.gz`` file.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.tables import stored

#: Payloads shorter than this are always written out.
REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 << 20
#: Packed bytes that one reading task fetches, about.
TASK_BYTES = 16 << 20
#: Unwanted bytes between two wanted records that are read rather than skipped, and the most bytes of one read.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Slices of each often repeated payload, so that its copies spread over tasks.
SLICES = 32

_FIELD = re.compile(rb"^([A-Za-z-]+): (.*)\r$", re.M)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One WARC record: the payload itself, or a note that an earlier record has it."""
    fields = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {re.sub(r'\s', '%20', url or 'about:blank')}",
        f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {size}", f"X-Page-ID: {'' if page_id is None else page_id}"]
    if refers_to is not None:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{refers_to}')}>", f"X-Refers-To-Page: {refers_to}"]
        payload = b""
    fields += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one unpacked record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.decode(): v.decode() for k, v in _FIELD.findall(head + b"\r")}
    return fields, rest[:int(fields["Content-Length"])]


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def _writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, page, digest, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                if out is None:
                    # A task that runs again writes new files; only those in the index that it returns are read.
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = (page or "").encode()
                packed = gzip.compress(record(page_id, url, payload, digest, len(payload), refers_to), 1, mtime=0)
                out.write(packed)
                index.append((page_id, url, digest, name, offset, len(packed)))
                offset += len(packed)
                if offset >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            if index:
                columns = zip(*index)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                    names=["page_id", "url", "digest", "archive", "offset", "length"])
        if out is not None:
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Write a record per page row into ``folder`` and return the index.

    Of rows with equal payloads of at least ``REVISIT_BYTES``, that with the
    smallest id holds the payload and the others refer to it.  A null page has
    an empty payload.  Index columns: ``page_id, url, digest, archive, offset,
    length``.  ``folder`` must be one that all executors can write to.
    """
    plain = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(page).alias("page"))
    size, digest = F.octet_length(F.coalesce("page", F.lit(""))), F.sha2(F.coalesce("page", F.lit("")).cast("binary"), 256)
    # Only payloads that occur more than once have an entry here.
    repeated = stored(plain.where(size >= REVISIT_BYTES).groupBy(digest.alias("digest"))
                      .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id"))
    slices = repeated.select("digest", "first_id", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
    dealt = plain.select("*", digest.alias("digest"), F.pmod(F.xxhash64("page_id"), F.lit(SLICES)).cast("int").alias("slice"))
    joined = dealt.join(slices, ["digest", "slice"], "left")
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    return stored(joined.select("page_id", "url", "page", "digest", refers_to.alias("refers_to")).mapInArrow(
        _writer(folder), "page_id long, url string, digest string, archive string, offset long, length long"))


def _ranges(entries: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Join sorted ``(offset, length)`` entries into ranges ``(start, stop, entries)``."""
    own: list[tuple[int, int]] = []
    for offset, length in entries:
        stop = own[-1][0] + own[-1][1] if own else 0
        if own and (offset - stop > GAP_BYTES or offset + length - own[0][0] > READ_BYTES):
            yield own[0][0], stop, own
            own = []
        own.append((offset, length))
    if own:
        yield own[0][0], own[-1][0] + own[-1][1], own


def _reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            places: dict[str, list[tuple[int, int]]] = {}
            for archive, offset, length in zip(*[c.to_pylist() for c in batch.columns]):
                places.setdefault(archive, []).append((offset, length))
            for archive, entries in places.items():
                with store.open_input_file(f"{root}/{archive}") as file:
                    for start, stop, own in _ranges(sorted(entries)):
                        data = file.read_at(stop - start, start)
                        found = []
                        for offset, length in own:
                            fields, payload = parse_record(zlib.decompress(memoryview(data)[offset - start:offset - start + length], 31))
                            kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
                            if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                                raise ValueError(f"damaged record in {archive} at {offset}")
                            refers_to = fields.get("X-Refers-To-Page")
                            found.append((int(fields["X-Page-ID"]) if fields["X-Page-ID"] else None, fields["WARC-Target-URI"], kind, digest,
                                          int(fields["X-Payload-Length"]), int(refers_to) if refers_to else None,
                                          payload.decode() if kind == "response" else None))
                        types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string())
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=[
                            "page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"])

    return run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all of it, or chosen rows) points at.

    Columns: ``page_id, url, record_type, payload_digest, payload_bytes,
    refers_to, payload``; a revisit has no payload of its own.  A damaged
    payload raises an error.
    """
    # Entries are small but what they point at is not, so tasks are cut by the bytes to read.
    wanted = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    placed = (index.select("archive", "offset", "length").repartitionByRange(1 + wanted // TASK_BYTES, "archive", "offset")
              .sortWithinPartitions("archive", "offset"))
    return placed.mapInArrow(_reader(folder), "page_id long, url string, record_type string, payload_digest string, "
                             "payload_bytes long, refers_to long, payload string")
