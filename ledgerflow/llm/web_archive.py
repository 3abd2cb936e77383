"""Store web pages as WARC records in ZIP packages, and read packages by byte ranges.

A package is a ZIP file that holds its members uncompressed: ``archive/data.warc.gz``, where each record is a
gzip member of its own, and ``indexes/index.cdx``, which says where each record lies. A reader needs the
end of the file, where the directory is, then the index, and then only the ranges of the records it
wants, so many tasks can read one package and nothing is unpacked.

Packages are written and committed by Spark's text writer, which reaches every storage Spark does and
leaves no half-written file when an executor is lost. It ends each row with a separator; here that is a
zero byte, and a package is cut into rows where it has zero bytes anyway.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.llm.rows import ship_package
from ledgerflow.plans.storage import write_and_read
from ledgerflow.session import run_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
# Signatures of ZIP structures.
LOCAL, SIZES, DIRECTORY, END, END_64, LOCATOR_64 = b"PK\3\4", b"PK\7\b", b"PK\1\2", b"PK\5\6", b"PK\6\6", b"PK\6\7"
# Fields of 16 and 32 bits that hold this value have their true value in a ZIP64 structure.
FULL_16, FULL_32 = 0xFFFF, 0xFFFFFFFF
# Records are read in runs of about this many bytes.
RANGE = 8 << 20
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


class PackageWriter:
    """Builds a ZIP package of stored members as a stream of bytes; keeps only the directory in memory."""

    def __init__(self):
        self.at, self.members = 0, []

    def _put(self, data: bytes) -> bytes:
        self.at += len(data)
        return data

    def begin(self, name: str) -> bytes:
        """The member's header. Its checksum and size follow the data and are repeated in the directory."""
        before = self._sizes()
        self.members.append([name.encode(), self.at, 0, 0])
        fixed = struct.pack("<4s5H3I2H", LOCAL, 45, 8, 0, 0, 33, 0, FULL_32, FULL_32, len(name), 20)
        return before + self._put(fixed + name.encode() + struct.pack("<2H2Q", 1, 16, 0, 0))

    def add(self, data: bytes) -> bytes:
        """More data of the member begun last."""
        member = self.members[-1]
        member[2], member[3] = member[2] + len(data), zlib.crc32(data, member[3])
        return self._put(data)

    def _sizes(self) -> bytes:
        if not self.members:
            return b""
        _, _, size, checksum = self.members[-1]
        return self._put(struct.pack("<4sI2Q", SIZES, checksum, size, size))

    def end(self) -> bytes:
        """The directory, with ZIP64 structures, so that packages may grow beyond 4 GB."""
        out = [self._sizes()]
        start = self.at
        for name, offset, size, checksum in self.members:
            wide = struct.pack("<2H3Q", 1, 24, size, size, offset)
            fixed = struct.pack("<4s6H3I5H2I", DIRECTORY, 45, 45, 8, 0, 0, 33, checksum, FULL_32, FULL_32, len(name), len(wide), 0, 0, 0, 0, FULL_32)
            out.append(self._put(fixed + name + wide))
        size, count = self.at - start, len(self.members)
        out.append(struct.pack("<4sQ2H2I4Q", END_64, 44, 45, 45, 0, 0, count, count, size, start))
        out.append(struct.pack("<4sIQI", LOCATOR_64, 0, self.at, 1))
        out.append(struct.pack("<4s4H2IH", END, 0, 0, FULL_16, FULL_16, FULL_32, FULL_32, 0))
        return b"".join(out)


def _record(page: dict, date: str) -> bytes:
    """A page as a WARC record: a response with its payload, or a revisit that names the record holding it."""
    payload = page["payload"] if page["refers_to"] is None else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    # Line breaks would end a header early.
    url = re.sub(r"[\r\n]+", " ", page["url"] or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if page['refers_to'] is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{_text(page['page_id'])}>"]
    head += [f"WARC-Target-URI: {url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{page['payload_digest']}"]
    if page["refers_to"] is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _text(value: int | None) -> str:
    return "" if value is None else str(value)


def _package(pages: Iterator[dict], date: str) -> Iterator[bytes]:
    """The bytes of a package with the given pages; nothing when there are none."""
    package, index, at = PackageWriter(), [], 0
    for page in pages:
        if not index:
            yield package.begin(DATA)
        record = gzip.compress(_record(page, date), 4, mtime=0)
        index.append(json.dumps({"url": page["url"], "page_id": page["page_id"], "filename": DATA.split("/")[1], "offset": at, "length": len(record)}))
        at += len(record)
        yield package.add(record)
    if index:
        yield package.begin(INDEX)
        for line in index:
            yield package.add(f"{line}\n".encode())
        yield package.end()


def write_packages(pages: DataFrame, folder: str, min_bytes: int = 100) -> None:
    """Store ``pages`` (``page_id`` long, ``url``, ``html``) in the new ``folder``, one package per task.

    Of pages with equal text of at least ``min_bytes`` bytes, the one with the smallest ``page_id`` is
    stored with it and the others refer to that one; rows that repeat its id are stored as well. NULL
    text is empty; a NULL id is larger than all others. Other columns are not stored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("bigint")}
    )
    repeated = rows.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(F.min("page_id").alias("keeper"), F.count("payload_digest").alias("pages"))
    # Stored, so that the join knows its size and can split a text that very many pages have.
    repeated = write_and_read(repeated.where("pages > 1").drop("pages"), f"{run_folder(spark, 'web-archive')}/repeated")
    refers = F.when(F.col("page_id").eqNullSafe(F.col("keeper")), F.lit(None)).otherwise(F.col("keeper"))
    rows = rows.join(repeated, "payload_digest", "left").withColumn("refers_to", refers).drop("keeper")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for at in range(0, batch.num_rows, 64) for row in batch.slice(at, 64).to_pylist())
        rest = b""
        for data in _package(each, date):
            # The writer puts a zero byte after each row: a row ends where the package has one.
            rest += data
            if len(rest) >= 1 << 16 and (cut := rest.rfind(b"\0")) >= 0:
                yield pa.RecordBatch.from_arrays([pa.array([rest[:cut]], pa.binary())], ["value"])
                rest = rest[cut + 1 :]
        if rest:
            yield pa.RecordBatch.from_arrays([pa.array([rest[:-1]], pa.binary())], ["value"])

    raw = rows.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    raw.write.mode("errorifexists").option("lineSep", "\0").option("compression", "none").text(folder)


def _open(path: str) -> pa.NativeFile:
    files, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return files.open_input_file(name)


def members_of(file: pa.NativeFile, size: int) -> dict[str, tuple[int, int]]:
    """Where the data of each member of a ZIP file begins, and how long it is. All must be stored uncompressed."""
    # The end record is the last structure; a comment of up to 65,535 bytes may follow it.
    tail_at = max(0, size - 22 - FULL_16)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP package: no end of directory found")
    count, length, start = struct.unpack_from("<H2I", tail, end + 10)
    if FULL_16 == count or FULL_32 in (length, start):
        locator = file.read_at(20, tail_at + end - 20)
        wide_at = struct.unpack("<4sIQI", locator)[2]
        count, length, start = struct.unpack_from("<3Q", file.read_at(56, wide_at), 32)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        fields = struct.unpack_from("<4s6H3I5H2I", directory, at)
        method, size, full_size, offset = fields[4], fields[8], fields[9], fields[16]
        names, extras, comments = fields[10:13]
        name = directory[at + 46 : at + 46 + names].decode()
        extra, place = directory[at + 46 + names : at + 46 + names + extras], 0
        while place + 4 <= len(extra):
            kind, held = struct.unpack_from("<2H", extra, place)
            if kind == 1:
                # True values are listed only for the fields that were too small for them, in this order.
                wide = iter(struct.unpack_from(f"<{held // 8}Q", extra, place + 4))
                full_size = next(wide) if full_size == FULL_32 else full_size
                size = next(wide) if size == FULL_32 else size
                offset = next(wide) if offset == FULL_32 else offset
            place += 4 + held
        if method:
            raise ValueError(f"member {name} is compressed; only stored members can be read by ranges")
        names_here, extras_here = struct.unpack("<2H", file.read_at(4, offset + 26))
        found[name] = (offset + 30 + names_here + extras_here, size)
        at += 46 + names + extras + comments
    return found


def _ranges(path: str, size: int) -> Iterator[dict]:
    """Runs of records of a package that lie close together, as listed in its indexes."""
    with _open(path) as file:
        members = members_of(file, size)
        records = []
        for name, (start, length) in members.items():
            if not name.startswith("indexes/") or not name.endswith((".cdx", ".cdxj", ".cdx.gz")):
                continue
            data = file.read_at(length, start)
            for line in (gzip.decompress(data) if name.endswith(".gz") else data).splitlines():
                # A sort key and a time may come before the JSON fields.
                fields = json.loads(line[line.index(b"{") :])
                records.append((members[f"archive/{fields['filename']}"][0] + int(fields["offset"]), int(fields["length"])))
    run: list[tuple[int, int]] = []
    for start, length in sorted(records):
        if run and start + length - run[0][0] > RANGE:
            yield {"path": path, "records": run}
            run = []
        run.append((start, length))
    if run:
        yield {"path": path, "records": run}


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORDS`` of one WARC record, which may be compressed.

    A revisit has no payload; its digest and length are those that its headers give.
    """
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    payload = block[: int(fields["content-length"])]
    http = {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        http = _headers(head)
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "payload_bytes": int(http["content-length"]) if revisit and "content-length" in http else len(payload),
        "payload": None if revisit else payload,
    }


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """All records (see ``RECORDS``) of the packages in ``folder``, in no order.

    Packages must have an index; members that are not listed there are not read. Empty files are skipped.
    """
    ship_package(spark)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                for found in _ranges(file["path"], file["length"]):
                    starts, lengths = zip(*found["records"], strict=True)
                    yield pa.RecordBatch.from_pydict({"path": [file["path"]], "starts": [starts], "lengths": [lengths]}, ranges)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                first = run["starts"][0]
                with _open(run["path"]) as file:
                    data = memoryview(file.read_at(run["starts"][-1] + run["lengths"][-1] - first, first))
                for at in range(0, len(run["starts"]), 64):
                    places = zip(run["starts"][at : at + 64], run["lengths"][at : at + 64], strict=True)
                    yield pa.RecordBatch.from_pylist([parse_record(bytes(data[a - first : a - first + n])) for a, n in places], records)

    ranges = pa.schema([("path", pa.string()), ("starts", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])
    records = pa.schema([(name, pa.int64() if name == "payload_bytes" else pa.binary() if name == "payload" else pa.string()) for name in re.findall(r"(\w+) \w+", RECORDS)])
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    # Dealt out by range, so that several tasks read a large package. The ranges themselves are few and
    # small; without a number of partitions Spark would put them all into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = files.mapInArrow(locate, "path string, starts array<long>, lengths array<long>").repartition(tasks, "path", "starts")
    return found.mapInArrow(read, RECORDS)


def with_payloads(records: DataFrame) -> DataFrame:
    """``records`` with every revisit given the payload of the record that it refers to (NULL if that is missing)."""
    held = records.where("payload IS NOT NULL").select(F.col("record_id").alias("refers_to"), F.col("payload").alias("held"))
    joined = records.join(held.dropDuplicates(["refers_to"]), "refers_to", "left")
    return joined.withColumn("payload", F.coalesce("payload", "held")).select(*records.columns)
