"""WARC archives of web pages: write them, normalise their compression, read them by offset.

Archives compressed as one gzip stream can only be read from the start. The
normaliser inflates such a stream once and writes every record as a gzip member
of its own, with an index of where each begins, so that any record can be read
alone and readers can share an archive.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import stage_table

#: Payloads from this size on are stored once; repetitions refer to the stored one.
LEAST_REVISIT = 1000
_INDEX = ("archive string, offset long, length long, record_id string, record_type string, target_uri string, "
          "refers_to string, payload_digest string")


def revisits(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """Digest of every page's payload and, for repetitions, the page that stores it.

    Returns page_id, digest (SHA-1) and refers_to: of equal payloads of
    ``least`` bytes or more, the page with the largest page_id stores it and
    the others refer to it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keys = stage_table(pages.select("page_id", F.sha1(payload).alias("digest"),
                                    F.octet_length(payload).alias("size")), "payload-digests")
    stored = stage_table(keys.where(F.col("size") >= least).groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "payload-stored")
    return keys.join(stored, "digest", "left").select(
        "page_id", "digest", F.when(F.col("page_id") != F.col("stored"), F.col("stored")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to gzip files in ``folder``.

    Each file is a single gzip stream. The payload is the html in UTF-8, null
    as empty. A revisit record has the HTTP headers of its page and no payload.
    """
    html, again = F.coalesce("html", F.lit("")), F.col("refers_to").isNotNull()
    found = revisits(pages).distinct().withColumnsRenamed({"page_id": "_page", "digest": "_digest"})
    rows = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest")).join(
        found, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(html).cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(html))
    record = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", urn("refers_to")),
        line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n"))
    # The writer ends each record with the second line break that the format asks for.
    rows.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\r\n").text(folder)


def _headers(block: bytes) -> dict[str, str]:
    lines = (x.partition(b":") for x in block.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode(errors="replace") for name, _, value in lines}


class _Member:
    """A new archive with one gzip member per record, visible under its name once complete."""

    def __init__(self, uri: str):
        self.uri, self.size = uri, 0
        self.fs, self.path = pafs.FileSystem.from_uri(uri)
        self.fs.create_dir(self.path.rsplit("/", 1)[0], recursive=True)
        self.draft = f"{self.path}.{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.draft)

    def add(self, record: bytes) -> tuple[int, int]:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = packer.compress(record) + packer.flush()
        self.out.write(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def close(self) -> None:
        self.out.close()
        self.fs.move(self.draft, self.path)


def _rewrite(folder: str):
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, member, held, rows = None, None, bytearray(), []

        def take() -> None:
            """Write the records that are complete in ``held``."""
            low = 0
            while (end := held.find(b"\r\n\r\n", low)) >= 0:
                head = _headers(bytes(held[low:end]))
                high = end + 4 + int(head["content-length"]) + 4
                if high > len(held):
                    break
                offset, length = member.add(bytes(held[low:high]))
                rows.append((member.uri, offset, length, *(head.get(k) for k in (
                    "warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to", "warc-payload-digest"))))
                low = high
            del held[:low]

        def finish() -> None:
            if held.strip():
                raise ValueError(f"{source} ends within a record")
            member.close()

        for batch in batches:
            names, lines = batch.column("source").to_pylist(), batch.column("line").to_pylist()
            low = 0
            while low < len(names):
                high = len(names) if names[-1] == names[low] else next(
                    k for k in range(low, len(names)) if names[k] != names[low])
                if names[low] != source:
                    if member:
                        finish()
                    source, held = names[low], bytearray()
                    member = _Member(f"{folder}/{source.rsplit('/', 1)[-1].split('.')[0]}.warc.gz")
                held += b"\n".join(lines[low:high]) + b"\n"
                take()
                low = high
            if rows:
                yield _table(rows)
                rows.clear()
        if member:
            finish()
    return rewrite


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      [x.split()[0] for x in _INDEX.split(", ")])


def normalise(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Rewrite the gzip archives under ``archives`` with one member per record; returns the offset index.

    New archives go to ``folder``, the index to ``folder``/index: archive,
    offset and length of each member, and the record's id, type, target URI,
    the record it refers to and its payload digest. Streams are inflated line
    by line, so memory holds a batch of lines and one record, not an archive.
    An archive that ends within a record is an error.
    """
    lines = spark.read.option("lineSep", "\n").text(archives).select(
        F.col("_metadata.file_path").alias("source"), F.col("value").cast("binary").alias("line"))
    lines.mapInArrow(_rewrite(folder), _INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, file = None, None
    for batch in batches:
        sizes, payloads, held, start = [], [], 0, 0
        members = zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True)
        for k, (archive, offset, length) in enumerate(members):
            if archive != name:
                fs, path = pafs.FileSystem.from_uri(archive)
                name, file = archive, fs.open_input_file(path)
            record = zlib.decompress(file.read_at(length, offset), 31)
            http = record.index(b"\r\n\r\n") + 4
            body = record.index(b"\r\n\r\n", http) + 4
            sizes.append(int(_headers(record[http:body - 4])["content-length"]))
            payloads.append(record[body:-4])
            held += len(record)
            if held > 16 << 20 or k == batch.num_rows - 1:
                part = batch.slice(start, k + 1 - start)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sizes, pa.int64()),
                                                  pa.array(payloads, pa.binary())],
                                                 [*part.schema.names, "payload_bytes", "payload"])
                sizes, payloads, held, start = [], [], 0, k + 1


def read_records(index: DataFrame) -> DataFrame:
    """The records of an index with payload_bytes (of the page, also for revisits) and payload."""
    spread = index.repartition("archive", F.floor(F.col("offset") / (8 << 20))).sortWithinPartitions(
        "archive", "offset")
    return spread.mapInArrow(_read, _INDEX + ", payload_bytes long, payload binary")
