"""Web archives (WARC 1.1) with a two-level capture index.

Pages are ordered by their capture key, the URL with its host reversed
(`com,example,www)/path`), so pages of a site lie together. Each task writes one
archive of gzip-compressed records and, beside it, its stretch of the index:
sorted lines of key, page, archive position, cut into compressed blocks. The
sparse directory keeps one row per block. A lookup bisects the directory, then
the one block it names, and reads only the record's own bytes.

Of records with equal payloads the one with the largest page_id is stored whole
and the others become `revisit` records that refer to it. Finding them shuffles
ids and digests, never the pages; a payload shared by very many pages is reduced
to one row before the shuffle.

Defined results: a null payload is empty; a null URL is archived under
`urn:x-page:<id>`; a page_id that repeats gives one record per row; an empty table
gives an empty index.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.files import new_file, open_store, read_range
from hotgrid.llm.words import flag_likely_members, read_corpus_table
from hotgrid.sources.storage import fresh_dir

BLOCK_LINES = 1000
GZIP = 31
DIRECTORY_SCHEMA = "first_key string, last_key string, index_file string, offset long, length long, captures int"
CAPTURE_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def capture_key(url: str) -> str:
    """`https://www.Example.com:443/a?b` -> `com,example,www)/a?b`; other URIs stay as they are."""
    match = re.match(r"[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?", url)
    if not match:
        return url
    return ",".join(reversed(match[1].lower().split("."))) + ")" + (url[match.end() :] or "/")


def _clean_uri(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)


def _record(page_id: int | None, uri: str, payload: bytes, size: int, sha1: str, response_id: int | None, date: str) -> bytes:
    """One WARC record; `response_id` is the page a revisit refers to, or None for a response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response_id is None else 'revisit'}",
        f"WARC-Record-ID: <urn:x-page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if response_id is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:x-page:{response_id}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(compressed: bytes) -> dict:
    """Headers, HTTP headers and payload of one compressed record; checks the digest of a stored payload."""
    record = zlib.decompress(compressed, GZIP)
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload of {headers['WARC-Record-ID']}")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return {"headers": headers, "payload": payload, "payload_bytes": length, "payload_digest": digest}


def write_archive(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Archive `pages` (page_id, url, html) under `folder`; returns the stored block directory.

    Payloads under `min_revisit_bytes` are always stored whole. `date` is the
    capture date that the records carry.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    uri = F.coalesce(F.nullif("url", F.lit("")), F.concat(F.lit("urn:x-page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("None"))))
    key_of = F.pandas_udf(lambda uris: uris.map(lambda u: capture_key(_clean_uri(u))), "string")
    pages = pages.select("page_id", uri.alias("uri"), payload.alias("payload"), F.sha1(payload).alias("sha1"), F.length(payload).alias("size"))
    stored = (
        pages.where(F.col("size") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    revisits = (
        pages.select("page_id", "sha1")
        .join(stored, "sha1")
        .where(F.col("page_id") < F.col("response_id"))
        .select("page_id", "sha1", "response_id")
        .distinct()
    )
    # Only pages that may be revisits take part in the join, so most payloads are shuffled once, by key.
    flagged = flag_likely_members(pages, "page_id", revisits.select("page_id"))
    joined = flagged.where("likely").join(revisits, ["page_id", "sha1"], "left")
    ordered = (
        joined.unionByName(flagged.where("not likely").withColumn("response_id", F.lit(None).cast("long")))
        .withColumn("payload", F.when(F.col("response_id").isNull(), F.col("payload")).otherwise(F.lit(b"")))
        .withColumn("key", key_of("uri"))
        .repartitionByRange("key", "page_id")
        .sortWithinPartitions("key", "page_id")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None:
            return
        archive_file, index_file = new_file(f"{folder}/archive", ".warc.gz"), new_file(f"{folder}/index", ".cdx.gz")
        blocks, lines, position, written = [], [], 0, 0
        archive_store, archive_path = open_store(archive_file)
        index_store, index_path = open_store(index_file)

        with (
            archive_store.open_output_stream(archive_path, compression=None) as archive,
            index_store.open_output_stream(index_path, compression=None) as index,
        ):

            def close_block() -> int:
                text = "\n".join("\t".join(map(str, line)) for line in lines).encode()
                packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                block = packer.compress(text) + packer.flush()
                index.write(block)
                blocks.append((lines[0][0], lines[-1][0], index_file, written, len(block), len(lines)))
                lines.clear()
                return len(block)

            while first is not None:
                columns = [first[c] for c in ("page_id", "uri", "payload", "size", "sha1", "response_id")]
                for page_id, uri, payload, size, sha1, response_id in zip(*columns, strict=True):
                    page_id = None if pd.isna(page_id) else int(page_id)
                    refers_to = None if pd.isna(response_id) else int(response_id)
                    uri = _clean_uri(uri)
                    packer = zlib.compressobj(4, zlib.DEFLATED, GZIP)
                    record = packer.compress(_record(page_id, uri, bytes(payload), size, sha1, refers_to, date)) + packer.flush()
                    archive.write(record)
                    lines.append((capture_key(uri), page_id, archive_file, position, len(record)))
                    position += len(record)
                    if len(lines) == BLOCK_LINES:
                        written += close_block()
                first = next(batches, None)
            if lines:
                close_block()
        yield pd.DataFrame(blocks, columns=["first_key", "last_key", "index_file", "offset", "length", "captures"])

    ordered.mapInPandas(write, DIRECTORY_SCHEMA).write.parquet(f"{folder}/directory")
    return pages.sparkSession.read.schema(DIRECTORY_SCHEMA).parquet(f"{folder}/directory")


def _index_lines(index_file: str, offset: int, length: int) -> list[list[str]]:
    text = zlib.decompress(read_range(index_file, offset, length), GZIP).decode()
    return [line.split("\t") for line in text.split("\n")]


def _page_of(record_id: str | None) -> int | None:
    number = record_id.removeprefix("<urn:x-page:").removesuffix(">") if record_id else "None"
    return None if number == "None" else int(number)


def read_archive(directory: DataFrame) -> DataFrame:
    """Every capture of an archive, read through its index; see CAPTURE_SCHEMA.

    Blocks are dealt out evenly; a task holds one block's captures at a time and reads
    the byte ranges they name.
    """
    tasks = max(1, min(directory.count(), 4 * directory.sparkSession.sparkContext.defaultParallelism))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for index_file, offset, length in zip(batch["index_file"], batch["offset"], batch["length"], strict=True):
                rows, opened = [], {}
                for _, _, archive_file, start, size in _index_lines(index_file, offset, length):
                    if archive_file not in opened:
                        store, path = open_store(archive_file)
                        opened[archive_file] = store.open_input_file(path)
                    record = parse_record(opened[archive_file].read_at(int(size), int(start)))
                    headers = record["headers"]
                    rows.append(
                        (
                            _page_of(headers["WARC-Record-ID"]),
                            headers["WARC-Target-URI"],
                            record["payload_bytes"],
                            record["payload_digest"],
                            headers["WARC-Type"],
                            _page_of(headers.get("WARC-Refers-To")),
                        )
                    )
                for f in opened.values():
                    f.close()
                columns = [c.split()[0] for c in CAPTURE_SCHEMA.split(", ")]
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    return directory.repartition(tasks).mapInPandas(read, CAPTURE_SCHEMA)


@dataclass
class CaptureIndex:
    """Looks up single URLs; holds the sparse directory, one row per BLOCK_LINES captures."""

    blocks: list[tuple]

    @classmethod
    def load(cls, directory: DataFrame) -> CaptureIndex:
        rows = directory.select("last_key", "first_key", "index_file", "offset", "length").collect()
        return cls(sorted(tuple(r) for r in rows))

    def lookup(self, url: str) -> list[dict]:
        """The records of `url`, oldest page first; an empty list if it was never captured."""
        key = capture_key(_clean_uri(url))
        found = []
        for _, first_key, *place in self.blocks[bisect_left(self.blocks, (key,)) :]:
            if first_key > key:
                break
            lines = _index_lines(*place)
            keys = [line[0] for line in lines]
            for _, _, archive_file, start, size in lines[bisect_left(keys, key) : bisect_right(keys, key)]:
                found.append(parse_record(read_range(archive_file, int(start), int(size))))
        return found


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, then read every record back through the capture index."""
    pages = read_corpus_table(spark, data_dir, "pages", "page_id", "url", "html")
    directory = write_archive(pages, fresh_dir(spark, "web-archive"))
    return read_archive(directory).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
