"""Web archives: writing pages as WARC records and reading archives back, damaged ones too.

Writing is a plain Spark text write whose line separator is the end mark of a
record.  Of records with equal payloads the one of least id is stored in full
and the others become revisit records that name it.

The reader walks each file from record to record.  When a record fails a check
(header, length, end mark, payload digest, gzip sum), it searches for the next
place where a valid gzip member or version line begins, goes on from there and
reports the bytes it had to leave out as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.components import save
from vigil.session import new_run_dir

END = "\r\n\r\n"
#: Payloads of fewer bytes are always stored in full.
LEAST_REVISIT_BYTES = 100
#: Aimed-at size of one archive file, the piece that one task reads.
FILE_BYTES = 64 << 20

FIELDS = ("record_type", "record_id", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload")
SCHEMA = ("path string, offset long, length long, kind string, record_type string, record_id string, target_uri string, "
          "refers_to string, payload_digest string, payload_bytes long, payload binary")


def _id(id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = LEAST_REVISIT_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Writes a record per row into files of about ``file_bytes`` below ``folder``.

    A null payload counts as empty, and a null URL leaves its header out.  Rows
    that share the id of the full record are stored in full as well.  Payloads
    are not shuffled unless the table of repeated digests is too large to be
    broadcast, which Spark decides by its size."""
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), body.alias("payload"),
                        F.sha2(body.cast("binary"), 256).alias("digest"), F.octet_length(body).cast("long").alias("size"))
    scratch = new_run_dir(pages.sparkSession, "warc_digests")
    digests = save(rows.select("id", "digest", "size"), scratch, "all")
    repeated = save(digests.where((F.col("size") >= least_bytes) & F.col("id").isNotNull()).groupBy("digest")
                    .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last").select("digest", "first"), scratch, "repeated")
    count, total = digests.agg(F.count("*"), F.sum(F.col("size") + 600)).first()
    revisit = F.col("first").isNotNull() & F.col("id").isNotNull() & (F.col("first") != F.col("id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _id(F.col("id"))), F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                                 _id(F.col("first")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))))
    record = F.concat(lines, F.lit(END), http, F.when(revisit, "").otherwise(F.col("payload")))
    (rows.join(repeated, "digest", "left").select(record.alias("value")).write.option("lineSep", END)
     .option("maxRecordsPerFile", max(1, int(file_bytes * (count or 1) / (total or 1)))).text(folder))


def has_digest(payload: bytes, digest: str) -> bool:
    """Whether a payload has a digest ``algorithm:value`` in hex or base32; true if the algorithm is unknown."""
    name, _, value = digest.partition(":")
    name = name.lower().replace("sha-", "sha")
    if name not in hashlib.algorithms_available or not (found := hashlib.new(name, usedforsecurity=False)).digest_size:
        return True
    found.update(payload)
    return value.lower() == found.hexdigest() or value.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")


def join_chunks(body: bytes) -> bytes | None:
    """The content of a body in chunked transfer coding; None if it is not one."""
    out, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]{1,8})[^\r\n]*\r\n").match(body, at):
        at = size.end() + int(size[1], 16)
        if int(size[1], 16) == 0:
            return b"".join(out)
        out.append(body[size.end():at])
        if body[at:at + 2] != b"\r\n":
            return None
        at += 2
    return None


def parse_record(data: bytes, start: int) -> tuple[int, dict] | None:
    """End and fields of the record that starts here; None if a check fails.

    ``payload_digest`` names its algorithm unless that is SHA-256."""
    head_end = data.find(b"\r\n\r\n", start)
    if not re.match(rb"WARC/1\.\d\r\n", data[start:start + 10]) or head_end < 0:
        return None
    head = dict(re.findall(r"(?m)^([^:\r\n]+):[ \t]*([^\r\n]*)", data[start:head_end].decode("utf-8", "replace")))
    head = {k.lower(): v for k, v in head.items()}
    if not head.get("content-length", "").isdigit():
        return None
    body, end = head_end + 4, head_end + 4 + int(head["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    size = None
    if head.get("content-type", "").startswith("application/http"):
        http_end = data.find(b"\r\n\r\n", body, end)
        if http_end < 0:
            return None
        size = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", data[body:http_end])
        body = http_end + 4
    payload, kind = data[body:end], head.get("warc-type")
    digest = head.get("warc-payload-digest", "").strip().removeprefix("sha256:") or None
    if digest and kind != "revisit" and not has_digest(payload, head["warc-payload-digest"].strip()):
        # some writers hash what a chunked transfer carries
        if size or (plain := join_chunks(payload)) is None or not has_digest(plain, head["warc-payload-digest"].strip()):
            return None
    return end + 4, dict(zip(FIELDS, (kind, head.get("warc-record-id"), head.get("warc-target-uri"), head.get("warc-refers-to"), digest,
                                      int(size[1]) if size and kind == "revisit" else len(payload), payload)))


def gzip_member(data: bytes, start: int) -> tuple[int, bytes, bool]:
    """Where inflating the gzip member that starts here ended, its content up to there, and whether it is undamaged."""
    inflate, out, at, step = zlib.decompressobj(31), [], start, 65536
    while not inflate.eof and at < len(data):
        before = inflate.copy() if step > 1 else None
        try:
            out.append(inflate.decompress(data[at:at + step]))
            at += step
        except zlib.error:
            if before is None:
                return at, b"".join(out), False
            # what a failing piece holds before the damage comes out in smaller pieces
            inflate, step = before, step // 256
    return min(at, len(data)) - len(inflate.unused_data), b"".join(out), inflate.eof


def salvage(data: bytes, members: bool = True) -> Iterator[tuple[int, int, dict | None]]:
    """``(offset, length, fields)`` of all valid records in order, and with None of each gap.

    Records and gaps within one gzip member share its place.  A damaged member
    gives what can be inflated before the damage.  Without ``members`` only
    plain records are looked for."""
    at, bad = 0, None
    starts = re.compile(rb"WARC/1\.\d\r\n" + (rb"|\x1f\x8b\x08" if members else b""))
    while at < len(data):
        found = starts.match(data, at)
        records, end = [], at
        if found and found[0][:1] == b"W":
            if record := parse_record(data, at):
                end, records = record[0], [record[1]]
        elif found:
            stop, content, whole = gzip_member(data, at)
            inner = [fields for *_, fields in salvage(content, members=False)]
            if any(inner) or whole and not content:
                # a cut member may have been inflated into the next one
                later = None if whole else starts.search(data, at + 1)
                end, records = min(stop, later.start()) if later else stop, inner
        if end > at:
            if bad is not None:
                yield bad, at - bad, None
                bad = None
            yield from ((at, end - at, fields) for fields in records)
            at = end
            continue
        bad = at if bad is None else bad
        later = starts.search(data, at + 1)
        at = later.start() if later else len(data)
    if bad is not None:
        yield bad, len(data) - bad, None


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record (``kind`` record) and every gap (``kind`` gap) of the files in a folder.

    Files may be plain or gzipped, by record or whole.  ``payload_bytes`` of a revisit is
    the length that its stored HTTP header gives.  Without ``payloads`` that
    column is null and only headers leave the reader.  An empty file has no rows."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for offset, length, fields in salvage(bytes(content)):
                    fields = fields or dict.fromkeys(FIELDS)
                    held += len(fields["payload"] or b"") if payloads else 100
                    rows.append((path, offset, length, "record" if fields["record_id"] or fields["record_type"] else "gap",
                                 *(fields[f] for f in FIELDS[:-1]), fields["payload"] if payloads else None))
                    if held > 8 << 20:
                        yield frame(rows)
                        rows, held = [], 0
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["path", "offset", "length", "kind", *FIELDS]).astype({"payload_bytes": "Int64"})

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(read, SCHEMA)
