"""Web archives: writing pages as WARC records, making archives seekable, and reading them in parallel.

Spark's writer, like many crawlers, compresses a file as a single gzip stream, which is not splittable.
``normalise_archives`` decompresses such a file once, writes each record as a separate gzip member and adds a
sidecar offset index. ``read_records`` then partitions the work by that index, regardless of file sizes.

Tasks open the archives through Arrow, which supports local, HDFS, S3, Google Cloud and Azure paths.
"""

import hashlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashworks.llm.tasks import Columns, map_batches, slice_batch, utf8
from crashworks.llm.warc_files import (
    INDEX_SUFFIX,
    RECORD_END,
    normalise_archive,
    open_archive,
    read_member,
)
from crashworks.operators.salted_joins import lookup
from crashworks.session import get_shuffle_partitions
from crashworks.storage.files import exists, locate
from crashworks.storage.outputs import OutputError
from crashworks.storage.scratch import ScratchTable

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, url string"
_RECORDS_SCHEMA = "archive string, offset long, headers map<string, string>, http_head binary, payload binary"
_SPLIT_BYTES = 1 << 22
_READ_BYTES = 1 << 20


def write_pages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each ``page_id``, ``url``, ``html`` row to whole-file gzip archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id is a response and the
    others are revisits that refer to it. Rows that share the smallest id are all responses with the same record id,
    and null ids sort last. Null HTML is written as empty, a null URL as ``about:blank``, and line breaks in a URL
    are percent-encoded. The id is stored in the ``Page-ID`` header field.
    """
    payload = utf8("html")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    by_digest = hashed_pages.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("n")
    ).filter(F.col("n") > 1)
    with ScratchTable(duplicates.drop("n"), "originals") as originals:
        records = lookup(hashed_pages, originals.frame, ["digest"], "left").select(
            _serialize_record(captured_at or datetime.now())
        )
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(folder, compression="gzip", lineSep=RECORD_END.decode())


def normalise_archives(
    spark: SparkSession, source: str, folder: str, *, level: int = 4
) -> DataFrame:
    """Rewrite every ``.gz`` archive under ``source`` into the new ``folder``, with one gzip member per record.

    Each archive gets a sidecar ``<archive>.idx``, with one JSON line per record giving its offset, length, id and URL.
    Returns one row per file: its ``source``, the new ``archive``, the number of ``records`` and an ``error`` if it
    was corrupt. Complete records before the corruption are kept. Task retries are idempotent.
    """
    if exists(spark, folder):
        raise OutputError(f"{folder} exists. Choose a new folder for the archives.")
    file_system, location = locate(spark, folder)
    file_system.mkdirs(location)
    target = _qualify_path(spark, folder)

    def rewrite_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            name = f"{hashlib.sha256(path.encode()).hexdigest()[:32]}.warc.gz"
            num_records, error = normalise_archive(
                _to_arrow_uri(path), target, name, level
            )
            yield {
                "source": [path],
                "archive": [name],
                "records": [num_records],
                "error": [error],
            }

    files = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    schema = "source string, archive string, records long, error string"
    return ScratchTable(
        map_batches(files.select("_metadata.file_path"), rewrite_partition, schema),
        "archives",
    ).frame


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``archive``, ``offset``, ``length``, ``record_id`` and ``url`` of every record in a normalised folder."""
    return spark.read.json(
        folder, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read the records of a normalised folder. ``where`` filters the index, so only matching records are read.

    Each row has ``archive``, ``offset``, ``headers`` keyed by lower-case name and ``payload``. An HTTP message's
    status and header lines are returned separately as ``http_head``. Common header fields also get their own columns.
    """
    root = _qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entries in (
            chunk
            for batch in batches
            for chunk in slice_batch(batch, batch["length"].to_numpy(), _READ_BYTES)
        ):
            records = []
            for name, members in groupby(entries.to_pylist(), itemgetter("archive")):
                with open_archive(f"{root}/{name}") as archive:
                    records += [
                        _split_record(
                            *read_member(archive, member["offset"], member["length"])
                        )
                        for member in members
                    ]
            contents = dict(zip(("headers", "http_head", "payload"), zip(*records)))
            yield {
                "archive": entries["archive"],
                "offset": entries["offset"],
                **contents,
            }

    index = read_index(spark, folder).filter(F.lit(True) if where is None else where)
    split_id = F.floor(F.col("offset") / _SPLIT_BYTES)
    partitioned = index.select("archive", "offset", "length").repartition(
        get_shuffle_partitions(spark), "archive", split_id
    )
    headers = F.col("headers")
    return map_batches(
        partitioned.sortWithinPartitions("archive", "offset"),
        read_partition,
        _RECORDS_SCHEMA,
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "original_id": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("long"),
        }
    )


def resolve_revisits(
    records: DataFrame, payload_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to its response to fill in ``payload_columns`` and the response's page id as ``refers_to``.

    ``records`` is the output of ``read_records``. Pass digests or extracted text instead of the payload where
    possible, since the rows are materialised and joined. A revisit whose response is missing gets nulls.
    """
    materialised = ScratchTable(records.drop("refers_to"), "records").frame
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = materialised.filter(~is_revisit).select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    revisits = materialised.filter(is_revisit).drop(*payload_columns)
    resolved = lookup(
        revisits, responses.dropDuplicates(["original_id"]), ["original_id"], "left"
    )
    return materialised.filter(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )


def _serialize_record(captured_at: datetime) -> Column:
    """Format a row as a WARC record, without the two trailing CRLFs."""
    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.regexp_replace(
        F.regexp_replace(F.col("url").cast("string"), "\r", "%0D"), "\n", "%0A"
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original"))),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *lines,
        F.lit(""),
        F.concat(http_head, body.cast("string")),
    )


def _record_id(page_id: Column) -> Column:
    """Derive a version 8 UUID from the page id and payload digest, so that a revisit can reference its response."""
    hex_digits = F.left(
        F.sha2(F.concat_ws(" ", "digest", page_id.cast("string")), 256), F.lit(30)
    )
    return F.regexp_replace(
        hex_digits, "(.{8})(.{4})(.{3})(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _split_record(
    fields: dict[str, str], block: bytes
) -> tuple[dict[str, str], bytes | None, bytes]:
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, block
    http_head, _, payload = block.partition(RECORD_END)
    return fields, http_head, payload


def _qualify_path(spark: SparkSession, folder: str) -> str:
    file_system, location = locate(spark, folder)
    return _to_arrow_uri(file_system.makeQualified(location).toUri().toASCIIString())


def _to_arrow_uri(uri: str) -> str:
    return "s3" + uri.removeprefix("s3a") if uri.startswith("s3a:") else uri
