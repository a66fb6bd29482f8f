"""Read and rewrite individual WARC files inside tasks, holding one record in memory at a time."""

import gzip
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem

INDEX_SUFFIX = ".idx"
RECORD_END = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 26


class CorruptArchiveError(ValueError):
    """The decompressed stream is not a sequence of complete WARC records."""


def open_archive(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def read_member(
    archive: pa.NativeFile, offset: int, length: int
) -> tuple[dict[str, str], bytes]:
    """Read the record in one gzip member and return its header fields, keyed by lower-case name, and content block."""
    header, _, rest = zlib.decompress(
        archive.read_at(length, offset), _GZIP_WBITS
    ).partition(RECORD_END)
    return _parse_header_fields(header), rest[: -len(RECORD_END)]


def normalise_archive(
    source: str, folder: str, name: str, level: int
) -> tuple[int, str | None]:
    """Decompress ``source`` once and write it to ``folder/name`` as one gzip member per record, with an index.

    Returns the record count, and an error message if the file is corrupt. Records before the corruption are kept.
    """
    num_records, offset, error = 0, 0, None
    with _atomic_write(folder, name + INDEX_SUFFIX) as index, _atomic_write(
        folder, name
    ) as archive:
        with open_archive(source) as compressed, gzip.GzipFile(
            fileobj=compressed, mode="rb"
        ) as stream:
            try:
                for fields, member in _iter_gzip_members(stream, level):
                    entry = {"archive": name, "offset": offset, "length": len(member)}
                    entry |= {
                        "record_id": fields.get("warc-record-id"),
                        "url": fields.get("warc-target-uri"),
                    }
                    archive.write(member)
                    index.write(json.dumps(entry).encode() + b"\n")
                    num_records, offset = num_records + 1, offset + len(member)
            except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                error = str(exc)
    return num_records, error


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and compressed bytes. Records are delimited by length, never by content."""
    while header := _read_header(stream):
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("A record has no valid Content-Length.")
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        chunks = [compressor.compress(header + RECORD_END)]
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            if not (content := stream.read(min(remaining_bytes, _BUFFER_BYTES))):
                raise CorruptArchiveError("The last record is cut short.")
            chunks.append(compressor.compress(content))
            remaining_bytes -= len(content)
        yield fields, b"".join(
            [*chunks, compressor.compress(RECORD_END), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, excluding the terminating blank line. Returns empty bytes at EOF."""
    lines, size = [], 0
    while size < _MAX_HEADER_BYTES and (line := stream.readline(_MAX_HEADER_BYTES)):
        if content := line.rstrip(b"\r\n"):
            if not lines and not content.startswith(b"WARC/"):
                raise CorruptArchiveError(
                    "A record does not start with a WARC version."
                )
            lines.append(content)
            size += len(line)
        elif lines:
            return b"\r\n".join(lines)
    if lines:
        raise CorruptArchiveError("A record's header does not end.")
    return b""


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


@contextmanager
def _atomic_write(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename on success, so a failed or retried task exposes no partial output."""
    file_system, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")
