"""Reading and writing single WARC files inside a task, one record at a time."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs

PAGE_ID = "Page-ID"

_VERSION = "WARC/1.1"
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_LEVEL = 3
_GZIP_MAGIC = b"\x1f\x8b"
# The fields that are read or replaced, as the standard spells them. Files may use any case.
_CANONICAL_FIELD_NAMES = {
    name.lower(): name
    for name in (
        *("Content-Length", "Content-Type", "WARC-Type", "WARC-Record-ID", "WARC-Date"),
        *("WARC-Target-URI", "WARC-Concurrent-To", "WARC-Warcinfo-ID", "WARC-Profile"),
        *(
            "WARC-Block-Digest",
            "WARC-Payload-Digest",
            "WARC-Truncated",
            "WARC-Refers-To",
        ),
        *("WARC-Refers-To-Target-URI", "WARC-Refers-To-Date", PAGE_ID),
    )
}
_END_OF_HEAD = re.compile(rb"\n\r?\n|\Z")
_CHUNKED = re.compile(rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]{1,15})[ \t]*(?:;.*)?\r?\n")


class Record(NamedTuple):
    """A record's header fields and its content block. A repeated field has a line per value."""

    fields: dict[str, str]
    block: bytes = b""

    @property
    def http_head(self) -> bytes:
        """The status line and headers of an HTTP message; nothing for another kind of block."""
        if (
            not self.fields.get("Content-Type", "")
            .lower()
            .startswith("application/http")
        ):
            return b""
        return self.block[: _END_OF_HEAD.search(self.block).end()]

    @property
    def payload(self) -> bytes:
        """What follows the HTTP head, with its chunks joined if it was sent and stored in such."""
        head = self.http_head
        body, chunks, at = self.block[len(head) :], [], 0
        while _CHUNKED.search(head) and (line := _CHUNK_SIZE.match(body, at)):
            at = line.end() + int(line[1], 16)
            if at == line.end():
                return b"".join(chunks)
            chunks.append(body[line.end() : at])
        return body

    def uri(self, name: str) -> str | None:
        """A field without the angle brackets that version 1.0 puts around a URI."""
        value = self.fields.get(name)
        return value[1:-1] if value and value[0] + value[-1] == "<>" else value

    def stated_digest(self) -> str | None:
        """The record's own payload digest, as `algorithm:hex` if it is in base 16 or 32."""
        label, _, value = self.fields.get("WARC-Payload-Digest", "").rpartition(":")
        algorithm = label.lower().removeprefix("urn:").replace("-", "")
        if algorithm in hashlib.algorithms_guaranteed:
            size = hashlib.new(algorithm).digest_size
            bare = value.upper().rstrip("=")
            if len(value) == 2 * size and re.fullmatch("[0-9A-F]+", value.upper()):
                value = value.lower()
            elif len(bare) == -(-8 * size // 5) and re.fullmatch("[A-Z2-7]+", bare):
                value = base64.b32decode(bare + "=" * (-len(bare) % 8)).hex()
        return f"{algorithm}:{value}" if value else None


def new_record_id() -> str:
    return f"<{uuid4().urn}>"


def warc_date(moment: datetime | None = None) -> str:
    """A moment, by default the present, as a `WARC-Date`."""
    return (
        (moment or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def write_files(
    folder: str, records: Iterable[Record], file_bytes: float
) -> Iterator[str]:
    """Write the records to new files, starting another after `file_bytes`; yield their names.

    Each file opens with a `warcinfo` record, and each record is a gzip member of its own. Names
    are never reused, so a second attempt of a task cannot damage the files of the first.
    """
    records = iter(records)
    for first in records:
        name = f"{uuid4().hex}.warc.gz"
        info_id = new_record_id()
        info = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": info_id,
            "WARC-Date": warc_date(),
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        about = b"software: outlay\r\nformat: WARC File Format 1.1\r\n"
        system, path = _locate(f"{folder}/{name}")
        with system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as file:
            written = file.write(_to_gzip_member(Record(info, about)))
            for fields, block in chain([first], records):
                record = Record(fields | {"WARC-Warcinfo-ID": info_id}, block)
                written += file.write(_to_gzip_member(record))
                if written >= file_bytes:
                    break
        yield name


def read_file(uri: str) -> Iterator[Record]:
    """The records of a plain or gzipped file, but for `warcinfo`. A damaged file is an error."""
    system, path = _locate(uri)
    with system.open_input_stream(path, compression=None) as start:
        compression = "gzip" if start.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC else None
    with io.BufferedReader(
        system.open_input_stream(path, compression), 1 << 20
    ) as file:
        for line in filter(bytes.strip, file):
            if not line.upper().startswith(b"WARC/"):
                raise ValueError(
                    f"{uri} has {line[:40]!r} where a record should start."
                )
            fields = _read_fields(file)
            if not fields.get("Content-Length", "").isdecimal():
                raise ValueError(f"{uri} has a record without a length.")
            block = file.read(int(fields["Content-Length"]))
            if len(block) < int(fields["Content-Length"]):
                raise ValueError(f"{uri} has a record that is cut short.")
            kind = fields.get("WARC-Type", "").lower()
            if kind != "warcinfo":
                yield Record(fields | {"WARC-Type": kind}, block)


def _read_fields(file: io.BufferedReader) -> dict[str, str]:
    fields, name = {}, None
    while line := file.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
            continue
        name, _, value = (part.strip(" \t") for part in line.partition(":"))
        name = _CANONICAL_FIELD_NAMES.get(name.lower(), name)
        fields[name] = f"{fields[name]}\n{value}" if name in fields else value
    return fields


def _to_gzip_member(record: Record) -> bytes:
    fields = record.fields | {"Content-Length": len(record.block)}
    given = (
        (name, str(value).split("\n"))
        for name, value in fields.items()
        if value is not None
    )
    lines = "".join(
        f"{name}: {value}\r\n" for name, values in given for value in values
    )
    content = f"{_VERSION}\r\n{lines}\r\n".encode() + record.block + _END_OF_RECORD
    return gzip.compress(content, _GZIP_LEVEL, mtime=0)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a path as Hadoop writes it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", uri), safe=":/@"))
