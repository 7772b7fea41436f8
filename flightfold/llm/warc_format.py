"""Serialization of WARC 1.1 records and Zstandard archives with an embedded dictionary."""

import io
import struct
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import cycle, islice
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import zstandard

# Skippable frame magic numbers: one reserved for the WARC dictionary, one used for padding.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
PADDING_FRAME_MAGIC = 0x184D2A50
_FRAME_HEADER_FORMAT = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MIN_TRAINING_SAMPLES = 64


def _uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{_uri(url)} {date} {page_id} {digest}').urn}>"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return f"{first_line}\r\n{''.join(lines)}\r\n".encode()


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or a duplicate as a revisit record with no payload."""
    original = page["original"]
    digest = page["digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _read_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = _read_fields(stream)
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        http_headers = _read_fields(block)
        payload = block.read()
        is_revisit = fields["warc-type"] == "revisit"
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        is_intact = is_revisit or sha256(payload).hexdigest() == digest
        if stream.read(4) != b"\r\n\r\n" or not is_intact:
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        page_id = fields.get("page-id")
        refers_to = fields.get("refers-to-page-id")
        yield {
            "page_id": int(page_id) if page_id else None,
            "payload_bytes": (
                int(http_headers["content-length"]) if is_revisit else len(payload)
            ),
            "payload_digest": digest,
            "record_type": fields["warc-type"],
            "refers_to": int(refers_to) if refers_to else None,
            "record_id": fields["warc-record-id"],
            "url": fields["warc-target-uri"],
            "payload": None if is_revisit else payload,
        }


def train_dictionary(records: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, repeating records if there are too few."""
    samples = list(islice(cycle(records), max(len(records), _MIN_TRAINING_SAMPLES)))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, split_point=1.0
    ).as_bytes()


def pack_archives(
    records: Iterable[bytes], dictionary: bytes, level: int, max_bytes: int
) -> Iterator[bytes]:
    """Yield archives of about ``max_bytes``: a dictionary frame, then one frame per record.

    Each archive ends with the header of a one-byte skippable frame. The newline that Spark's
    text writer appends to every row supplies that byte.
    """
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    header = (
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(dictionary))
        + dictionary
    )
    trailer = struct.pack(_FRAME_HEADER_FORMAT, PADDING_FRAME_MAGIC, 1)
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= max_bytes:
            yield b"".join([header, frames, trailer])
            frames.clear()
    if frames:
        yield b"".join([header, frames, trailer])


def unpack_archive(archive: bytes) -> Iterator[dict]:
    """Iterate over an archive's records, raising on truncation or a payload digest mismatch."""
    source = io.BytesIO(archive)
    magic, dict_size = struct.unpack(
        _FRAME_HEADER_FORMAT, source.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    trailer = struct.pack(_FRAME_HEADER_FORMAT, PADDING_FRAME_MAGIC, 1) + b"\n"
    if magic != DICTIONARY_FRAME_MAGIC or not archive.endswith(trailer):
        raise ValueError("the archive lacks its dictionary or its closing frame")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(source.read(dict_size))
    )
    reader = decompressor.stream_reader(source, read_across_frames=True)
    return _parse_records(io.BufferedReader(reader, 2**16))
