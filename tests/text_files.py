"""Helpers for writing test input files and reading exported text files."""

import gzip
import struct
import zlib


def compress_bgzf(data, block_size):
    """Compress bytes as BGZF, ending with the standard empty EOF block."""
    chunks = [data[i : i + block_size] for i in range(0, len(data), block_size)]
    blocks = []
    for chunk in [*chunks, b""]:
        deflated = zlib.compress(chunk, wbits=-15)
        header = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0" + struct.pack(
            "<H", len(deflated) + 25
        )
        blocks.append(
            header + deflated + struct.pack("<II", zlib.crc32(chunk), len(chunk))
        )
    return b"".join(blocks)


def write_text(path, lines):
    """Write lines (strings or sequences of TSV fields), inferring compression from the extension."""
    data = "".join(
        (line if isinstance(line, str) else "\t".join(map(str, line))) + "\n"
        for line in lines
    ).encode()
    compressors = {".gz": gzip.compress, ".bgz": lambda data: compress_bgzf(data, 50)}
    path.write_bytes(compressors.get(path.suffix, bytes)(data))
    return str(path)


def read_export(directory):
    """Concatenate an export's part files in name order and return the header and rows."""
    data = b"".join(part.read_bytes() for part in sorted(directory.glob("part-*")))
    text = (
        gzip.decompress(data) if directory.parent.suffix == ".gz" else data
    ).decode()
    header, *rows = (line.split("\t") for line in text.splitlines())
    return header, [dict(zip(header, row, strict=True)) for row in rows]
