"""ZIP packages of web archives: members are stored, not compressed, so that ranges of them can be read.

``PackageWriter`` makes a package piece by piece for a writer that ends every
piece with a line feed, as Spark's text files do. The line feeds fall where the
format allows a byte: at the end of a member's own lines, of an extra field, of
the closing comment, or between two members. Sizes always take 64 bits.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

#: Signatures of the parts of a ZIP file.
LOCAL, DESCRIPTOR, CENTRAL = b"PK\x03\x04", b"PK\x07\x08", b"PK\x01\x02"
END64, LOCATOR64, END = b"PK\x06\x06", b"PK\x06\x07", b"PK\x05\x06"

#: Flags: sizes follow the data, names are UTF-8. Version that knows 64-bit sizes. 1 January 1980 as a date.
FLAGS, VERSION, DATE = 0x0808, 45, 0x21
SIZES_64 = 1
PADDING = 0x4650
UNKNOWN = 0xFFFFFFFF


@dataclass
class Member:
    """A stored member: where its data begins in the package, and its size."""

    name: str
    begin: int
    size: int


@dataclass
class PackageWriter:
    """Yields the pieces of a package in order; a line feed follows each."""

    position: int = 0
    directory: list[bytes] = field(default_factory=list)

    def _piece(self, data: bytes) -> bytes:
        self.position += len(data) + 1
        return data

    def member(self, name: str, lines: Iterator[bytes]) -> Iterator[bytes]:
        """A member that consists of the lines, each with its line feed."""
        encoded, header_at = name.encode(), self.position
        sizes = struct.pack("<HHQQ", SIZES_64, 16, 0, 0)
        padding = struct.pack("<HH", PADDING, 1)  # its one byte is the line feed
        fixed = struct.pack("<HHHHHIIIHH", VERSION, FLAGS, 0, 0, DATE, 0, UNKNOWN, UNKNOWN, len(encoded), len(sizes) + 5)
        yield self._piece(LOCAL + fixed + encoded + sizes + padding)
        begin, check = self.position, 0
        for line in lines:
            check = zlib.crc32(b"\n", zlib.crc32(line, check))
            yield self._piece(line)
        size = self.position - begin
        yield self._piece(DESCRIPTOR + struct.pack("<IQQ", check, size, size))
        extra = struct.pack("<HHQQQ", SIZES_64, 24, size, size, header_at)
        fixed = struct.pack(
            "<HHHHHHIIIHHHHHII",
            VERSION, VERSION, FLAGS, 0, 0, DATE, check, UNKNOWN, UNKNOWN, len(encoded), len(extra), 0, 0, 0, 0, UNKNOWN,
        )
        self.directory.append(CENTRAL + fixed + encoded + extra)

    def close(self) -> Iterator[bytes]:
        """The directory, as the last piece."""
        entries, n = b"".join(self.directory), len(self.directory)
        end64 = self.position + len(entries)
        yield self._piece(
            entries
            + END64 + struct.pack("<QHHIIQQQQ", 44, VERSION, VERSION, 0, 0, n, n, len(entries), self.position)
            + LOCATOR64 + struct.pack("<IQI", 0, end64, 1)
            + END + struct.pack("<HHHHIIH", 0, 0, min(n, 0xFFFF), min(n, 0xFFFF), UNKNOWN, UNKNOWN, 1)
        )


def stored_members(read: Callable[[int, int], bytes], length: int) -> Iterator[Member]:
    """The uncompressed members of a package of ``length`` bytes, by its directory.

    ``read(begin, size)`` gives bytes of the package. Compressed and encrypted
    members are left out. Without a directory the file is no ZIP file, and
    ``ValueError`` is raised.
    """
    tail_at = max(0, length - 0xFFFF - 22 - 20)
    tail = read(tail_at, length - tail_at)
    end = tail.rfind(END)
    if end < 0 or len(tail) < end + 22:
        raise ValueError("no directory at the end of the file")
    size, begin = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == LOCATOR64:
        (end64,) = struct.unpack_from("<Q", tail, end - 12)
        size, begin = struct.unpack_from("<QQ", read(end64, 56), 40)
    directory, at = read(begin, size), 0
    while directory[at : at + 4] == CENTRAL:
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (header_at,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name]
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == SIZES_64:  # holds those of the three values, in this order, that don't fit 32 bits
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, header_at = (next(wide) if v == UNKNOWN else v for v in (full, packed, header_at))
            extra = extra[4 + n :]
        if method == 0 and not flags & 1:
            own_name, own_extra = struct.unpack("<HH", read(header_at + 26, 4))
            yield Member(name.decode(errors="replace"), header_at + 30 + own_name + own_extra, full)
        at += 46 + n_name + n_extra + n_comment
