"""The ``.warc.zst`` container format: a dictionary in a leading skippable frame, then one frame per record."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Zstandard magic numbers: the first of the 16 for skippable frames, and the one that marks the dictionary frame.
_SKIPPABLE, _DICTIONARY = 0x184D2A50, 0x184D2A5D
EMPTY_SKIPPABLE_FRAME = struct.pack("<II", _SKIPPABLE, 0)

_MAX_FRAME_HEADER_BYTES = 18
_RUN_BLOCK, _RESERVED_BLOCK = 1, 3
_MAX_DICTIONARY_BYTES = 64 << 20
_SEARCH_BYTES = 1 << 20


class Frame(NamedTuple):
    """A frame's offset and size in its file, with either its decompressed content or an error code."""

    offset: int
    size: int
    content: bytes | None
    error: str | None


class FormatError(ValueError):
    """Raised for a malformed frame or record. The message is a short error code."""


def train_dictionary(
    samples: Sequence[bytes], size: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary of up to ``size`` bytes, or return None if there is too little sample data."""
    try:
        return zstandard.train_dictionary(
            min(size, sum(map(len, samples)) // 10), list(samples), k=256, d=8
        )
    except zstandard.ZstdError:
        return None


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores ``dictionary`` at the start of a file."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack("<II", _DICTIONARY, len(compressed)) + compressed


def read_frames(file: BinaryIO, max_content_bytes: int) -> Iterator[Frame]:
    """Decompress a seekable file frame by frame. After a corrupt frame, resume at the next one."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while magic := file.read(4):
        magic_number = int.from_bytes(magic, "little")
        content = None
        error = None
        try:
            if magic == zstandard.FRAME_HEADER:
                content = _decompress_frame(
                    decompressor,
                    _read_frame(file, offset, max_content_bytes),
                    max_content_bytes,
                )
            elif magic_number & ~0xF != _SKIPPABLE:
                raise FormatError("not_a_frame")
            elif magic_number == _DICTIONARY and offset == 0:
                decompressor = _make_decompressor(_read_skippable_content(file))
            else:
                _read_skippable_content(file)
        except (FormatError, zstandard.ZstdError) as exc:
            error = str(exc) if isinstance(exc, FormatError) else "corrupt_frame"
            _seek_next_frame(file, offset + 1)
        if content is not None or error:
            yield Frame(offset, file.tell() - offset, content, error)
        offset = file.tell()


def _read_exactly(file: BinaryIO, size: int) -> bytes:
    if len(data := file.read(size)) < size:
        raise FormatError("truncated_frame")
    return data


def _read_skippable_content(file: BinaryIO) -> bytes:
    if (
        size := int.from_bytes(_read_exactly(file, 4), "little")
    ) > _MAX_DICTIONARY_BYTES:
        raise FormatError("frame_too_large")
    return _read_exactly(file, size)


def _make_decompressor(dict_data: bytes) -> zstandard.ZstdDecompressor:
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = _decompress_frame(
            zstandard.ZstdDecompressor(), dict_data, _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _read_frame(file: BinaryIO, offset: int, max_bytes: int) -> bytes:
    """Read a compressed frame block by block, since its header does not include the compressed size."""
    file.seek(offset)
    header = file.read(_MAX_FRAME_HEADER_BYTES)
    checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
    file.seek(offset)
    frame = bytearray(file.read(zstandard.frame_header_size(header)))
    is_last = False
    while not is_last:
        frame += _read_exactly(file, 3)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        if block_type == _RESERVED_BLOCK or len(frame) > max_bytes:
            raise FormatError(
                "corrupt_frame" if block_type == _RESERVED_BLOCK else "frame_too_large"
            )
        frame += _read_exactly(file, 1 if block_type == _RUN_BLOCK else size)
    return bytes(frame + _read_exactly(file, checksum_bytes))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise FormatError("frame_too_large")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _seek_next_frame(file: BinaryIO, start: int) -> None:
    while True:
        file.seek(start)
        data = file.read(_SEARCH_BYTES)
        if (magic_offset := data.find(zstandard.FRAME_HEADER)) >= 0 or len(
            data
        ) < _SEARCH_BYTES:
            file.seek(start + (magic_offset if magic_offset >= 0 else len(data)))
            return
        start += len(data) - len(zstandard.FRAME_HEADER) + 1
