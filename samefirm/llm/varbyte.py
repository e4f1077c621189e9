"""Variable-byte encoding for pages of tokenized documents, using one to four bytes per integer.

As in Stream VByte (Lemire, Kurz and Rupp, 2018), lengths are stored separately from the data: each
control byte holds the lengths of four integers, two bits each, starting from the lowest bits.
Page layout (all integers are little-endian):

    header    "TOK1", then as uint32 the document count, token count, data size in bytes,
              and CRC-32 of the rest of the page
    index     per document: id (int64), token count (uint32), and 1 if the id is null (uint8)
    control   one byte per group of four tokens; the last group is zero-padded
    data      the low-order bytes of each integer
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from samefirm.functions.ragged import Ragged

_MAGIC = b"TOK1"
_HEADER_FORMAT = "<4s4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("is_null", "?")])

# Lookup tables by control byte: the lengths of its four values and which of the 16 bytes are stored.
_BYTE_LENGTHS = 1 + (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)
_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control bytes and data bytes."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, padded.view(np.uint8).compress(
        _BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values, looking up data byte positions by control byte."""
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[np.flatnonzero(_BYTE_MASKS.take(control, axis=0))] = data
    return decoded.view("<u4")[:count]


def pack_page(doc_ids: pa.Array, tokens: Ragged) -> bytes:
    """Serialize document ids and their tokens into one page."""
    index = np.empty(tokens.n_rows, _INDEX_DTYPE)
    index["doc_id"], index["n_tokens"] = doc_ids.fill_null(0), tokens.lengths
    index["is_null"] = doc_ids.is_null()
    control, data = encode(tokens.items)
    body = b"".join([index, control, data])
    sizes = len(index), len(tokens.items), len(data)
    return struct.pack(_HEADER_FORMAT, _MAGIC, *sizes, zlib.crc32(body)) + body


def read_pages(stream: BinaryIO) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield each page's document ids and tokens. Raise ``ValueError`` on a corrupt page."""
    while header := stream.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise ValueError("a page of tokens has a damaged header")
        _, n_documents, n_tokens, n_data_bytes, checksum = struct.unpack(
            _HEADER_FORMAT, header
        )
        ends = np.cumsum(
            [n_documents * _INDEX_DTYPE.itemsize, -(-n_tokens // 4), n_data_bytes]
        )
        body = stream.read(int(ends[-1]))
        if zlib.crc32(body) != checksum:
            raise ValueError("a page of tokens is damaged or cut short")
        index, control, data = np.split(np.frombuffer(body, np.uint8), ends[:-1])
        index = index.view(_INDEX_DTYPE)
        doc_ids = pa.array(index["doc_id"].copy(), mask=index["is_null"].copy())
        lengths = index["n_tokens"].astype(np.int64)
        yield doc_ids, Ragged.from_lengths(lengths, decode(control, data, n_tokens))
