"""Landed population rasters: single-band GeoTIFF or BigTIFF, with square pixels in degrees.

Each strip or tile of the file becomes one row of the ``population_tiles`` table. They may be
uncompressed, Deflate or LZW, with either predictor and in either byte order.
"""

import math
import struct
import zlib
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfuse.sources.chunks import ChunkedFormat, read_range
from riskfuse.sources.records import Record

NAME_PATTERN = r"(?i)\.tiff?\z"

# Tag IDs, field types and GeoKey IDs from the TIFF 6.0 and GeoTIFF 1.1 specifications.
_TAGS = {
    256: "width",
    257: "height",
    258: "bits",
    259: "compression",
    273: "offsets",
    277: "bands",
    278: "chunk_height",
    279: "lengths",
    317: "predictor",
    322: "chunk_width",
    323: "chunk_height",
    324: "offsets",
    325: "lengths",
    339: "format",
    33550: "pixel_size",
    33922: "tie_point",
    34735: "geo_keys",
    42113: "no_data",
}
_DEFAULTS = {
    "compression": [1],
    "bands": [1],
    "predictor": [1],
    "format": [1],
    "no_data": b"nan",
}
_FIELD_TYPES = {1: "B", 2: "B", 3: "H", 4: "I", 12: "d", 16: "Q"}
_SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
_MODEL_TYPE, _GEOGRAPHIC = 1024, 2
_RASTER_TYPE, _PIXEL_IS_POINT = 1025, 2

# LZW control codes, and the bit width of each code after a Clear code, up to the maximum table size.
_CLEAR, _END = 256, 257
_CODE_BITS = np.repeat([9, 10, 11, 12], [254, 512, 1024, 3330])
_CODE_ENDS = np.cumsum(_CODE_BITS)

_GEOREFERENCE_FIELDS = {
    "west": pa.float64(),
    "north": pa.float64(),
    "step": pa.float64(),
    "width": pa.int32(),
}
_ENCODING_FIELDS = dict.fromkeys(
    ["height", "stored_width", "compression", "predictor"], pa.int64()
)
_LAYOUT_TYPE = pa.struct(
    _GEOREFERENCE_FIELDS
    | _ENCODING_FIELDS
    | {"sample": pa.string(), "no_data": pa.float64()}
)
_TILE_TYPE = pa.struct(_GEOREFERENCE_FIELDS | {"density": pa.list_(pa.float32())})


def _read_first_ifd(stream: pa.NativeFile) -> tuple[str, dict[str, Any]]:
    """Return the byte order and the supported tags of the first IFD (the full-resolution image)."""
    byte_order = {b"II": "<", b"MM": ">"}[read_range(stream, 0, 2)]

    def unpack(layout: str, offset: int) -> tuple:
        return struct.unpack(
            byte_order + layout,
            read_range(stream, offset, struct.calcsize(byte_order + layout)),
        )

    offset_format, count_format = {42: "IH", 43: "QQ"}[unpack("H", 2)[0]]
    offset_size = struct.calcsize(offset_format)
    (ifd_offset,), tags = unpack(offset_format, offset_size), dict(_DEFAULTS)
    for entry_index in range(*unpack(count_format, ifd_offset)):
        entry_offset = (
            ifd_offset
            + struct.calcsize(count_format)
            + entry_index * (4 + 2 * offset_size)
        )
        tag_id, field_type, count, value_offset = unpack(
            f"HH2{offset_format}", entry_offset
        )
        if tag_id in _TAGS:
            value_format = f"{count}{_FIELD_TYPES[field_type]}"
            is_inline = struct.calcsize(value_format) <= offset_size
            tags[_TAGS[tag_id]] = unpack(
                value_format,
                entry_offset + 4 + offset_size if is_inline else value_offset,
            )
    return byte_order, tags


def _locate_chunks(stream: pa.NativeFile) -> Iterator[Record]:
    byte_order, tags = _read_first_ifd(stream)
    geo_keys = dict(zip(tags["geo_keys"][4::4], tags["geo_keys"][7::4]))
    (step, step_y, _), (tie_column, tie_row, _, lon, lat, _) = (
        tags["pixel_size"],
        tags["tie_point"],
    )
    if (
        geo_keys[_MODEL_TYPE] != _GEOGRAPHIC
        or tags["bands"][0] != 1
        or not math.isclose(step, step_y)
    ):
        raise ValueError("not a single band of square pixels in degrees")
    corner_offset = 0.5 if geo_keys.get(_RASTER_TYPE) == _PIXEL_IS_POINT else 0.0

    (width,), (height,) = tags["width"], tags["height"]
    (chunk_width,), (chunk_height,) = tags.get("chunk_width", [width]), tags.get(
        "chunk_height", [height]
    )
    chunks_per_row = math.ceil(width / chunk_width)
    if len(tags["offsets"]) != chunks_per_row * math.ceil(height / chunk_height):
        raise ValueError("the chunks do not cover the image")
    for chunk_index, (offset, length) in enumerate(
        zip(tags["offsets"], tags["lengths"], strict=True)
    ):
        top = chunk_index // chunks_per_row * chunk_height
        left = chunk_index % chunks_per_row * chunk_width
        layout = {
            "west": lon + (left - tie_column - corner_offset) * step,
            "north": lat - (top - tie_row - corner_offset) * step,
            "step": step,
            "width": min(chunk_width, width - left),
            "height": min(chunk_height, height - top),
            "stored_width": chunk_width,
            "compression": tags["compression"][0],
            "predictor": tags["predictor"][0],
            "sample": f"{byte_order}{_SAMPLE_KINDS[tags['format'][0]]}{tags['bits'][0] // 8}",
            "no_data": float(bytes(tags["no_data"]).strip(b"\0")),
        }
        if length:
            yield {"offset": offset, "length": length, "layout": layout}


def _iter_lzw_runs(data: bytes) -> Iterator[np.ndarray]:
    """Yield each run of codes between control codes. Code widths are known in advance, so unpacking is vectorized."""
    octets = np.frombuffer(data + bytes(2), np.uint8).astype(np.int32)
    bit_offset = 0
    windows = octets[:-2] << 16 | octets[1:-1] << 8 | octets[2:]
    while num_codes := np.searchsorted(
        _CODE_ENDS, 8 * len(data) - bit_offset, side="right"
    ):
        bit_widths = _CODE_BITS[:num_codes]
        starts = bit_offset + _CODE_ENDS[:num_codes] - bit_widths
        codes = np.append(
            windows[starts // 8] >> (24 - starts % 8 - bit_widths)
            & (2**bit_widths - 1),
            _END,
        )
        control_index = np.isin(codes, (_CLEAR, _END)).argmax()
        yield codes[:control_index]
        if codes[control_index] == _END:
            return
        bit_offset += _CODE_ENDS[control_index]


def _decode_lzw_run(codes: np.ndarray) -> bytes:
    """Decode one run of LZW codes, resolving back-reference chains by pointer jumping.

    Each code is either a literal byte or a back-reference to an earlier code's output plus the next byte.
    """
    is_backref = codes > _END
    parent = np.where(is_backref, codes - _END - 1, np.arange(len(codes)))
    if (parent[is_backref] >= np.flatnonzero(is_backref)).any():
        raise ValueError("the compressed data is damaged")
    depth, root = is_backref.astype(np.int64), parent
    while depth[root].any():
        depth, root = depth + depth[root], root[root]
    lengths = depth + 1
    starts = np.cumsum(lengths) - lengths
    source = np.arange(lengths.sum()) + np.repeat(starts[parent] - starts, lengths)
    while not np.array_equal(source, next_source := source[source]):
        source = next_source
    return np.repeat(codes.astype(np.uint8), lengths)[source].tobytes()


def expand_lzw(data: bytes) -> bytes:
    """Decompress TIFF LZW data."""
    return b"".join(map(_decode_lzw_run, _iter_lzw_runs(data)))


def _decode_tile(data: bytes, layout: dict[str, Any]) -> dict[str, Any]:
    decompress = {1: bytes, 5: expand_lzw, 8: zlib.decompress, 32946: zlib.decompress}[
        layout["compression"]
    ]
    dtype = np.dtype(layout["sample"])
    shape = (layout["height"], layout["stored_width"])
    pixels = np.frombuffer(decompress(data), dtype, math.prod(shape)).reshape(shape)
    if layout["predictor"] == 2:
        # Horizontal predictor: each pixel is stored as an integer delta from the previous pixel.
        uint_dtype = np.dtype(f"{dtype.byteorder}u{dtype.itemsize}")
        pixels = pixels.view(uint_dtype).cumsum(axis=1).astype(uint_dtype).view(dtype)
    elif layout["predictor"] == 3:
        # Floating-point predictor: each row is stored as delta-encoded byte planes, most significant first.
        byte_planes = (
            pixels.view(np.uint8)
            .cumsum(axis=1, dtype=np.uint8)
            .reshape(shape[0], -1, shape[1])
        )
        pixels = (
            byte_planes.transpose(0, 2, 1)
            .copy()
            .view(dtype.newbyteorder(">"))
            .reshape(shape)
        )
    values = pixels[:, : layout["width"]].ravel()
    return layout | {
        "density": np.where(values == layout["no_data"], np.nan, values).astype(
            np.float32
        )
    }


def decode_rasters(files: DataFrame) -> DataFrame:
    """Decode raster files into one row per strip or tile. See :meth:`ChunkedFormat.read` for the schema."""
    return ChunkedFormat(_locate_chunks, _LAYOUT_TYPE, _decode_tile, _TILE_TYPE).read(
        files
    )


def to_population_tiles(chunks: DataFrame) -> DataFrame:
    """Convert decoded chunks to population tiles, replacing NoData pixels with null."""
    tiles = chunks.select(
        "object_key", F.xxhash64("object_key", "offset").alias("tile_id"), "content.*"
    )
    return tiles.withColumn(
        "density", F.transform("density", lambda value: F.when(~F.isnan(value), value))
    )
