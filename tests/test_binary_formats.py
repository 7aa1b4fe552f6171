"""Tests for PBF and GeoTIFF ingestion, using synthetic valid and corrupt files."""

import math
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest

from riskfuse.plans.grid.density import landing_to_grid_index
from riskfuse.plans.ingest.maps import WAYS, ingest_pbf
from riskfuse.plans.ingest.rasters import ingest_rasters
from riskfuse.plans.population.raster import explode_valid_pixels
from riskfuse.sources.geotiff import expand_lzw
from riskfuse.sources.landing import list_landing_folder, read_landing_folder
from tests.builders import make_landed_files
from tests.support import assert_rows_equal


@pytest.fixture(params=["with bodies", "in place"])
def land(request, spark, tmp_path):
    """Return a function that writes files to a landing directory and loads them as a DataFrame."""

    def write_and_load(files: dict[str, bytes]):
        landing_dir = tmp_path / "new files"
        landing_dir.mkdir(exist_ok=True)
        for name, content in files.items():
            (landing_dir / name).write_bytes(content)
        if request.param == "in place":
            return list_landing_folder(spark, str(landing_dir))
        return read_landing_folder(spark, str(landing_dir), binary=True)

    return write_and_load


def with_file_names(df):
    return df.selectExpr(
        "substring_index(object_key, '/', -1)", "* EXCEPT (object_key)"
    )


def encode_varints(*numbers: int) -> bytes:
    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    return b"".join(encode_varint(number % 2**64) for number in numbers)


def zigzag(number: int) -> int:
    return 2 * number if number >= 0 else -2 * number - 1


def encode_deltas(*numbers: int) -> bytes:
    return encode_varints(*map(zigzag, numbers))


def encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    return b"".join(
        (
            encode_varints(number * 8, value)
            if isinstance(value, int)
            else encode_varints(number * 8 + 2, len(value)) + value
        )
        for number, value in fields
    )


def frame_blob(blob_type: bytes, blob: bytes) -> bytes:
    header = encode_message((1, blob_type), (3, len(blob)))
    return struct.pack(">I", len(header)) + header + blob


def test_pbf_reads_dense_and_plain_nodes_and_quarantines_invalid_files(
    spark, land, lake
):
    string_table = encode_message((1, b""), (1, b"name"), (1, "Café".encode()))
    dense_nodes = encode_message(
        (1, encode_deltas(2**40, 1, -3)),
        (5, encode_message((1, encode_varints(1, -1, 300)))),
        (8, encode_deltas(515_000_001, -1_030_000_001, 2_000_000_000)),
        (9, encode_deltas(-1_000_000, 1_000_000, 0)),
        (10, encode_varints(0, 1, 2, 0, 0)),
    )
    plain_node = encode_message(
        (1, zigzag(-7)),
        (2, encode_varints(2)),
        (3, encode_varints(1)),
        (8, zigzag(5)),
        (9, zigzag(-5)),
    )
    blocks = [
        encode_message(
            (1, string_table),
            (2, encode_message((2, dense_nodes))),
            (2, encode_message((3, encode_message((1, 99))))),
        ),
        encode_message(
            (1, string_table),
            (2, encode_message((1, plain_node))),
            (17, 10**8),
            (19, -(10**9)),
            (20, 2 * 10**9),
        ),
    ]
    valid_pbf = frame_blob(b"OSMHeader", encode_message((1, b"")))
    valid_pbf += frame_blob(
        b"OSMData", encode_message((3, zlib.compress(blocks[0])))
    ) + frame_blob(b"OSMData", encode_message((1, blocks[1])))
    files = {
        "good.osm.pbf": valid_pbf,
        "cut.osm.pbf": valid_pbf[:-1],
        "garbled.osm.pbf": valid_pbf
        + frame_blob(b"OSMData", encode_message((3, b"not deflated"))),
        "page.osm.pbf": b"<html>" * 20,
        "small.osm.pbf": valid_pbf[:49],
    }
    for _ in range(2):
        assert_rows_equal(
            ingest_pbf(land(files), lake, min_bytes=50).drop("object_key"),
            [
                (2**40, 1, 51.5000001, -0.1, "{}"),
                (2**40 + 1, None, -51.5, 0.0, '{"name":"Café"}'),
                (-7, None, -0.5, 1.5, '{"Café":"name"}'),
            ],
        )
    quarantined = with_file_names(
        spark.read.parquet(lake.quarantine("map_nodes")).drop("bytes")
    )
    assert_rows_equal(
        quarantined, zip(list(files)[1:], ["unreadable"] * 3 + ["undersized"])
    )


def test_pbf_ways_reference_nodes_and_relations_reference_ways(land, lake):
    way = encode_message(
        (1, 7),
        (2, encode_varints(1)),
        (3, encode_varints(2)),
        (4, encode_message((1, 3))),
        (8, encode_deltas(10, 2, -5)),
    )
    relation = encode_message(
        (1, 7),
        (8, encode_varints(0, 0, 0)),
        (9, encode_deltas(7, 3, -2)),
        (10, encode_varints(1, 0, 1)),
    )
    string_table = encode_message((1, b""), (1, b"highway"), (1, b"path"))
    block = encode_message(
        (1, string_table),
        (2, encode_message((3, way))),
        (2, encode_message((4, relation))),
    )
    files_df = land(
        {"roads.osm.pbf": frame_blob(b"OSMData", encode_message((1, block)))}
    )
    assert_rows_equal(
        ingest_pbf(files_df, lake, WAYS).select(
            "kind", "id", "version", "tags", "refs"
        ),
        [
            ("way", 7, 3, '{"highway":"path"}', [10, 12, 7]),
            ("relation", 7, None, "{}", [7, 8]),
        ],
    )


def test_density_index_includes_pbf_extract_from_raw_zone(spark, tables, lake):
    dense_nodes = encode_message(
        (1, encode_deltas(1, 1)),
        (8, encode_deltas(10**7, 0)),
        (9, encode_deltas(2 * 10**7, 0)),
    )
    pbf_bytes = frame_blob(
        b"OSMData",
        encode_message((1, encode_message((2, encode_message((2, dense_nodes)))))),
    )
    Path(lake.raw("geospatial")).mkdir(parents=True)
    Path(lake.raw("geospatial/city.osm.pbf")).write_bytes(pbf_bytes)
    data_dir = tables(
        weather_files=make_landed_files(
            {"a.json": '{"dt": 1, "coord": {"lat": 1, "lon": 2}}'}
        )
    )
    assert_rows_equal(
        landing_to_grid_index(spark, data_dir, lake.root), [(1.0, 2.0, 1, 2, 2, 0.2)]
    )


def lzw(data: bytes) -> bytes:
    """Compress with TIFF 6.0 LZW: the code width increases after table entry 511, 1023 or 2047 is added."""
    initial_table = {bytes([byte]): byte for byte in range(256)}
    table, prefix, bits = dict(initial_table), b"", [f"{256:09b}"]

    def emit(code):
        bits.append(f"{code:0{(len(table) + 2).bit_length()}b}")

    for byte in map(bytes, zip(data)):
        if prefix + byte not in table:
            emit(table[prefix])
            table[prefix + byte], prefix = len(table) + 2, b""
            if len(table) + 2 == 4094:
                emit(256)
                table = dict(initial_table)
        prefix += byte
    emit(table[prefix])
    table[b""] = 0
    emit(257)
    bit_string = "".join(bits)
    return int(bit_string.ljust(math.ceil(len(bit_string) / 8) * 8, "0"), 2).to_bytes(
        math.ceil(len(bit_string) / 8)
    )


def test_lzw_helper_matches_published_example():
    assert lzw(bytes([45, 45, 45, 45, 45, 65, 45, 45, 45, 66])) == bytes.fromhex(
        "800B6050220C0C8501"
    )


def make_geotiff(
    pixels: np.ndarray, compression=1, predictor=1, tile=None, big=False, model=2
) -> bytes:
    """Build a GeoTIFF with its north-west corner at 52 N 1 W, stored in 50-row strips or square tiles."""
    byte_order, (height, width), item_size = (
        pixels.dtype.str[0],
        pixels.shape,
        pixels.itemsize,
    )
    chunk_height, chunk_width = (tile, tile) if tile else (50, width)
    padded = np.pad(pixels, (0, tile)).astype(pixels.dtype) if tile else pixels

    def encode_chunk(chunk):
        if predictor == 2:
            chunk = np.diff(chunk.view(f"{byte_order}u{item_size}"), prepend=0).astype(
                f"{byte_order}u{item_size}"
            )
        elif predictor == 3:
            planes = (
                chunk.astype(f">f{item_size}")
                .view("u1")
                .reshape(*chunk.shape, item_size)
                .transpose(0, 2, 1)
            )
            chunk = np.diff(planes.reshape(len(chunk), -1), prepend=0).astype("u1")
        return {1: bytes, 5: lzw, 8: zlib.compress}[compression](chunk.tobytes())

    origins = [
        (top, left)
        for top in range(0, height, chunk_height)
        for left in range(0, width, chunk_width)
    ]
    chunks = [
        encode_chunk(padded[top : top + chunk_height, left : left + chunk_width].copy())
        for top, left in origins
    ]
    lengths = [len(chunk) for chunk in chunks]
    offsets = [16 + sum(lengths[:i]) for i in range(len(chunks))]
    int_tags = {
        256: [width],
        257: [height],
        258: [8 * item_size],
        259: [compression],
        317: [predictor],
    }
    if tile:
        int_tags |= {322: [tile], 323: [tile], 324: offsets, 325: lengths}
    else:
        int_tags |= {273: offsets, 278: [chunk_height], 279: lengths}
    int_tags |= {
        339: [3 if pixels.dtype.kind == "f" else 2],
        34735: [1, 1, 0, 1, 1024, 0, 1, model],
    }
    fields = {tag: (4, "I", values) for tag, values in int_tags.items()}
    fields |= {
        33550: (12, "d", [0.25, 0.25, 0]),
        33922: (12, "d", [2, 4, 0, -0.5, 51, 0]),
        42113: (2, "B", b"7\0"),
    }

    offset_format, offset_size = ("Q", 8) if big else ("I", 4)
    body = b"".join(chunks)
    directory = struct.pack(byte_order + ("Q" if big else "H"), len(fields))
    for tag, (field_type, value_format, values) in sorted(fields.items()):
        packed = struct.pack(f"{byte_order}{len(values)}{value_format}", *values)
        if len(packed) > offset_size:
            packed, body = (
                struct.pack(byte_order + offset_format, 16 + len(body)),
                body + packed,
            )
        directory += struct.pack(
            f"{byte_order}HH{offset_format}{offset_size}s",
            tag,
            field_type,
            len(values),
            packed,
        )
    directory_offset = 16 + len(body)
    header = (
        struct.pack(byte_order + "HHHQ", 43, 8, 0, directory_offset)
        if big
        else struct.pack(byte_order + "HI8x", 42, directory_offset)
    )
    return (
        (b"II" if byte_order == "<" else b"MM")
        + header
        + body
        + directory
        + bytes(offset_size)
    )


def test_raster_ingestion_preserves_pixel_values_and_coordinates(spark, land, lake):
    values = np.random.default_rng(0).integers(0, 3000, (70, 45))
    values[3, 4:9] = 7
    valid_files = {
        "plain.tif": make_geotiff(values.astype("<f4")),
        "lzw.tiff": make_geotiff(values.astype(">f4"), compression=5, predictor=2),
        "tiled.TIF": make_geotiff(
            values.astype("<f8"), compression=8, predictor=3, tile=32
        ),
        "big.tif": make_geotiff(
            values.astype(">i2"), compression=5, predictor=2, tile=16, big=True
        ),
    }
    invalid_files = {
        "cut.tif": valid_files["plain.tif"][:-9],
        "projected.tif": make_geotiff(values.astype("<f4"), model=1),
    }
    invalid_files |= {"empty.tif": b"", "notes.txt": b"?"}
    tiles = ingest_rasters(land(valid_files | invalid_files), lake)

    valid_pixels = [
        (row, col, value) for (row, col), value in np.ndenumerate(values) if value != 7
    ]
    expected = [
        (52 - (row + 0.5) / 4, -1 + (col + 0.5) / 4, float(value))
        for row, col, value in valid_pixels
    ]
    assert_rows_equal(
        explode_valid_pixels(tiles).select("lat", "lon", "value"),
        expected * len(valid_files),
    )
    truncated_reason = "the file is cut off"
    unsupported_reason = "not a single band of square pixels in degrees"
    quarantined = with_file_names(
        spark.read.parquet(lake.quarantine("population_rasters")).select(
            "object_key", "reason"
        )
    )
    assert_rows_equal(
        quarantined,
        zip(
            invalid_files,
            [
                truncated_reason,
                unsupported_reason,
                truncated_reason,
                "not named as a GeoTIFF",
            ],
        ),
    )


@pytest.mark.parametrize("symbols", [1, 2, 17, 256])
def test_lzw_round_trips_long_runs_and_random_data(symbols):
    data = (
        np.random.default_rng(symbols).integers(0, symbols, 200_000, np.uint8).tobytes()
    )
    assert expand_lzw(lzw(data)) == data
