"""Read shapefiles with 2D points, lines and polygons, and their dBase III attributes.

The first pass only finds the record offsets in each .shp/.dbf pair and splits the records into
blocks. The blocks are then repartitioned and decoded in parallel, so a very large layer uses all
tasks. Decoding is vectorised, converting batches of blocks directly from bytes to Arrow columns;
only multi-ring polygons are processed individually.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from mapwright.functions.geometry import GEOMETRY_TYPE, LINE, POINT, SHELL
from mapwright.operators.rings import (
    ARROW_PARTS_TYPE,
    assign_holes_to_shells,
    signed_ring_area,
)
from mapwright.operators.skew import lookup_join
from mapwright.session import checkpoint, get_parallelism
from mapwright.sources.decoding import decode_columns, decode_rows

RECORDS_PER_BLOCK = 1024

# Constants from the .shp and .dbf file formats.
FILE_CODE, SHP_HEADER_BYTES = 9994, 100
NULL_SHAPE = 0
POINT_SHAPE = 1
LINE_SHAPE = 3
POLYGON_SHAPE = 5
DESCRIPTOR_BYTES = 32
END_OF_FIELDS = 0x0D
DELETED = ord("*")

# Maps each shape type code to (geometry type, part kind). Null shapes have neither.
_SHAPE_TYPES = {
    NULL_SHAPE: (None, -1),
    POINT_SHAPE: ("POINT", POINT),
    LINE_SHAPE: ("MULTILINESTRING", LINE),
    POLYGON_SHAPE: ("MULTIPOLYGON", SHELL),
}
_BLOCK_SCHEMA = (
    "stem string, problem string, first_gid bigint, shapes binary, records binary, "
    "record_bytes int, names array<string>, widths array<int>"
)
_FEATURE_SCHEMA = (
    f"stem string, problem string, gid bigint, geom {GEOMETRY_TYPE}, "
    "names array<string>, values array<string>"
)


class Shapefiles(NamedTuple):
    # One row per layer: stem and problem (the error message if the layer failed to load)
    layers: DataFrame
    # One row per feature: stem, gid, geom, and the names and values of its non-blank fields
    features: DataFrame


def read_shapefiles(
    files_df: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> Shapefiles:
    """Load every layer in ``files_df``, where a layer is the set of files sharing a path ``stem``.

    ``gid`` numbers the non-deleted records from 1, and geometries have no SRID. A missing,
    truncated or malformed file fails the whole layer, which then produces no features.
    """
    path = col("file_path")
    pattern = r"(?s)\A(.*)\.(shp|shx|dbf)\z"
    layer_files_df = files_df.filter(path.rlike(pattern)).withColumn(
        "stem", regexp_extract(path, pattern, 1)
    )

    def select_content(extension: str) -> DataFrame:
        matching_df = layer_files_df.filter(path.endswith(extension))
        return matching_df.select("stem", col("content").alias(extension)).hint("merge")

    def split_into_blocks(
        stem: str, shp: bytes | None, dbf: bytes | None
    ) -> Iterator[dict]:
        yield {"stem": stem}
        try:
            for block in _blocks(shp, dbf, records_per_block):
                yield {"stem": stem, **block}
        except struct.error:
            yield {"stem": stem, "problem": "a header or record is cut off"}
        except ValueError as error:
            yield {"stem": stem, "problem": str(error)}

    file_pairs_df = layer_files_df.select("stem").distinct()
    file_pairs_df = file_pairs_df.join(select_content("shp"), "stem", "left").join(
        select_content("dbf"), "stem", "left"
    )
    blocks_df = decode_rows(file_pairs_df, split_into_blocks, _BLOCK_SCHEMA)
    blocks_df = blocks_df.repartition(
        get_parallelism(files_df.sparkSession), "stem", "first_gid"
    )
    decoded_df = checkpoint(decode_columns(blocks_df, _decode_blocks, _FEATURE_SCHEMA))
    is_feature = col("gid").isNotNull()
    layers_df = checkpoint(
        decoded_df.filter(~is_feature)
        .groupBy("stem")
        .agg(F.min("problem").alias("problem"))
    )
    failed_layers_df = layers_df.filter(col("problem").isNotNull()).select("stem")
    features_df = lookup_join(
        decoded_df.filter(is_feature).drop("problem"),
        failed_layers_df,
        ["stem"],
        "left_anti",
    )
    return Shapefiles(layers_df, features_df)


def _require(condition: bool | np.ndarray, message: str) -> None:
    if not np.asarray(condition).all():
        raise ValueError(message)


def _blocks(
    shp: bytes | None, dbf: bytes | None, records_per_block: int
) -> Iterator[dict]:
    _require(shp is not None, "the .shp file is missing")
    _require(dbf is not None, "the .dbf file is missing")
    file_code, length_words = struct.unpack_from(">i20xi", shp)
    _require(file_code == FILE_CODE, "the .shp file is no shapefile")
    _require(
        SHP_HEADER_BYTES <= 2 * length_words <= len(shp), "the .shp file is cut off"
    )
    shapes = shp[SHP_HEADER_BYTES : 2 * length_words]
    shape_offsets = _record_offsets(shapes)

    record_count, header_bytes, record_bytes = struct.unpack_from("<4xIHH", dbf)
    _require(
        len(dbf) >= header_bytes + record_count * record_bytes,
        "the .dbf file is cut off",
    )
    _require(record_count == len(shape_offsets) - 1, "the record counts differ")
    names, widths = [], []
    for offset in range(
        DESCRIPTOR_BYTES, header_bytes - DESCRIPTOR_BYTES, DESCRIPTOR_BYTES
    ):
        if dbf[offset] == END_OF_FIELDS:
            break
        name, width = struct.unpack_from("11s5xB", dbf, offset)
        names.append(name.split(b"\0")[0].decode(errors="replace").lower())
        widths.append(width)
    _require(sum(widths) < record_bytes, "the .dbf fields do not fit its records")

    gid = 1
    for start in range(0, record_count, records_per_block):
        end = min(start + records_per_block, record_count)
        records = dbf[
            header_bytes + start * record_bytes : header_bytes + end * record_bytes
        ]
        yield {
            "first_gid": gid,
            "shapes": shapes[shape_offsets[start] : shape_offsets[end]],
            "records": records,
            "record_bytes": record_bytes,
            "names": names,
            "widths": widths,
        }
        gid += end - start - records[::record_bytes].count(DELETED)


def _record_offsets(shapes: bytes) -> list[int]:
    """Return the byte offset of each record, followed by the end offset."""
    offsets = [0]
    while offsets[-1] < len(shapes):
        offsets.append(
            offsets[-1] + 8 + 2 * struct.unpack_from(">4xI", shapes, offsets[-1])[0]
        )
    _require(offsets[-1] == len(shapes), "the last shape is cut off")
    return offsets


def _decode_blocks(rows: list[dict]) -> Iterator[dict]:
    """Pass through layer status rows and decode block rows into feature columns."""
    layer_rows = [row for row in rows if row["shapes"] is None]
    yield {name: [row[name] for row in layer_rows] for name in ("stem", "problem")}
    pending_batches = [[row for row in rows if row["shapes"] is not None]]
    while pending_batches and (blocks := pending_batches.pop()):
        try:
            yield _features(blocks)
        except ValueError as error:
            # Bisect the batch to isolate the corrupt block, so it does not fail other layers.
            if len(blocks) > 1:
                pending_batches += blocks[::2], blocks[1::2]
            else:
                yield {"stem": [blocks[0]["stem"]], "problem": [str(error)]}


def _features(blocks: list[dict]) -> dict:
    deletion_flags = [block["records"][:: block["record_bytes"]] for block in blocks]
    is_active = np.frombuffer(b"".join(deletion_flags), np.uint8) != DELETED
    active_counts = np.array(
        [len(flags) - flags.count(DELETED) for flags in deletion_flags]
    )
    shapes = b"".join(block["shapes"] for block in blocks)
    offsets = np.array(_record_offsets(shapes))
    stems = pa.array(block["stem"] for block in blocks)
    return {
        "stem": stems.take(np.repeat(np.arange(len(blocks)), active_counts)),
        "gid": _item_offsets(
            np.array([block["first_gid"] for block in blocks]), active_counts, 1
        ),
        "geom": _decode_geometries(
            shapes, offsets[:-1][is_active] + 8, offsets[1:][is_active]
        ),
        **{name: column.filter(is_active) for name, column in _fields(blocks).items()},
    }


def _fields(blocks: list[dict]) -> dict:
    """Return the ``names`` and trimmed ``values`` of each record's non-blank fields."""
    names, widths, field_counts = [], [], []
    for block in blocks:
        # Treat each record's leading deletion flag and trailing padding as unnamed fields.
        record_count = len(block["records"]) // block["record_bytes"]
        field_widths = block["widths"]
        names += [None, *block["names"], None] * record_count
        widths += [
            1,
            *field_widths,
            block["record_bytes"] - 1 - sum(field_widths),
        ] * record_count
        field_counts += [len(field_widths) + 2] * record_count
    content = b"".join(block["records"] for block in blocks)
    buffers = [None, pa.py_buffer(_counts_to_offsets(widths)), pa.py_buffer(content)]
    values = pc.ascii_trim(
        pa.Array.from_buffers(pa.large_string(), len(widths), buffers), " "
    )
    names = pa.array(names, pa.string())
    raw_values = values.cast(pa.binary())
    non_blank_indices = np.flatnonzero(
        pc.and_(names.is_valid(), pc.not_equal(raw_values, b""))
    )
    try:
        values = raw_values.take(non_blank_indices).cast(pa.string())
    except pa.ArrowInvalid:
        values = pa.array(
            value.decode(errors="replace")
            for value in raw_values.take(non_blank_indices).to_pylist()
        )
    list_offsets = np.searchsorted(non_blank_indices, _counts_to_offsets(field_counts))
    return {
        "names": pa.ListArray.from_arrays(list_offsets, names.take(non_blank_indices)),
        "values": pa.ListArray.from_arrays(list_offsets, values),
    }


def _decode_geometries(shapes: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Decode one geometry from each byte range given by ``starts`` and ``ends``."""
    # With a one-byte stride, element i of each view is the number starting at byte offset i. The
    # padding allows reading part and vertex counts for every record, even short ones without them.
    padded = shapes + bytes(56)
    integers, doubles = (
        np.ndarray(len(padded) - 7, dtype, padded, strides=(1,))
        for dtype in ("<u4", "<f8")
    )
    _require(starts + 4 <= ends, "a shape is cut off")
    type_codes = integers[starts]
    for code in np.unique(type_codes):
        _require(code in _SHAPE_TYPES, f"shape type {code} is not supported")
    is_point = type_codes == POINT_SHAPE
    is_polygon = type_codes == POLYGON_SHAPE
    has_parts = is_polygon | (type_codes == LINE_SHAPE)
    part_counts, vertex_counts = (
        np.where(has_parts, integers[starts + offset], is_point).astype(np.int64)
        for offset in (36, 40)
    )
    coord_starts = starts + np.where(has_parts, 44 + 4 * part_counts, 4)
    _require(coord_starts + 16 * vertex_counts <= ends, "a shape is cut off")
    coord_offsets = _item_offsets(coord_starts, vertex_counts, 16)
    points = np.stack([doubles[coord_offsets], doubles[coord_offsets + 8]], axis=1)
    _require(np.isfinite(points), "a coordinate is not a number")

    # Parts and vertices are indexed across the whole batch rather than per shape.
    shape_indices = np.repeat(np.arange(len(part_counts)), part_counts)
    part_offsets = _counts_to_offsets(part_counts)
    relative_starts = (
        integers[_item_offsets(starts + 44, part_counts, 4)] * has_parts[shape_indices]
    )
    vertex_offsets = np.append(
        _counts_to_offsets(vertex_counts)[shape_indices] + relative_starts, len(points)
    )
    _require(
        vertex_offsets[part_offsets] == _counts_to_offsets(vertex_counts),
        "a shape has vertices outside its runs",
    )
    _require(
        np.diff(vertex_offsets) > has_parts[shape_indices],
        "a shape has a run too short",
    )
    is_ring = (np.diff(vertex_offsets) > 3) & (
        points[vertex_offsets[:-1]] == points[vertex_offsets[1:] - 1]
    ).all(axis=1)
    _require(is_ring[is_polygon[shape_indices]], "a ring is not closed")

    type_indices, (geometry_types, part_kinds) = np.searchsorted(
        list(_SHAPE_TYPES), type_codes
    ), zip(*_SHAPE_TYPES.values())
    xs, ys = (
        pa.ListArray.from_arrays(vertex_offsets, ordinates) for ordinates in points.T
    )
    columns = [
        np.int32(part_kinds)[type_indices[shape_indices]],
        xs,
        ys,
        pa.nulls(len(xs), xs.type),
    ]
    parts = pa.ListArray.from_arrays(
        part_offsets,
        pa.StructArray.from_arrays(columns, fields=list(ARROW_PARTS_TYPE.value_type)),
    )
    multi_ring_indices = np.flatnonzero(is_polygon & (part_counts > 1))
    take_indices = np.arange(len(parts))
    multi_ring_parts = [
        _build_polygon_parts(
            points, vertex_offsets[part_offsets[i] : part_offsets[i + 1] + 1]
        )
        for i in multi_ring_indices
    ]
    take_indices[multi_ring_indices] = len(parts) + np.arange(len(multi_ring_indices))
    parts = pa.concat_arrays(
        [parts, pa.array(multi_ring_parts, ARROW_PARTS_TYPE)]
    ).take(take_indices)
    return pa.StructArray.from_arrays(
        [
            pa.array(geometry_types).take(type_indices),
            np.zeros(len(parts), np.int32),
            parts,
        ],
        ["type", "srid", "parts"],
        mask=pa.array(type_codes == NULL_SHAPE),
    )


def _build_polygon_parts(points: np.ndarray, ring_offsets: np.ndarray) -> list[dict]:
    """Build the parts of a multi-ring polygon, treating anticlockwise rings as holes."""
    shells, holes = [], []
    for start, end in pairwise(ring_offsets):
        (holes if signed_ring_area(points[start:end]) > 0 else shells).append(
            points[start:end]
        )
    return assign_holes_to_shells(shells, holes)


def _counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    return np.append(0, np.cumsum(counts))


def _item_offsets(starts: np.ndarray, counts: np.ndarray, item_size: int) -> np.ndarray:
    """Return each item's offset, given ``counts[i]`` fixed-size items starting at ``starts[i]``."""
    return np.repeat(
        starts - item_size * _counts_to_offsets(counts)[:-1], counts
    ) + item_size * np.arange(counts.sum())
