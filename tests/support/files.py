"""Build ZIP archives and shapefiles, and read them back one record at a time."""

import io
import re
import struct
import zipfile
from itertools import accumulate, pairwise

from tests.support import text
from tests.support.planar import signed_area


def make_zip_archive(*members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def split_lines(data):
    lines = re.split(r"\r?\n", data.decode("utf-8-sig", errors="replace"))
    return lines[:-1] if lines[-1] == "" else lines


def csv_members(content):
    """Return the lines of each CSV member, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None
    if len(members) < len(archive.namelist()):
        return None
    return {
        name: split_lines(data)
        for name, data in members.items()
        if name.endswith(".csv")
    }


def shp(wkts):
    """Build a .shp file, with shells clockwise and holes anticlockwise as the format requires."""
    records = []
    for shape in map(text.read, wkts):
        parts = []
        for geom_type, member_parts in shape.flat().members if shape else []:
            for index, part in enumerate(member_parts):
                needs_reversal = geom_type == "POLYGON" and (signed_area(part) > 0) == (
                    index == 0
                )
                parts.append(part[::-1] if needs_reversal else part)
        type_code = (
            {"POINT": 1, "LINESTRING": 3, "POLYGON": 5}[shape.members[0][0]]
            if parts
            else 0
        )
        records.append((type_code, parts))
    return make_shp_bytes(records)


def make_shp_bytes(records):
    body = b""
    for record_number, (type_code, parts) in enumerate(records, 1):
        content = struct.pack("<i", type_code)
        if type_code > 1:
            *offsets, count = accumulate(map(len, parts), initial=0)
            content += bytes(32) + struct.pack(
                f"<ii{len(parts)}i", len(parts), count, *offsets
            )
        content += b"".join(
            struct.pack("<dd", *vertex) for part in parts for vertex in part
        )
        body += struct.pack(">ii", record_number, len(content) // 2) + content
    shape_type = max((type_code for type_code, _ in records), default=0)
    header = struct.pack(">i20xi", 9994, 50 + len(body) // 2) + struct.pack(
        "<ii64x", 1000, shape_type
    )
    return header + body


def dbf(names, rows, deleted=(), width=24):
    header = struct.pack(
        "<B3xIHH20x", 3, len(rows), 33 + 32 * len(names), 1 + width * len(names)
    )
    fields = b"".join(
        struct.pack("11sc4xB15x", name.encode(), b"C", width) for name in names
    )
    records = b"".join(
        (b"*" if index in deleted else b" ")
        + b"".join(
            ("" if value is None else str(value)).encode().ljust(width) for value in row
        )
        for index, row in enumerate(rows)
    )
    return header + fields + b"\r" + records + b"\x1a"


def read_layer(shp_data, dbf_data, planar):
    """Return the WKT and attributes of each non-deleted record, or None if the layer is invalid."""
    if (
        not shp_data
        or not dbf_data
        or len(shp_data) != 2 * int.from_bytes(shp_data[24:28], "big")
    ):
        return None
    record_count, header_size, record_size = struct.unpack("<IHH", dbf_data[4:12])
    stream, wkts = io.BytesIO(shp_data[100:]), []
    while header := stream.read(8):
        wkts.append(
            _shape_to_wkt(stream.read(2 * int.from_bytes(header[4:], "big")), planar)
        )
    if (
        len(wkts) != record_count
        or len(dbf_data) < header_size + record_count * record_size
    ):
        return None
    fields = [
        (dbf_data[i : i + 11].strip(b"\0"), dbf_data[i + 16])
        for i in range(32, header_size - 1, 32)
    ]
    stream, records = io.BytesIO(dbf_data[header_size:]), []
    for wkt in wkts:
        deletion_flag = stream.read(1)
        values = {
            name.decode().lower(): stream.read(size).strip(b" ")
            for name, size in fields
        }
        if deletion_flag != b"*":
            records.append(
                (wkt, {k: v.decode(errors="replace") for k, v in values.items() if v})
            )
    return records


def _shape_to_wkt(content, planar):
    if content[0] == 0:
        return None
    if content[0] == 1:
        return text.point(*struct.unpack("<dd", content[4:]))
    num_parts, num_points = struct.unpack("<ii", content[36:44])
    points = list(struct.iter_unpack("<dd", content[44 + 4 * num_parts :]))
    parts = [
        points[a:b]
        for a, b in pairwise(
            [*struct.unpack_from(f"<{num_parts}i", content, 44), num_points]
        )
    ]
    if content[0] == 3:
        return text.write(
            text.Shape("MULTILINESTRING", [("LINESTRING", [part]) for part in parts])
        )
    members = [
        ("POLYGON", [part])
        for part in parts
        if len(parts) == 1 or signed_area(part) <= 0
    ]
    for hole in (part for part in parts if len(parts) > 1 and signed_area(part) > 0):
        hole_geom = planar.read(text.line(hole))
        enclosing_polygons = [
            rings
            for _, rings in members
            if planar.read(text.polygon(rings[:1])).covers(hole_geom)
        ]
        min(enclosing_polygons, key=lambda rings: -signed_area(rings[0])).append(hole)
    return text.write(text.Shape("MULTIPOLYGON", members))
