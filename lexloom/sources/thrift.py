"""Decode concatenated structs serialised with the Thrift binary protocol.

A layout is a pair of a wire type and a specification of its contents. Fields that are missing from
the layout, or whose wire type does not match it, are skipped.
"""

import struct
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

_I32 = 8
_STRING = 11
_STRUCT = 12
_MAP = 13
_SET = 14
_LIST = 15

# Byte widths of bool, byte, double, i16, i32 and i64, keyed by wire type.
_FIXED_WIDTHS = {2: 1, 3: 1, 4: 8, 6: 2, 8: 4, 10: 8}

_read_i32 = partial(struct.unpack_from, ">i")
_SKIP_LAYOUT = (None, None)
_UNKNOWN_FIELD = (None, _SKIP_LAYOUT)

Layout = tuple[int | None, object]
TEXT: Layout = (_STRING, True)


def struct_of(fields: Mapping[int, tuple[str, Layout]]) -> Layout:
    """Return the layout of a struct decoded as a dict. `fields` maps each field ID to its name and layout."""
    return _STRUCT, fields


def list_of(element_layout: Layout) -> Layout:
    """Return the layout of a list with the given element layout."""
    return _LIST, element_layout


def map_of(value_layout: Layout) -> Layout:
    """Return the layout of a map with string keys."""
    return _MAP, value_layout


def enum(names: Mapping[int, str]) -> Layout:
    """Return the layout of an enum. Values missing from `names` are decoded as numeric strings."""
    return _I32, names


class ProtocolError(ValueError):
    """Raised when a record is malformed or truncated."""


def read_records(blocks: Iterable[bytes], layout: Layout) -> Iterator[tuple[dict, int]]:
    """Yield each record with its end offset. Raise `ProtocolError` on a malformed or truncated record."""
    blocks = iter(blocks)
    buffer = bytearray()
    pos = 0
    offset = 0
    while True:
        try:
            record, pos = _read(buffer, pos, _STRUCT, layout)
        except RecursionError as error:
            raise ProtocolError(f"endless nesting after byte {offset + pos}") from error
        except (IndexError, struct.error):
            # Double the unread buffer on each retry so that decoding a long record takes linear time.
            buffer, offset, pos = buffer[pos:], offset + pos, 0
            previous_size = len(buffer)
            while len(buffer) <= 2 * previous_size and (block := next(blocks, None)):
                buffer += block
            if not buffer:
                return
            if len(buffer) == previous_size:
                raise ProtocolError(f"the record at byte {offset} is cut off") from None
        else:
            yield record, offset + pos


def _read_size(buffer: bytearray, pos: int) -> int:
    (size,) = _read_i32(buffer, pos)
    if size < 0:
        raise ProtocolError(f"negative size {size}")
    if size > len(buffer):
        raise IndexError
    return size


def _read_struct(
    buffer: bytearray, pos: int, fields: Mapping[int, tuple[str, Layout]]
) -> tuple[dict, int]:
    """Decode a struct. Most fields are short strings or skipped numbers, so those are handled inline for speed."""
    values = {}
    while wire_type := buffer[pos]:
        name, layout = fields.get(
            buffer[pos + 1] << 8 | buffer[pos + 2], _UNKNOWN_FIELD
        )
        if (
            wire_type == _STRING
            and layout == TEXT
            and (size := _read_i32(buffer, pos + 3)[0]) >= 0
        ):
            pos += 7 + size
            values[name] = buffer[pos - size : pos].decode("utf-8", "replace")
        elif name:
            values[name], pos = _read(buffer, pos + 3, wire_type, layout)
        elif wire_type in _FIXED_WIDTHS:
            pos += 3 + _FIXED_WIDTHS[wire_type]
        else:
            _, pos = _read(buffer, pos + 3, wire_type, layout)
    return values, pos + 1


def _read(
    buffer: bytearray, pos: int, wire_type: int, layout: Layout
) -> tuple[object, int]:
    """Return the decoded value at `pos`, or None if it is skipped, along with its end offset."""
    spec = layout[1] if layout[0] == wire_type else None
    if wire_type == _STRUCT:
        value, pos = _read_struct(buffer, pos, spec or {})
    elif wire_type == _STRING:
        start = pos + 4
        pos = pos + 4 + _read_size(buffer, pos)
        value = spec and buffer[start:pos].decode("utf-8", "replace")
    elif wire_type == _I32 and spec:
        (number,) = _read_i32(buffer, pos)
        value = spec.get(number, str(number))
        pos = pos + 4
    elif wire_type in _FIXED_WIDTHS:
        value, pos = None, pos + _FIXED_WIDTHS[wire_type]
    elif wire_type in (_LIST, _SET):
        element_type = buffer[pos]
        size = _read_size(buffer, pos + 1)
        value, pos = [], pos + 5
        for _ in range(size):
            element, pos = _read(buffer, pos, element_type, spec or _SKIP_LAYOUT)
            value.append(element)
    elif wire_type == _MAP:
        key_type = buffer[pos]
        value_type = buffer[pos + 1]
        size = _read_size(buffer, pos + 2)
        value, pos = {}, pos + 6
        for _ in range(size):
            key, pos = _read(buffer, pos, key_type, TEXT)
            value[key], pos = _read(buffer, pos, value_type, spec or _SKIP_LAYOUT)
        value.pop(None, None)
    else:
        raise ProtocolError(f"invalid type byte {wire_type}")
    return value if spec else None, pos
