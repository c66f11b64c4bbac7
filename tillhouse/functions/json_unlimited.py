"""Python JSON parser that, unlike Spark's, has no depth or size limit and keeps numbers verbatim."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import Any

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
_PLAIN_NUMBER = re.compile(r"(-?[0-9]+)(?:\.([0-9]+))?")

# Header bytes of Parquet's variant encoding. The last three specify four-byte counts and offsets.
_VARIANT_CONSTANTS = {None: b"\x00", True: b"\x04", False: b"\x08"}
_INT64 = b"\x18"
_DOUBLE = b"\x1c"
_DECIMAL = b"\x28"
_STRING = b"\x40"
_ARRAY = b"\x1f"
_OBJECT = b"\x7e"
_METADATA = b"\xc1"


class JsonNumber(str):
    """A JSON number stored as its original text."""


class _RawJson(str):
    """A JSON fragment that is already serialized."""


def loads(text: str, object_pairs_hook: Callable[[list], dict] | None = None) -> Any:
    """Parse a single standard JSON value, raising ``ValueError`` on invalid input.

    Without ``object_pairs_hook``, a duplicate key takes the value and position of its last
    occurrence.
    """
    child_stack: list = []

    def pop_child(constant: str) -> Any:
        if not child_stack:
            raise ValueError(f"{constant} is not JSON")
        return child_stack.pop()

    def decode(flat_text: str, children: list) -> Any:
        child_stack[:] = reversed(children)
        return decoder.decode(flat_text)

    decoder = json.JSONDecoder(
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=pop_child,
        object_pairs_hook=object_pairs_hook or _deduplicate_keys,
    )
    try:
        return decode(text, [])
    except RecursionError:
        return _decode_bottom_up(text, decode)


def to_compact_json(value: Any) -> str:
    """Serialize a :func:`loads` result to JSON without whitespace or unnecessary escapes."""
    chunks, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, list | dict):
            stack += reversed(_expand_container(item))
        elif isinstance(item, JsonNumber | _RawJson):
            chunks.append(item)
        else:
            chunks.append(json.dumps(item, ensure_ascii=False))
    return encodable("".join(chunks))


def to_variant(value: Any, max_depth: int) -> dict[str, bytes]:
    """Encode a :func:`loads` result as a variant.

    Arrays and objects nested deeper than ``max_depth`` are stored as JSON strings.
    """
    key_ids: dict[str, int] = {}

    def encode(item: Any, depth_left: int) -> bytes:
        if isinstance(item, JsonNumber):
            return _encode_variant_number(item)
        if isinstance(item, str):
            utf8_bytes = item.encode(errors="replace")
            return _STRING + struct.pack("<I", len(utf8_bytes)) + utf8_bytes
        if not isinstance(item, list | dict):
            return _VARIANT_CONSTANTS[item]
        if not depth_left:
            return encode(to_compact_json(item), 0)
        if isinstance(item, list):
            return _ARRAY + _encode_variant_container(
                [encode(element, depth_left - 1) for element in item]
            )
        # Spark's key lookup expects Java string ordering (UTF-16 code units).
        keys = sorted(item, key=lambda key: key.encode("utf-16-be", "replace"))
        field_ids = [key_ids.setdefault(key, len(key_ids)) for key in keys]
        return _OBJECT + _encode_variant_container(
            [encode(item[key], depth_left - 1) for key in keys], field_ids
        )

    encoded_value = encode(value, max_depth)
    encoded_keys = _encode_variant_container(
        [key.encode(errors="replace") for key in key_ids]
    )
    return {"value": encoded_value, "metadata": _METADATA + encoded_keys}


def encodable(text: str) -> str:
    """Replace lone surrogates with ``?``, as Spark does. JSON allows them, but UTF-8 does not."""
    return text.encode(errors="replace").decode()


def _encode_variant_number(number: JsonNumber) -> bytes:
    plain_match = _PLAIN_NUMBER.fullmatch(number)
    if not plain_match or sum(map(str.isdigit, number)) > 38:
        return _DOUBLE + struct.pack("<d", float(number))
    integer_part, fraction = plain_match.groups("")
    unscaled = int(integer_part + fraction)
    if not fraction and -(2**63) <= unscaled < 2**63:
        return _INT64 + struct.pack("<q", unscaled)
    return (
        _DECIMAL + bytes([len(fraction)]) + unscaled.to_bytes(16, "little", signed=True)
    )


def _encode_variant_container(
    items: list[bytes], field_ids: Sequence[int] = ()
) -> bytes:
    header = [len(items), *field_ids, *accumulate(map(len, items), initial=0)]
    return struct.pack(f"<{len(header)}I", *header) + b"".join(items)


def _expand_container(container: list | dict) -> list:
    comma, colon = _RawJson(","), _RawJson(":")
    if isinstance(container, list):
        brackets = "[]"
        tokens = [token for item in container for token in (comma, item)]
    else:
        pairs = container.items()
        brackets = "{}"
        tokens = [token for k, item in pairs for token in (comma, k, colon, item)]
    return [_RawJson(brackets[0]), *tokens[1:], _RawJson(brackets[1])]


def _decode_bottom_up(text: str, decode: Callable[[str, list], Any]) -> Any:
    """Decode each array or object separately, using NaN as a placeholder for nested containers."""
    stack, offset = [([], [])], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            stack[-1][0].append(text[offset : token.start()] + " NaN ")
            stack.append(([], []))
            offset = token.start()
        elif token[0] in "]}" and len(stack) > 1:
            chunks, children = stack.pop()
            stack[-1][1].append(
                decode("".join(chunks) + text[offset : token.end()], children)
            )
            offset = token.end()
    if len(stack) > 1:
        raise ValueError("a list or object is not closed")
    chunks, children = stack.pop()
    return decode("".join(chunks) + text[offset:], children)


def _deduplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    deduplicated = {}
    for key, value in pairs:
        deduplicated.pop(key, None)
        deduplicated[key] = value
    return deduplicated
