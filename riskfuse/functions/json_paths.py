"""Extract paths, types and values from JSON documents. Spark has no built-in traversal of arbitrary depth."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.pandas.types import from_arrow_type

JSON_SCHEMA_TYPE = "array<array<string>>"

_LEAVES_TYPE = pa.list_(
    pa.struct(
        {
            "path": pa.string(),
            "json_type": pa.string(),
            "number_value": pa.float64(),
            "text_value": pa.string(),
        }
    )
)

# Schema inference parses objects as tuples of key-value pairs so that duplicate keys are preserved.
_TYPE_NAMES = {
    dict: "object",
    tuple: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "float",
    type(None): "null",
}


def _reject_json_constant(word: str):
    raise ValueError(f"{word} is not JSON")


def _collect_typed_paths(document: str) -> frozenset[tuple[str, str]]:
    try:
        root = json.loads(
            document, object_pairs_hook=tuple, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return frozenset()
    typed_paths = set()
    stack = list(root) if isinstance(root, tuple) else []
    while stack:
        path, value = stack.pop()
        typed_paths.add((path, _TYPE_NAMES[type(value)]))
        if isinstance(value, tuple):
            stack += [(f"{path}.{key}", child) for key, child in value]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return frozenset(typed_paths)


def _infer_schema_batch(documents: pa.Array) -> pa.Array:
    schemas = [
        _collect_typed_paths(document or "") for document in documents.to_pylist()
    ]
    json_by_schema = {schema: json.dumps(sorted(schema)) for schema in set(schemas)}
    return pa.array([json_by_schema[schema] for schema in schemas], pa.string())


def infer_json_schema(document: Column) -> Column:
    """Return a JSON object's distinct ``[path, type]`` pairs as a JSON string matching ``JSON_SCHEMA_TYPE``.

    Documents with the same schema produce the same string. Malformed or non-object input has no paths.
    """
    return F.arrow_udf(_infer_schema_batch, StringType())(F.try_validate_utf8(document))


def _encode_utf8_safe(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates, which JSON can escape but UTF-8 cannot represent."""
    return text.encode(errors="replace")


def _iter_leaves(document: str) -> Iterator[tuple]:
    stack = list(json.loads(document, parse_int=float).items())
    while stack:
        path, value = stack.pop()
        if value and isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif value and isinstance(value, list):
            stack += [
                (f"{path}[{index}]", element) for index, element in enumerate(value)
            ]
        else:
            json_type = _TYPE_NAMES[type(value)].replace("float", "number")
            text = (
                _encode_utf8_safe(value)
                if json_type == "string"
                else json.dumps(value) if json_type == "boolean" else None
            )
            yield _encode_utf8_safe(path), json_type, (
                value if json_type == "number" else None
            ), text


def _extract_leaves_batch(documents: pa.Array) -> pa.Array:
    return pa.array(
        [list(_iter_leaves(document or "{}")) for document in documents.to_pylist()],
        _LEAVES_TYPE,
    )


def json_leaves(document: Column) -> Column:
    """Flatten a well-formed JSON object into its leaves, each with a ``path``, ``json_type`` and value.

    Paths have the form ``alerts[0].text``. If an object has duplicate keys, the last value is used.
    """
    return F.arrow_udf(_extract_leaves_batch, from_arrow_type(_LEAVES_TYPE))(
        F.make_valid_utf8(document)
    )
