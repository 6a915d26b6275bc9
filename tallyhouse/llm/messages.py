"""Parse a logged message into canonical entries: prose, tool calls or a tool result.

An assistant calls a tool by writing ``<tool_call>{"id": ..., "name": ..., "arguments": ...}
</tool_call>``. Anywhere in the arguments, ``{"$result": id}`` references another call's result.
A message with the role ``tool`` has the form ``{"tool_call_id": ..., "content": ...}``.
"""

import heapq
import json
import operator
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from fractions import Fraction
from graphlib import CycleError, TopologicalSorter

TOOL_CALL_PATTERN = re.compile(r"<tool_call>(.*?)(?:</tool_call>|\Z)", re.DOTALL)
RESULT_REFERENCE_KEY = "$result"
PARSE_ERRORS = (ValueError, KeyError, TypeError, RecursionError)

Schema = Mapping[str, object] | bool

JSON_TYPES = {
    "array": (list,),
    "boolean": (bool,),
    "integer": (int,),
    "null": (type(None),),
    "number": (int, float),
    "object": (dict,),
    "string": (str,),
}
# Maps each constraint keyword to the JSON type it applies to and its predicate.
BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "uniqueItems": (
        "array",
        lambda value, enabled: not enabled
        or len(_canonical_json_set(value)) == len(value),
    ),
    "multipleOf": (
        "number",
        lambda value, divisor: Fraction(str(value)) % Fraction(str(divisor)) == 0,
    ),
    "minProperties": ("object", lambda value, bound: len(value) >= bound),
    "maxProperties": ("object", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
# Keywords whose value is one subschema, a list of subschemas or a map of subschemas, respectively.
SUBSCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
SUBSCHEMA_LIST_KEYWORDS = ("allOf", "anyOf", "oneOf")
SCHEMA_MAPS = ("properties", "$defs", "definitions")
# Annotation keywords, which do not affect validation under the JSON Schema specification.
ANNOTATION_KEYWORDS = (
    "$comment $schema default deprecated description examples format title".split()
)
VALIDATION_KEYWORDS = {
    "$ref",
    "const",
    "enum",
    "type",
    *BOUND_KEYWORDS,
    *SUBSCHEMA_KEYWORDS,
    *SUBSCHEMA_LIST_KEYWORDS,
    *SCHEMA_MAPS,
}


@dataclass
class TranscriptEntry:
    """One transcript item. ``needs`` lists the ids of calls in other messages that it depends on."""

    kind: str
    body: str
    call_id: str | None = None
    needs: list[str] = field(default_factory=list)
    problems: list[str] = field(default_factory=list)


def parse_message_entries(
    role: str | None, text: str, tool_schemas: Mapping[str, Schema]
) -> list[TranscriptEntry]:
    """Parse a message into entries: prose first, then tool calls in dependency order."""
    if role == "tool":
        return [_parse_tool_result(text)]
    parts = TOOL_CALL_PATTERN.split(text) if role == "assistant" else [text]
    calls = _topological_sort(
        [_parse_tool_call(raw_call, tool_schemas) for raw_call in parts[1::2]]
    )
    prose = "".join(parts[::2]).strip() if calls else text
    if calls and not prose:
        return calls
    body = canonical_json({"role": role, "content": prose})
    return [
        TranscriptEntry("prose", body, problems=[] if role else ["missing_role"]),
        *calls,
    ]


def canonical_json(value: object) -> str:
    """Serialize to compact JSON with sorted keys, escaping only what UTF-8 or JSON requires."""
    text = json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )
    return text.encode(errors="backslashreplace").decode()


def check_schema_supported(schema: Schema, root: Schema | None = None) -> None:
    """Raise ``ValueError`` if ``matches_schema`` cannot fully enforce the schema."""
    if isinstance(schema, bool):
        return
    if not isinstance(schema, Mapping):
        raise ValueError(f"{schema!r} is not a schema")
    if unsupported := sorted(
        schema.keys() - VALIDATION_KEYWORDS - set(ANNOTATION_KEYWORDS)
    ):
        raise ValueError(f"the schema keyword {unsupported[0]} is not supported")
    root = schema if root is None else root
    if "$ref" in schema:
        _resolve_schema_ref(schema["$ref"], root)
    subschemas = [
        schema[keyword] for keyword in SUBSCHEMA_KEYWORDS if keyword in schema
    ]
    subschemas += [
        subschema
        for keyword in SUBSCHEMA_LIST_KEYWORDS
        for subschema in schema.get(keyword, ())
    ]
    subschemas += [
        subschema
        for keyword in SCHEMA_MAPS
        for subschema in schema.get(keyword, {}).values()
    ]
    for subschema in subschemas:
        check_schema_supported(subschema, root)


def matches_schema(value: object, schema: Schema, root: Schema | None = None) -> bool:
    """Return whether a value satisfies a JSON Schema, which may be a subschema of ``root``.

    Only ``VALIDATION_KEYWORDS`` are supported. A result reference passes validation because its
    value is not known yet.
    """
    if isinstance(schema, bool):
        return schema
    if _get_reference_id(value) is not None:
        return True
    root = schema if root is None else root

    def has_type(type_name: str) -> bool:
        return type(value) in JSON_TYPES[type_name]

    def satisfies_keyword(keyword: str, constraint: object) -> bool:
        match keyword:
            case "type":
                return any(
                    map(
                        has_type,
                        [constraint] if isinstance(constraint, str) else constraint,
                    )
                )
            case "enum":
                return canonical_json(value) in _canonical_json_set(constraint)
            case "const":
                return canonical_json(value) == canonical_json(constraint)
            case "$ref":
                return matches_schema(
                    value, _resolve_schema_ref(constraint, root), root
                )
            case "not":
                return not matches_schema(value, constraint, root)
            case "allOf" | "anyOf" | "oneOf":
                n_matches = sum(
                    matches_schema(value, subschema, root) for subschema in constraint
                )
                return {
                    "allOf": n_matches == len(constraint),
                    "anyOf": n_matches > 0,
                    "oneOf": n_matches == 1,
                }[keyword]
            case "items" if has_type("array"):
                return all(matches_schema(item, constraint, root) for item in value)
            case "properties" if has_type("object"):
                return all(
                    matches_schema(value[name], constraint.get(name, True), root)
                    for name in value
                )
            case "additionalProperties" if has_type("object"):
                extra_keys = value.keys() - schema.get("properties", {}).keys()
                return all(
                    matches_schema(value[name], constraint, root) for name in extra_keys
                )
        json_type, predicate = BOUND_KEYWORDS.get(keyword, (None, None))
        return (
            json_type is None
            or not has_type(json_type)
            or bool(predicate(value, constraint))
        )

    return all(satisfies_keyword(*entry) for entry in schema.items())


def _canonical_json_set(values: list[object]) -> set[str]:
    return set(map(canonical_json, values))


def _resolve_schema_ref(pointer: str, root: Schema) -> Schema:
    """Resolve a ``$ref`` pointer to the root schema or one of its definitions."""
    match pointer.split("/"):
        case ["#"]:
            return root
        case ["#", "$defs" | "definitions" as section, name] if name in root.get(
            section, {}
        ):
            return root[section][name]
    raise ValueError(f"{pointer} names no definition of its own schema")


def _parse(text: str) -> object:
    """Parse JSON, normalizing ``1``, ``1.0`` and ``1e0`` to the same number."""

    def parse_number(literal: str) -> float | int:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    return json.loads(text, parse_float=parse_number)


def _normalize_id(value: object) -> str:
    if type(value) not in (str, int):
        raise TypeError("an identifier is a string or a whole number")
    return str(value).encode(errors="backslashreplace").decode()


def _get_reference_id(value: object) -> str | None:
    is_reference = isinstance(value, dict) and value.keys() == {RESULT_REFERENCE_KEY}
    return _normalize_id(value[RESULT_REFERENCE_KEY]) if is_reference else None


def _iter_reference_ids(value: object) -> Iterator[str]:
    if (call_id := _get_reference_id(value)) is not None:
        yield call_id
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_reference_ids(child)


def _parse_tool_call(
    raw_call: str, tool_schemas: Mapping[str, Schema]
) -> TranscriptEntry:
    try:
        call = _parse(raw_call)
        call_id = _normalize_id(call["id"])
        name = _normalize_id(call["name"])
        arguments = call.get("arguments", {})
        if isinstance(arguments, str):
            arguments = _parse(arguments)
        fields = {"id": call_id, "name": name, "arguments": arguments}
        body = canonical_json({"role": "assistant", "tool_call": fields})
        entry = TranscriptEntry(
            "call", body, call_id, sorted(set(_iter_reference_ids(arguments)))
        )
        is_valid = matches_schema(arguments, tool_schemas.get(name, True))
    except PARSE_ERRORS:
        body = canonical_json({"role": "assistant", "content": raw_call})
        return TranscriptEntry("prose", body, problems=["malformed_call"])
    if name not in tool_schemas:
        entry.problems.append("unknown_tool")
    elif not is_valid:
        entry.problems.append("invalid_arguments")
    return entry


def _parse_tool_result(text: str) -> TranscriptEntry:
    try:
        result = _parse(text)
        call_id = _normalize_id(result["tool_call_id"])
        fields = {
            "role": "tool",
            "tool_call_id": call_id,
            "content": result.get("content"),
        }
        return TranscriptEntry("result", canonical_json(fields), call_id)
    except PARSE_ERRORS:
        body = canonical_json({"role": "tool", "content": text})
        return TranscriptEntry("prose", body, problems=["malformed_result"])


def _topological_sort(calls: list[TranscriptEntry]) -> list[TranscriptEntry]:
    """Sort calls by dependency, breaking ties by input order. Calls blocked by a cycle come last."""
    index_by_id = {
        call.call_id: index for index, call in reversed(list(enumerate(calls)))
    }
    sorter = TopologicalSorter()
    for index, call in enumerate(calls):
        sorter.add(
            index,
            *(index_by_id[dep_id] for dep_id in call.needs if dep_id in index_by_id),
        )
        call.needs = [dep_id for dep_id in call.needs if dep_id not in index_by_id]
    with suppress(CycleError):
        sorter.prepare()

    order, ready = [], sorted(sorter.get_ready())
    while ready:
        order.append(heapq.heappop(ready))
        sorter.done(order[-1])
        for index in sorter.get_ready():
            heapq.heappush(ready, index)
    for index in sorted(set(range(len(calls))) - set(order)):
        calls[index].problems.append("circular_reference")
        order.append(index)
    return [calls[index] for index in order]
