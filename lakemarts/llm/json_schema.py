"""JSON Schema validation as column expressions over Spark's variant type."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Schema = Mapping[str, Any]

# Maps each JSON type to a regex for the prefix of its Spark variant type name.
_TYPE_NAMES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
}
# Maps each limit keyword to the type it applies to and the comparison that detects a violation.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def schema_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's distinct ``schema`` violations as strings like ``$.days: maximum``.

    Unsupported keywords raise ``ValueError`` so that no rule is silently ignored. A missing value
    (SQL NULL, as opposed to JSON null) has no violations.
    """
    if (
        unsupported := schema.keys()
        - _LIMIT_KEYWORDS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"{path}: unsupported schema keywords {sorted(unsupported)}")
    direct_violations = [
        F.when(is_violated, f"{path}{rule}")
        for rule, is_violated in _rules(value, schema)
    ]
    violations = [F.array(*direct_violations).cast("array<string>")]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            schema_violations(_as_map(value)[name], subschema, f"{path}.{name}")
        )
    if "items" in schema:
        item_violations = F.transform(
            _as_array(value),
            lambda x: schema_violations(x, schema["items"], f"{path}[]"),
        )
        violations.append(F.coalesce(F.flatten(item_violations), F.array()))
    distinct_violations = F.array_distinct(F.array_compact(F.concat(*violations)))
    return F.when(value.isNotNull(), distinct_violations).otherwise(F.array())


def _rules(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ": type", ~reduce(
            operator.or_, (_has_type(value, name) for name in allowed_types)
        )
    if "enum" in schema:
        allowed_values = [
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        ]
        yield ": enum", ~F.to_json(value).isin(allowed_values)
    if "pattern" in schema:
        yield ": pattern", _has_type(value, "string") & ~value.cast("string").rlike(
            schema["pattern"]
        )
    for keyword, (json_type, violates) in _LIMIT_KEYWORDS.items():
        if keyword in schema:
            yield f": {keyword}", _has_type(value, json_type) & violates(
                _measure(value, json_type), schema[keyword]
            )
    for name in schema.get("required", ()):
        yield f".{name}: required", ~F.map_contains_key(_as_map(value), name)
    if (allow_additional := schema.get("additionalProperties", True)) is False:
        declared = list(schema.get("properties", ()))
        has_additional = F.exists(
            F.map_keys(_as_map(value)), lambda name: ~name.isin(declared)
        )
        yield ": additionalProperties", has_additional
    elif allow_additional is not True:
        raise ValueError("additionalProperties must be true or false")


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.schema_of_variant(value).rlike(f"^({_TYPE_NAMES[json_type]})")


def _measure(value: Column, json_type: str) -> Column:
    if json_type == "number":
        return value.try_cast("double")
    return (
        F.length(value.cast("string"))
        if json_type == "string"
        else F.array_size(_as_array(value))
    )


def _as_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")
