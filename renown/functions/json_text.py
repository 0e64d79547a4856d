"""Strict JSON parsing that returns null for malformed input instead of failing the job.

Spark's parsers stop after the first value and ignore trailing content. The input is therefore
parsed as the first element of a two-element array. The second is a sentinel holding a hash of the
input, which the input cannot forge, so trailing content is detected even if it closes the array.

The parsers take a column name or an SQL expression. They are written in SQL, because deeply nested
lambdas are slow to build from Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import ArrayType, DataType, StructType

_FROM_JSON_TEMPLATE = (
    "from_json({text}, '{schema}', "
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"
)
_VARIANT_PARSE_TEMPLATE = "try_variant_get(try_parse_json({text}), '$', '{schema}')"


def parse_flat_object(json_expr: str, ddl: str) -> Column:
    """Parse the top-level fields in ``ddl``; return null unless the input is exactly one object.

    String fields read non-string values as compact JSON text. Integer fields accept only
    integers; quoted or fractional numbers are read as null.
    """
    return F.expr(
        _single_object_sql(json_expr, ddl, _FROM_JSON_TEMPLATE, _parsed_fields_sql(ddl))
    )


def parse_nested_object(json_expr: str, ddl: str) -> Column:
    """Parse nested string fields in ``ddl``; return null unless the input is exactly one object.

    Values that do not match the schema are read as null, and their siblings keep their positions.
    Duplicate keys resolve to the last value. Spark's single-pass variant parser rejects duplicate
    keys in most sessions, in which case the input is parsed one level at a time.
    """
    variant_sql = _single_object_sql(
        json_expr, ddl, _VARIANT_PARSE_TEMPLATE, _parsed_fields_sql(ddl)
    )
    return F.expr(
        f"coalesce({variant_sql}, {_nested_parse_sql(json_expr, DataType.fromDDL(ddl))})"
    )


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _single_object_sql(
    json_expr: str, ddl: str, parser_template: str, result_sql: str
) -> str:
    """Build SQL that returns ``result_sql`` if the input is exactly one JSON object, else null.

    ``result_sql`` can reference the parsed object as ``pair[0]``.
    """
    wrapped_sql = """concat('[', own, ',{"_seal":', string(xxhash64(own)), '}]')"""
    parsed_sql = parser_template.format(
        text=wrapped_sql, schema=f"array<struct<{ddl}, _seal bigint>>"
    )
    validated_sql = f"if(get(pair, 1)._seal = xxhash64(own) AND get(pair, 0) IS NOT NULL, {result_sql}, NULL)"
    return f"transform(array({json_expr}), own -> transform(array({parsed_sql}), pair -> {validated_sql})[0])[0]"


def _nested_parse_sql(json_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        array_sql = _FROM_JSON_TEMPLATE.format(text=json_expr, schema="array<string>")
        return f"transform({array_sql}, entry -> {_nested_parse_sql('entry', data_type.elementType)})"
    if not isinstance(data_type, StructType):
        return json_expr
    field_exprs = {
        f.name: _nested_parse_sql(f"pair[0].{f.name}", f.dataType) for f in data_type
    }
    string_ddl = ", ".join(f"{name} string" for name in field_exprs)
    return _single_object_sql(
        json_expr, string_ddl, _FROM_JSON_TEMPLATE, _struct_sql(field_exprs)
    )


def _parsed_fields_sql(ddl: str) -> str:
    return _struct_sql(
        {name: f"pair[0].{name}" for name in DataType.fromDDL(ddl).names}
    )


def _struct_sql(field_exprs: dict[str, str]) -> str:
    return "struct({})".format(
        ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    )
