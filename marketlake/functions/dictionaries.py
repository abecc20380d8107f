"""Extract typed fields from string columns containing Python dict literals."""

import ast
import warnings
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from marketlake.functions.literals import ColumnOrName

_SPARK_TYPES = {float: DoubleType(), str: StringType(), bool: BooleanType()}
_ALLOWED_NODE_TYPES = (ast.Dict, ast.List, ast.Load, ast.UnaryOp, ast.UAdd, ast.USub)
_ALLOWED_CONSTANT_TYPES = (str, int, float, type(None))


def extract_dictionary_fields(
    col: ColumnOrName, field_types: Mapping[str, type]
) -> Column:
    """Parse a dict literal into a struct of a ``parsed`` flag and the requested top-level keys.

    ``field_types`` maps each key to ``float``, ``str`` or ``bool``. Missing keys and type
    mismatches yield null. ``parsed`` is false unless the input is a dict containing only strings,
    numbers, ``None``, booleans, lists and dicts. ``from_json`` is not used because Python's
    quoting and escaping rules differ from JSON's.
    """
    schema = StructType().add("parsed", BooleanType())
    for key, field_type in field_types.items():
        schema.add(key, _SPARK_TYPES[field_type])

    def parse_row(literal: str | None) -> list:
        parsed = _parse_dictionary(literal or "")
        values = (
            _coerce_value((parsed or {}).get(key), field_type)
            for key, field_type in field_types.items()
        )
        return [parsed is not None, *values]

    @pandas_udf(schema)
    def parse(literals: pd.Series) -> pd.DataFrame:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", SyntaxWarning)
            return pd.DataFrame(
                map(parse_row, literals), columns=schema.names, dtype=object
            )

    return parse(col)


def _parse_dictionary(literal: str) -> dict | None:
    try:
        tree = ast.parse(literal.rstrip(), mode="eval").body
        if isinstance(tree, ast.Dict) and all(map(_is_allowed_node, ast.walk(tree))):
            return ast.literal_eval(tree)
    except (SyntaxError, ValueError, TypeError, RecursionError, MemoryError):
        pass
    return None


def _is_allowed_node(node: ast.AST) -> bool:
    if isinstance(node, ast.Constant):
        return isinstance(node.value, _ALLOWED_CONSTANT_TYPES)
    return isinstance(node, _ALLOWED_NODE_TYPES)


def _coerce_value(value: object, target_type: type) -> object:
    if target_type is float and type(value) is int:
        return float(value) if value.bit_length() < 1024 else None
    if type(value) is not target_type:
        return None
    if target_type is str:
        # Escape sequences can produce lone surrogates, which cannot be encoded as UTF-8.
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return value
