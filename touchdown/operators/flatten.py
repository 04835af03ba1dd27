"""Flatten nested structs into path-named columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(schema: StructType, prefix: list[str]) -> list[tuple[list[str], Column]]:
    out = []
    for f in schema.fields:
        path = [*prefix, f.name]
        if isinstance(f.dataType, StructType):
            out.extend(_leaves(f.dataType, path))
        else:
            c = F.col(path[0])
            for p in path[1:]:
                c = c.getField(p)
            out.append((path, c))
    return out


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column by its leaf fields, named ``parent<sep>child``.

    Arrays, including arrays of structs, stay whole. A null struct gives
    nulls in all its columns. This is one projection; Catalyst prunes the
    nested fields that later steps do not read.
    """
    return df.select(*[c.alias(sep.join(path)) for path, c in _leaves(df.schema, [])])
