"""Joins against a small side whose size is checked before it is broadcast.

A collocation job attaches per-decade scalars (pair counts, score totals) and
per-word marginals to the pair table. The per-decade tables stay tiny whatever
the corpus size; the marginals grow with the vocabulary. ``join_small`` measures
the small side first and only broadcasts it when it fits the session's broadcast
budget; beyond it the join stays a shuffle join, where adaptive execution splits
the partitions of a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fallback budget when the session disables automatic broadcasting by size.
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024
# Rough per-row and per-column overhead of a broadcast hash relation, in bytes.
_ROW_OVERHEAD = 32
_COLUMN_OVERHEAD = 8
_VARIABLE = (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)


def broadcast_budget(df: DataFrame) -> int:
    """Bytes a broadcast side may take: the session's autoBroadcastJoinThreshold."""
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_BROADCAST_BYTES))
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024 ** 2, "mb": 1024 ** 2, "g": 1024 ** 3, "gb": 1024 ** 3}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


def variable_bytes(value: Column, kind: T.DataType) -> Column | None:
    """Bytes of a value beyond its column's fixed part; None for types that have none."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, T.ArrayType):
        size = F.when(value.isNotNull(), F.size(value)).cast("bigint") * _COLUMN_OVERHEAD
        if isinstance(kind.elementType, _VARIABLE):
            size += F.aggregate(value, F.lit(0).cast("bigint"), lambda total, item: total + variable_bytes(item, kind.elementType))
    elif isinstance(kind, T.MapType):
        size = (variable_bytes(F.map_keys(value), T.ArrayType(kind.keyType))
                + variable_bytes(F.map_values(value), T.ArrayType(kind.valueType)))
    elif isinstance(kind, T.StructType):
        size = F.lit(_COLUMN_OVERHEAD * len(kind.fields))
        for field in kind.fields:
            inner = variable_bytes(value.getField(field.name), field.dataType)
            size = size if inner is None else size + inner
    else:
        return None
    return F.coalesce(size.cast("bigint"), F.lit(0).cast("bigint"))


def estimated_bytes(df: DataFrame) -> int:
    """One small aggregate job: rows times a fixed overhead plus the bytes of strings, arrays, maps and structs."""
    sizes = [variable_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema.fields]
    sums = [F.sum(size) for size in sizes if size is not None]
    rows, *texts = df.agg(F.count(F.lit(1)), *sums).first()
    return rows * (_ROW_OVERHEAD + _COLUMN_OVERHEAD * len(df.columns)) + sum(text or 0 for text in texts)


def fits_broadcast(small: DataFrame, budget: int | None = None) -> bool:
    """True when ``small`` may be broadcast: its measured size is within the budget."""
    budget = broadcast_budget(small) if budget is None else budget
    if budget <= 0:
        return False
    return estimated_bytes(small) <= budget


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", budget: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its checked size allows."""
    if fits_broadcast(small, budget):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
