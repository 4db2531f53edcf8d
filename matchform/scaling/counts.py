"""Bit-packing of small integer columns to reduce shuffle size."""

from collections.abc import Callable, Collection
from itertools import batched

from pyspark.sql import DataFrame

_BITS_PER_COUNT = 7
_MASK = (1 << _BITS_PER_COUNT) - 1
_COUNTS_PER_LONG = 63 // _BITS_PER_COUNT
# Offset added to each count so that 0 can represent null.
_OFFSET = 1 << _BITS_PER_COUNT - 1
_MIN_COUNTS_TO_PACK = 4


def with_packed_counts(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], keys: Collection[str]
) -> DataFrame:
    """Bit-pack the non-key int columns, apply ``transform`` and unpack the result.

    ``transform`` must be a shuffle or sort that references only ``keys``. Spark uses eight bytes
    per column, while most match counts need less than one, so nine are packed into each bigint.
    If any count is out of range, the row also stores all its original counts in a struct.
    """
    count_cols = [
        f"`{name}`" for name, dtype in df.dtypes if dtype == "int" and name not in keys
    ]
    if len(count_cols) < _MIN_COUNTS_TO_PACK:
        return transform(df)
    columns = [f"`{name}`" for name in df.columns]
    counts_sql = ", ".join(count_cols)
    out_of_range = (
        f"greatest({counts_sql}) >= {_OFFSET} OR least({counts_sql}) <= -{_OFFSET}"
    )
    pack_exprs = [f"if({out_of_range}, struct({counts_sql}), NULL) AS _whole"]
    unpack_exprs = {}
    for index, batch in enumerate(batched(count_cols, _COUNTS_PER_LONG)):
        fields = []
        for slot, column in enumerate(batch):
            fields.append(
                f"shiftleft(coalesce({column} + {_OFFSET}L, 0), {_BITS_PER_COUNT * slot})"
            )
            is_not_null = f"(_packed_{index} & {_MASK << _BITS_PER_COUNT * slot}L) <> 0"
            decoded = f"int(shiftright(_packed_{index}, {_BITS_PER_COUNT * slot}) & {_MASK}) - {_OFFSET}"
            cases = f"WHEN _whole IS NOT NULL THEN _whole.{column} WHEN {is_not_null} THEN {decoded}"
            unpack_exprs[column] = f"CASE {cases} END AS {column}"
        pack_exprs.append(f"{' | '.join(fields)} AS _packed_{index}")
    transformed = transform(
        df.selectExpr(
            *[name for name in columns if name not in count_cols], *pack_exprs
        )
    )
    return transformed.selectExpr(*[unpack_exprs.get(name, name) for name in columns])
