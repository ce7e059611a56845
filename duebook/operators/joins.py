"""Join helpers for skewed keys.

Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read directly from
a shuffle and no downstream step relies on the join's partitioning. An aggregation on the join key, before
or after the join, would share the join's shuffle and force the hot key into a single task. These helpers
add a hash of the key to the join condition, which gives the join its own shuffle. The hash also speeds up
sorting, because document numbers share a common prefix and would otherwise have to be compared in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr

from duebook.functions.columns import all_of
from duebook.sources.workspace import checkpoint

# For a narrow schema, this limits a broadcast to a few tens of megabytes.
MOST_BROADCAST_ROWS = 500_000

_HASH = "_key_hash"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    skewed: bool = True,
) -> DataFrame:
    """Join ``rows`` to ``table`` on identically named keys, allowing AQE to split hot keys in ``rows``.

    If the keys are known not to be ``skewed``, use a plain join that can share shuffles with adjacent steps.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not skewed:
        return rows.join(table, keys, how)
    return (
        _with_key_hash(rows, keys)
        .join(_with_key_hash(table, keys), [_HASH, *keys], how)
        .drop(_HASH)
    )


def salt_null_keys(
    rows: DataFrame, keys: Sequence[str], salt_columns: Sequence[str]
) -> DataFrame:
    """Replace nulls in trimmed string keys with a hash of ``salt_columns``, space-prefixed so it matches no real key.

    Without salting, even a small fraction of nulls becomes a hot key in a large table.
    """
    salt = expr(f"concat(' ', hash({', '.join(salt_columns)}))")
    return rows.withColumns({key: coalesce(key, salt) for key in keys})


def restore_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Restore the nulls replaced by :func:`salt_null_keys`."""
    return rows.withColumns(
        {key: expr(f"if(startswith({key}, ' '), NULL, {key})") for key in keys}
    )


def left_join_one_to_many(
    rows: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    skewed: bool,
    rows_skewed: bool = True,
) -> DataFrame:
    """Left join where each row may have many matches. Set ``skewed`` if ``right`` may contain a hot key.

    Spark can split only the left side of a left join, but either side of an inner join. When ``right``
    is skewed, the result is therefore computed as the union of an inner join and an anti join.
    """
    if not skewed:
        return lookup(rows, right, on, skewed=rows_skewed)
    checkpointed = checkpoint(rows)
    unmatched = lookup(checkpointed, right.select(*on).distinct(), on, "left_anti")
    return lookup(checkpointed, right, on, "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def join_nulls_equal(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`lookup`, but with null-safe key equality. Right and full joins are not supported."""
    right_aliases = {name: f"_their_{name}" for name in (_HASH, *on)}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    )
    joined = _with_key_hash(rows, on).join(
        _with_key_hash(table, on).withColumnsRenamed(right_aliases), condition, how
    )
    return joined.drop(_HASH, *right_aliases.values())


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, adding a broadcast hint if it is small so joins avoid a shuffle."""
    checkpointed = checkpoint(rows)
    return (
        broadcast(checkpointed)
        if checkpointed.count() <= MOST_BROADCAST_ROWS
        else checkpointed
    )


def _with_key_hash(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        _HASH, expr(f"hash({', '.join(f'string(`{key}`)' for key in keys)})")
    )
