"""Keyed merges and slice replacement of Parquet-backed tables.

Plain Parquet has no MERGE statement, so an upsert is a DataFrame: the
stored rows full-outer-joined to the folded updates on the key, with a rule
per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Column rules of merge_by_key.
KEEP_OLD = "keep_old"                  # a stored value is never replaced
OVERWRITE = "overwrite"                # the update's value always wins, null included
NEW_IF_NOT_NULL = "new_if_not_null"    # the update wins when it is not null
NEW_IF_NOT_BLANK = "new_if_not_blank"  # the update wins when it is neither null nor blank text
OLD_IF_NOT_NULL = "old_if_not_null"    # the stored value wins unless it is null


def _rule(policy: str, old: Column, new: Column, has_old: Column, has_new: Column) -> Column:
    if policy == KEEP_OLD:
        return F.when(has_old, old).otherwise(new)
    if policy == OVERWRITE:
        return F.when(has_new, new).otherwise(old)
    if policy == NEW_IF_NOT_NULL:
        return F.coalesce(new, old)
    if policy == NEW_IF_NOT_BLANK:
        return F.when(F.length(F.trim(new.cast("string"))) > 0, new).otherwise(old)
    if policy == OLD_IF_NOT_NULL:
        return F.coalesce(old, new)
    raise ValueError(f"unknown merge policy {policy!r}")


def fold_updates(updates: DataFrame, keys, order_by: str, policy: dict[str, str]) -> DataFrame:
    """Apply several updates of one key in ``order_by`` order, with the same column rules.

    The first update sets every column; each later one applies its column
    rules on top, so the result is what applying them one by one would give.
    """
    w = Window.partitionBy(*keys).orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = [c for c in updates.columns if c not in keys]
    out = []
    for c in cols:
        rule = policy.get(c, OVERWRITE)
        if rule == NEW_IF_NOT_NULL:
            folded = F.coalesce(F.last(c, ignorenulls=True).over(w), F.first(c).over(w))
        elif rule == NEW_IF_NOT_BLANK:
            ok = F.when(F.length(F.trim(F.col(c).cast("string"))) > 0, F.col(c))
            folded = F.coalesce(F.last(ok, ignorenulls=True).over(w), F.first(c).over(w))
        elif rule == KEEP_OLD:
            folded = F.first(c).over(w)
        elif rule == OLD_IF_NOT_NULL:
            folded = F.first(c, ignorenulls=True).over(w)
        else:
            folded = F.last(c).over(w)
        out.append(folded.alias(c))
    last = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return (updates.select(*keys, *out, F.row_number().over(last).alias("_rn"))
            .where("_rn = 1").drop("_rn"))


def merge_by_key(target: DataFrame, updates: DataFrame, keys, policy: dict[str, str]) -> DataFrame:
    """Upsert ``updates`` (at most one row per key) into ``target`` with a rule per column.

    Columns without a rule are overwritten. Rows of either side without a match
    pass through unchanged, so running the merge twice gives the same table. In
    keys, null equals null.
    """
    t = target.select(*[F.col(c).alias(f"_old_{c}") for c in target.columns], F.lit(True).alias("_has_old"))
    u = updates.select(*[F.col(c).alias(f"_new_{c}") for c in updates.columns], F.lit(True).alias("_has_new"))
    j = t.join(u, reduce(lambda a, b: a & b, [F.col(f"_old_{k}").eqNullSafe(F.col(f"_new_{k}")) for k in keys]), "full_outer")
    has_old, has_new = F.coalesce("_has_old", F.lit(False)), F.coalesce("_has_new", F.lit(False))
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.coalesce(f"_old_{c}", f"_new_{c}").alias(c))
        elif c in updates.columns:
            cols.append(_rule(policy.get(c, OVERWRITE), F.col(f"_old_{c}"), F.col(f"_new_{c}"), has_old, has_new).alias(c))
        else:
            cols.append(F.col(f"_old_{c}").alias(c))
    return j.select(*cols)


def replace_slice(target: DataFrame, fresh: DataFrame, in_slice: Column) -> DataFrame:
    """Drop the target rows the predicate selects (null counts as not selected) and add ``fresh``.

    The old rows of the slice go even when ``fresh`` is empty.
    """
    return target.where(~F.coalesce(in_slice, F.lit(False))).unionByName(fresh)
