"""How quality filters interact: what each removes, and what others had removed already, in every order.

A row that fails several filters is removed by the one applied first.  Let a mask matrix
hold 0 where a kind of row fails a filter and infinity elsewhere, and a position matrix each
filter's step in each order.  Their min-plus product is the step at which each order removes each
kind of row.  Rows are first counted by the filters they fail, so the product is taken
over a few kinds of rows with weights, however large the table is.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .frequent_keys import look_up


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The min-plus product: the step (from 1) that removes each kind of row in each order, or filters + 1 if none does.

    ``fails`` says for every kind of row and filter whether it fails; ``positions`` gives
    for every order and filter the filter's step.
    """
    never = fails.shape[1] + 1
    cost = np.where(fails, 0, never)
    steps = np.full((len(fails), len(positions)), never)
    for j in range(fails.shape[1]):
        np.minimum(steps, cost[:, j, None] + positions[None, :, j], out=steps)
    return steps


def audit_orders(fails: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for every order of the filters and every step in it.

    ``weights`` has a row for each kind of row; its first column counts rows, the others
    subsets of them.  Results are arrays of orders x steps (``removed`` and ``lost`` also x weights).
    """
    count = fails.shape[1]
    orders = np.array(list(itertools.permutations(range(count))))
    positions = np.argsort(orders, axis=1) + 1
    steps = removal_steps(fails, positions)
    lines = np.arange(len(orders))
    removed = np.zeros((len(orders), count + 2, weights.shape[1]), dtype=np.int64)
    np.add.at(removed, (lines[None, :], steps), weights[:, None, :])
    failing = fails.T.astype(np.int64) @ weights[:, 0]
    by_step = removed[:, 1 : count + 1]
    only = (fails & (fails.sum(axis=1, keepdims=True) == 1)).T.astype(np.int64) @ weights[:, 0]
    shares = np.zeros(count, dtype=np.int64)
    np.add.at(shares, orders, by_step[:, :, 0])
    return {
        "orders": orders,
        "removed": by_step,
        "kept": weights[:, 0].sum() - np.cumsum(by_step[:, :, 0], axis=1),
        "redundant": failing[orders] - by_step[:, :, 0],
        "unique_fails": only[orders],
        "shapley": shares[orders],
    }


def audit_filters(rows: DataFrame, part: Column, failures: Mapping[str, Column], subsets: Mapping[str, Column]) -> DataFrame:
    """One row for each part, order of the filters and step, with counts of rows.

    ``failures`` gives each filter's condition under a name of one letter, ``subsets`` conditions of
    rows whose losses are of interest; a condition that is NULL does not hold.  Columns: ``part``
    (NULL: an empty string), ``filter_order``, ``step``, ``kept`` after the step, ``removed`` in it,
    ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing no other), a
    column for each subset, and ``shapley``, the filter's removals summed over all orders.  The
    number of orders is the factorial of the number of filters.  An empty table gives no rows.
    """
    names, lost = list(failures), list(subsets)
    mask = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(failures.values())), F.lit(0))
    counted = rows.select(
        F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), F.lit(1).alias("_rows"),
        *(F.when(condition, 1).otherwise(0).alias(name) for name, condition in subsets.items()),
    )
    kinds = counted.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("_rows", *lost)))

    def audit(table: pa.Table) -> pa.Table:
        masks = table.column("mask").to_numpy()
        weights = np.column_stack([table.column(c).to_numpy() for c in ("_rows", *lost)])
        found = audit_orders((masks[:, None] >> np.arange(len(names))) & 1 == 1, weights)
        orders = ["".join(names[i] for i in order) for order in found["orders"]]
        length = len(orders) * len(names)
        columns = {
            "part": [table.column("part")[0].as_py()] * length,
            "filter_order": np.repeat(orders, len(names)),
            "step": np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)),
            "kept": found["kept"].ravel(),
            "removed": found["removed"][:, :, 0].ravel(),
            "redundant": found["redundant"].ravel(),
            "unique_fails": found["unique_fails"].ravel(),
            **{name: found["removed"][:, :, i].ravel() for i, name in enumerate(lost, 1)},
            "shapley": found["shapley"].ravel(),
        }
        return pa.table({name: pa.array(column) for name, column in columns.items()})

    measures = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{name}` long" for name in measures)
    return kinds.groupBy("part").applyInArrow(audit, schema)


def mark_later_copies(rows: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """``rows`` with ``later_copy``: whether a row with a smaller id has the same digest.

    NULL ids are neither smaller nor greater than others.  Digests must not be NULL.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    first = rows.groupBy(digest_col).agg(F.min(id_col).alias("_first"), F.count("*").alias("_copies")).checkpoint()
    found = look_up(rows, first, digest_col, "_copies")
    return found.withColumn("later_copy", F.coalesce(F.col(id_col) > F.col("_first"), F.lit(False))).drop("_first")
