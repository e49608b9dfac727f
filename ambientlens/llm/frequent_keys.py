"""A join on a key that a large part of all rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARE = 1000


def look_up(rows: DataFrame, answers: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """``rows`` with the columns of ``answers``, which has one row for each ``key`` and its number of ``rows``.

    Keys with more than a thousandth of all rows are fewer than a thousand, so their answers
    are sent to every task and their rows stay where they are.  Only the others are shuffled.
    """
    total = answers.agg(F.sum(copies)).first()[0] or 0
    many = F.col(copies) * _SHARE > F.lit(total)
    frequent = F.broadcast(answers.where(many).drop(copies))
    rest = rows.join(frequent.select(key), key, "left_anti").join(answers.where(~many).drop(copies), key)
    return rows.join(frequent, key).unionByName(rest)
