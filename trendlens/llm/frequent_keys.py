"""A join that keeps frequent keys off the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in so many rows counts as frequent, so there are fewer frequent keys than this.
PARTS = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, total: int) -> DataFrame:
    """Join each row to the one row of `facts` with its key; rows without one are left out.

    `facts` says in `n_rows` how many of the `total` rows have the key. The facts of frequent keys are
    broadcast, at most PARTS of them, so that their rows stay where they are. The others are shuffled.
    """
    frequent = F.col("n_rows") * PARTS > total
    many = F.broadcast(facts.where(frequent))
    rest = rows.join(many.select(key), key, "left_anti")
    return rows.join(many, key).unionByName(rest.join(facts.where(~frequent).hint("merge"), key))
