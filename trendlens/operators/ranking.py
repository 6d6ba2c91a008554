"""Ordinal ranks within groups, top-n per group and total orders.

Two plans, chosen by how many rows the caller keeps:

* Top-n with a small n uses `row_number()` over a window with a literal
  `rank <= n` filter. Spark plans that as a WindowGroupLimit on both sides of
  the shuffle, so every map task forwards at most n rows per group and a hot
  group costs nothing extra.
* A full rank (search keeps the overall rank of every hit, total orders
  number every row) cannot be limited. A window partitioned by the group would
  sort a whole group, say one country holding a third of all rows, in one
  task. Instead the rows are sorted globally with a range-partitioned sort,
  which splits a hot group across many tasks, numbered in sort order, and
  each row's rank is its index minus where its group starts. The small
  per-(partition, group) count table gives those starts. The numbered rows
  are checkpointed so that both uses see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.plans.session import ensure_checkpoint_dir

# Spark applies WindowGroupLimit up to this n
# (spark.sql.optimizer.windowGroupLimitThreshold).
WINDOW_LIMIT_MAX = 1000
# The per-(partition, group) run table is broadcast when it has at most this
# many rows (about 10 MB); beyond that the join shuffles instead.
BROADCAST_RUNS_MAX = 200_000


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def desc(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_last()


def rounded(c: str, places: int = 6) -> Column:
    """A measure rounded half up, so near-equal doubles tie and fall to the next key."""
    return F.round(F.col(c), places)


def _check_n(n: int) -> None:
    if n is None or int(n) != n or n < 0:
        raise ValueError(f"n must be a non-negative integer, got {n!r}")


def top_n_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                 rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by `order`; ties need a total order."""
    _check_n(n)
    if n > WINDOW_LIMIT_MAX:
        return rank_within(df, groups, order, rank_col).where(F.col(rank_col) <= n)
    w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Ordinal rank 1..n of every row within its group (the whole table when
    `groups` is empty), by `order`, which must be a total order."""
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [asc(g) for g in groups] + list(order)
    # As many range partitions as the session's shuffle width, so later steps
    # over the ranked rows (search indexes) keep their parallelism.
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(width, *keys).sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    runs = numbered.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first")
    )
    # Rows of the same group in earlier partitions. Each partition holds a
    # contiguous slice of the sort order, so the run table has at most
    # (partitions + groups - 1) rows and a window over it is cheap.
    earlier = Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")
    group_alias = {g: f"_run_{i}" for i, g in enumerate(groups)}
    starts = runs.select(
        F.col("_part").alias("_run_part"),
        *[F.col(g).alias(a) for g, a in group_alias.items()],
        "_first",
        (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before"),
    )
    # The run table is bounded by partitions + groups; bring it to the driver
    # once (checking its size) and broadcast it, so the join never moves the
    # numbered rows.
    small = starts.limit(BROADCAST_RUNS_MAX + 1).collect()
    if len(small) <= BROADCAST_RUNS_MAX:
        starts = F.broadcast(spark.createDataFrame(small, starts.schema))
    else:
        starts = starts.checkpoint(eager=True)
    cond = [F.col("_part") == F.col("_run_part")] + [
        F.col(g).eqNullSafe(F.col(a)) for g, a in group_alias.items()
    ]
    return numbered.join(starts, cond, "inner").select(
        *df.columns,
        (F.col("_seq") - F.col("_first") + F.col("_before") + 1).cast(rank_type).alias(rank_col),
    )


# Orders used across the project: measures descending (rates compared after
# rounding to six places), then labels and remaining keys ascending, nulls last.
def engagement_order() -> list[Column]:
    return [desc(rounded("engagement_rate")), asc("title"), asc("trending_year"),
            asc("upload_year"), asc("category")]


def tag_order() -> list[Column]:
    return [desc("num_tags"), asc("tag"), asc("upload_year")]


def category_order() -> list[Column]:
    return [desc("num_categories"), asc("category")]


def rank_engagement(engagement: DataFrame) -> DataFrame:
    """Every engagement group ranked within its country."""
    return rank_within(engagement, ["country"], engagement_order()).select(
        "country", "rank", "title", "trending_year", "upload_year", "category", "engagement_rate"
    )


def rank_tags(tags: DataFrame) -> DataFrame:
    """Every tag row ranked within its country; years are not merged."""
    return rank_within(tags, ["country"], tag_order()).select(
        "country", "rank", "tag", "upload_year", "num_tags"
    )


def rank_categories(categories: DataFrame) -> DataFrame:
    return rank_within(categories, ["country"], category_order()).select(
        "country", "rank", "category", "num_categories"
    )


def top_engagement(engagement: DataFrame, n: int = 5) -> DataFrame:
    return top_n_within(engagement, ["country"], engagement_order(), n).select(
        "country", "rank", "title", "engagement_rate"
    )


def top_categories(categories: DataFrame, n: int = 5) -> DataFrame:
    return top_n_within(categories, ["country"], category_order(), n).select(
        "country", "rank", "category", "num_categories"
    )


def top_tags(tags: DataFrame, n: int = 5) -> DataFrame:
    return top_n_within(tags, ["country"], tag_order(), n).select(
        "country", "rank", "tag", "num_tags"
    )


def top_tags_merged(tags: DataFrame, n: int = 5) -> DataFrame:
    """Top-n tags per country once upload years are summed away."""
    merged = tags.groupBy("country", "tag").agg(F.sum("num_tags").alias("num_tags"))
    return top_n_within(merged, ["country"], [desc("num_tags"), asc("tag")], n).select(
        "country", "rank", "tag", "num_tags"
    )


def country_top(df: DataFrame, country: str, order: Sequence[Column], k: int,
                position: str = "position") -> DataFrame:
    """One country's k first rows by `order`, numbered 1..k in `position`."""
    one = df.where(F.col("country") == F.lit(country)) if country is not None else df.where(F.lit(False))
    return top_n_within(one, ["country"], order, k, rank_col=position)


def global_order(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number every row 1..n in one total order across the whole table."""
    return rank_within(df, [], order, rank_col=position, rank_type="long")
