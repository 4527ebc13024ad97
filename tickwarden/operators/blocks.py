"""Skew handling: detect keys too large for one task and range-partition their rows into blocks.

Nearly everything the monitor computes depends on a key's earlier rows, and a plain window function sends all rows
of a key to one task. ``Blocks`` identifies the hot keys and splits their sort order into evenly sized ranges.
The operators in ``scan`` and ``fold`` then process all blocks in parallel and pass only a summary row from each
block to the next. Blocks affect only partitioning, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    rand,
    sequence,
    when,
    xxhash64,
)

from tickwarden.sources.scratch import materialize
from tickwarden.sources.sizing import (
    SHUFFLE_PARTITIONS_SETTING,
    bounded_shuffle,
    get_rows_per_task,
    estimate_task_count,
)

BLOCK_COL = "_block"
HOT_COL = "_hot"
NUM_SALT_BUCKETS = 64

MIN_BLOCK_ROWS_SETTING = "spark.tickwarden.minBlockRows"
_DEFAULT_MIN_BLOCK_ROWS = 131_072

# With fewer shuffle partitions than this, a key with a third of the rows would not count as hot.
_MIN_PARTITIONS = 8

# Hot keys and boundaries become query plan literals, so task size alone never makes a key below this row share hot.
_MIN_HOT_SHARE = 1 / 2048

# A key at the hot threshold appears this many times in the sample, and has enough rows to fill this many blocks.
_SAMPLES_PER_HOT_KEY = 1_000
_BLOCKS_PER_HOT_KEY = 4
_POSITIONS_PER_BLOCK = 50

# Boundaries are doubles, which represent integers exactly only up to this value.
_MAX_SAFE_INTEGER = 2**53

# Block IDs for a non-hot key, a hot key's rows with a null order value, and a hot key's first regular block.
_WHOLE_KEY, _SEED_BLOCK, _FIRST_BLOCK = 0, 1, 2


@dataclass(frozen=True)
class Blocks:
    """Partitioning plan for order-dependent operations. ``Blocks(order)`` alone splits no keys.

    Attributes:
        order: The numeric column that orders each key's rows.
        hot: For each key column, the hashes of its hot values.
        cuts: Block boundaries: the values of ``order`` at which a hot key's next block begins.
        total: The input row count, which determines the number of tasks.
    """

    order: str
    hot: Mapping[str, Sequence[int]] = field(default_factory=dict)
    cuts: Sequence[float] = ()
    total: int = field(default=0, compare=False)

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        order_col: str,
        keys: Sequence[str],
        *,
        grain: int | None = None,
        min_rows: int | None = None,
        copies: Mapping[str, int] | None = None,
    ) -> Blocks:
        """Profile ``df``, which should be cheap to read, and plan blocks for each of the ``keys`` columns.

        A key is hot if it has more than twice the average rows per shuffle partition or exceeds the per-task row
        limit, unless it is small enough for one task to process quickly. Hot keys and boundaries become literals
        in the query plan, and their number is bounded regardless of data size.

        Args:
            grain: Set this if a key's rows will be aggregated to one per ``grain`` of ``order_col`` before the
                ordered operation. Blocks are then kept wide enough to justify a task, or keys are not split at all.
            min_rows: Overrides the session's ``spark.tickwarden.minBlockRows``.
            copies: For each key column, the row replication factor in the ordered operation on that column.
        """
        conf = df.sparkSession.conf
        min_rows = min_rows or int(
            conf.get(MIN_BLOCK_ROWS_SETTING, str(_DEFAULT_MIN_BLOCK_ROWS))
        )
        row_count = df.count()
        num_partitions = max(int(conf.get(SHUFFLE_PARTITIONS_SETTING)), _MIN_PARTITIONS)

        def get_hot_threshold(replication_factor: int) -> float:
            max_task_rows = max(
                get_rows_per_task(df.sparkSession) / max(replication_factor, 1),
                row_count * _MIN_HOT_SHARE,
            )
            return max(min_rows, min(2 * row_count / num_partitions, max_task_rows))

        thresholds = {
            key: get_hot_threshold((copies or {}).get(key, 1)) for key in keys
        }
        hot_rows = min(thresholds.values(), default=row_count)
        unsplit_plan = cls(order_col, total=row_count)
        if row_count <= hot_rows:
            return unsplit_plan
        hot_keys, quantiles = _estimate_skew(
            df, order_col, thresholds, row_count, hot_rows
        )
        if grain is None:
            return cls(order_col, hot_keys, _select_boundaries(quantiles), row_count)
        boundaries = _select_boundaries(
            quantiles, min_gap=grain * hot_rows / _BLOCKS_PER_HOT_KEY
        )
        return (
            cls(order_col, hot_keys, boundaries, row_count)
            if len(boundaries) >= _BLOCKS_PER_HOT_KEY
            else unsplit_plan
        )

    def reordered(self, df: DataFrame, order_col: str) -> Blocks:
        """Return a plan that splits the same hot keys on another column. Does not read ``df`` if no key is hot."""
        if not self.hot:
            return Blocks(order_col, total=self.total)
        row_count = max(df.count(), 1)
        _, quantiles = _estimate_skew(
            df,
            order_col,
            {},
            row_count,
            hot_rows=_BLOCKS_PER_HOT_KEY * row_count / (len(self.cuts) + 1),
        )
        return Blocks(order_col, self.hot, _select_boundaries(quantiles), row_count)

    def renamed(self, order_col: str) -> Blocks:
        """Return the same plan for another order column on the same scale."""
        return replace(self, order=order_col)

    def negated(self, order_col: str) -> Blocks:
        """Return the plan with its blocks reversed, for a column that holds the negated order values."""
        return replace(
            self, order=order_col, cuts=[-boundary for boundary in reversed(self.cuts)]
        )

    def repeated(self, copies: int) -> Blocks:
        """Return the same plan, sized for each row being replicated ``copies`` times."""
        return replace(self, total=self.total * copies)

    def splits(self, key: str) -> bool:
        """Return whether any value of the ``key`` column is hot."""
        return key in self.hot

    def is_hot(self, key: str) -> Column:
        """Return a predicate matching the rows whose ``key`` is hot."""
        return xxhash64(key).isin(list(self.hot.get(key, ())))

    def settle(self, df: DataFrame, key: str, *, apart: bool = False) -> DataFrame:
        """Materialize an expensive ``df`` if an ordered operation on ``key`` will read it twice.

        Args:
            apart: Write hot-key rows to separate files, distinguished by ``HOT_COL``. A filter on that column
                reads only the matching files, whereas ``is_hot`` requires a full scan.
        """
        if not self.splits(key):
            return df
        return (
            materialize(df.withColumn(HOT_COL, self.is_hot(key)), apart_by=HOT_COL)
            if apart
            else materialize(df)
        )

    def assign(self, df: DataFrame, key: str, lane: str | None = None) -> DataFrame:
        """Add ``BLOCK_COL``, which is non-decreasing in each key's sort order. Null order values come first.

        A heavily duplicated order value always falls on a boundary. ``lane``, a tie-breaking salt column with
        values below ``NUM_SALT_BUCKETS``, then distributes those rows across dedicated blocks.
        """
        if not self.splits(key):
            return df.withColumn(BLOCK_COL, lit(_WHOLE_KEY))
        position = col(self.order).cast("double")
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_position",
            outputCol="_range",
        )
        bucketed = bucketizer.transform(
            df.withColumn("_position", coalesce(position, lit(0.0)))
        )
        hot_block_id = _FIRST_BLOCK + col("_range").cast("int") * (NUM_SALT_BUCKETS + 1)
        if lane is not None:
            is_on_boundary = position.isin(
                [
                    boundary
                    for boundary in self.cuts
                    if abs(boundary) < _MAX_SAFE_INTEGER
                ]
            )
            hot_block_id += when(is_on_boundary, col(lane)).otherwise(NUM_SALT_BUCKETS)
        block_id = (
            when(~self.is_hot(key), _WHOLE_KEY)
            .when(position.isNull(), _SEED_BLOCK)
            .otherwise(hot_block_id)
        )
        return bucketed.withColumn(BLOCK_COL, block_id).drop("_position", "_range")

    def deal(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Repartition ``df`` by ``partition_cols`` if Spark's default shuffle could produce oversized tasks."""
        num_tasks = estimate_task_count(df.sparkSession, self.total)
        return df.repartition(num_tasks, *partition_cols) if num_tasks else df

    def cluster(self, df: DataFrame, key: str, copies: int = 1) -> DataFrame:
        """Repartition and sort ``df`` once, so later scans whose first key is ``key`` avoid a shuffle and sort faster.

        Args:
            copies: The row replication factor in those scans.
        """
        df, partition_cols = (
            (self.assign(df, key), [key, BLOCK_COL])
            if self.splits(key)
            else (df, [key])
        )
        return bounded_shuffle(
            df, self.total * copies, *partition_cols
        ).sortWithinPartitions(*partition_cols, self.order)

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Inner-join ``df`` to a lookup table with one row per key, salting the hot values of the first join key.

        Spark still broadcasts the lookup table if its measured size allows.
        """
        if not self.splits(join_keys[0]):
            return df.join(lookup_df, list(join_keys))
        num_salts = when(self.is_hot(join_keys[0]), len(self.cuts) + 1).otherwise(1)
        salted = df.withColumn("_salt", pmod(F.hash(self.order), num_salts))
        replicated = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*join_keys, "_salt"]).drop("_salt")


def _estimate_skew(
    df: DataFrame,
    order_col: str,
    thresholds: Mapping[str, float],
    row_count: int,
    hot_rows: float,
) -> tuple[dict[str, list[int]], list[float]]:
    """Estimate the hot keys (those over their column's row threshold) and block boundaries from a single sample.

    Blocks are sized for keys with ``hot_rows`` rows. Like Spark's own range partitioning, this collects a fixed
    number of order values per block.
    """
    keys = list(thresholds)
    block_count = math.ceil(_BLOCKS_PER_HOT_KEY * row_count / hot_rows)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)
    is_collected = rand(seed=1) < _POSITIONS_PER_BLOCK * block_count / (
        row_count * fraction
    )
    position = when(is_collected, col(order_col).cast("double"))

    # An extra constant key column yields the table-wide statistics in the same aggregation.
    hashes = [*[when(col(key).isNotNull(), xxhash64(key)) for key in keys], lit(0)]
    is_global = col("column") == len(keys)
    threshold = get(
        array(
            *[lit(float(max_rows)) for max_rows in (*thresholds.values(), row_count)]
        ),
        "column",
    )
    sample_stats = (
        df.select(order_col, *keys)
        .sample(fraction, seed=0)
        .withColumn("position", position)
        .select("position", posexplode(array(*hashes)).alias("column", "hash"))
        .filter(col("hash").isNotNull())
        .groupBy("column", "hash")
        .agg(
            count("*").alias("probes"),
            collect_list(when(is_global, col("position"))).alias("positions"),
        )
        .filter(is_global | (col("probes") > threshold * fraction))
    )
    hot_keys, positions = {}, []
    for row in sample_stats.collect():
        if row["column"] == len(keys):
            positions = sorted(row["positions"])
        else:
            hot_keys.setdefault(keys[row["column"]], []).append(row["hash"])
    step = max(math.ceil(len(positions) / block_count), 1)
    return hot_keys, positions[step::step]


def _select_boundaries(quantiles: Sequence[float], min_gap: float = 0.0) -> list[float]:
    """Select the finite quantiles that are more than ``min_gap`` apart. Always returns at least one boundary."""
    boundaries: list[float] = []
    for quantile in filter(math.isfinite, quantiles):
        if not boundaries or quantile - boundaries[-1] > min_gap:
            boundaries.append(quantile)
    return boundaries or [0.0]
