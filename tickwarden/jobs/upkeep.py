"""Log maintenance jobs: apply retention to the averages log and reshard the quote log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, concat, expr, lit, struct

from tickwarden.operators.alarms import filter_valid_averages
from tickwarden.operators.blocks import Blocks
from tickwarden.operators.components import connected_components
from tickwarden.operators.joins import lookup
from tickwarden.operators.ranges import with_prefix_sums
from tickwarden.operators.scan import previous, scan
from tickwarden.sources import schemas
from tickwarden.sources.folders import Folder
from tickwarden.sources.logs import FolderLog
from tickwarden.sources.scratch import materialize, scratch_scope


@scratch_scope()
def trim_averages(
    average_log: DataFrame, output: Folder, cutoff: datetime
) -> FolderLog:
    """Write the rows published at or after ``cutoff``, plus the older rows needed as alarm baselines.

    An older valid average is retained if the next valid average in its series is recent or does not exist.
    Replaying the trimmed log therefore raises the same recent alarms, and trimming is idempotent. The input is
    not modified.
    """
    output.claim(f"from {cutoff.timestamp()}")
    is_recent = col("published_at") >= lit(cutoff)
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    reversed_log = average_log.withColumns(
        {"countdown": bitwise_not("seq"), "recent": is_recent}
    )
    blocks = Blocks.plan(reversed_log, "countdown", ["entityname"])
    with_next = scan(
        filter_valid_averages(reversed_log),
        blocks,
        ["entityname", "windowtime"],
        {"next_recent": previous("recent")},
    )
    baselines = with_next.filter(
        ~is_recent & coalesce("next_recent", lit(True))
    ).select(*average_log.columns)
    trimmed_log = FolderLog(output, schemas.AVERAGE_LOG)
    trimmed_log.append_missing(
        average_log.filter(is_recent).unionByName(baselines).orderBy("seq"), ["seq"]
    )
    return trimmed_log


@scratch_scope()
def reshard_quotes(quotes: DataFrame, output: Folder, shards: int) -> FolderLog:
    """Write all quotes with a new ``shard`` from 0 to ``shards - 1``, keeping each key and entity in one shard.

    Quotes that share a key or an entity, directly or transitively, form a connected component. Components are
    sorted by descending size, and the cumulative row count is split into equal ranges, one per shard. Each
    component is assigned by its starting offset. A shard therefore exceeds the average shard size by less than its
    smallest component, and a component larger than that average gets its own shard.
    """
    if shards < 1:
        raise ValueError("a log needs at least one shard")
    num_quotes = quotes.count()
    output.claim(f"{num_quotes} quotes in {shards} shards")

    key_node = _node_id("key", col("record_key"))
    entity_node = _node_id("entity", col("entityname"))
    quotes_with_node = quotes.withColumn(
        "node", coalesce(entity_node, key_node, _node_id("quote", col("seq")))
    )
    edges = materialize(quotes_with_node.groupBy("node", key_node.alias("key")).count())
    nodes = edges.groupBy("node").agg(F.sum("count").alias("quotes"))
    node_roots = nodes.join(
        connected_components(edges.select("node", "key")), "node", "left"
    )
    node_roots = materialize(node_roots.withColumn("root", coalesce("root", "node")))

    component_sizes = materialize(
        node_roots.groupBy("root").agg(F.sum("quotes").alias("quotes"))
    )
    offsets = with_prefix_sums(
        component_sizes,
        struct((-col("quotes")).alias("size"), "root"),
        before=col("quotes"),
    )
    shard = expr(
        f"int(CAST(before AS decimal(19)) * {shards} div {max(num_quotes, 1)})"
    )
    component_shards = materialize(offsets.select("root", shard.alias("shard")))
    node_shards = materialize(
        lookup(node_roots, component_shards, ["root"], spread="node").select(
            "node", "shard"
        )
    )
    log = FolderLog(output, schemas.RAW_QUOTES)
    log.append_missing(
        lookup(
            quotes_with_node.drop("shard"), node_shards, ["node"], spread="seq"
        ).orderBy("seq"),
        ["seq"],
    )
    return log


def _node_id(kind: str, value: Column) -> Column:
    """A name that tells a key from an entity of the same spelling; null if ``value`` is."""
    return concat(lit(f"{kind} "), value.cast("string"))
