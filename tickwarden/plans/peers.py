"""Peer analysis queries that compare price moves and alarms across entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwarden.analytics import leaders, neighbours, peers
from tickwarden.plans.definitions import LISTINGS_CTE, RETURNS_CTE
from tickwarden.sources.tables import Tables


def peer_divergence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute returns at least 1% from their peer group's median, which excludes group-wide moves."""
    tables = Tables(spark, data_dir)
    return peers.find_divergences(tables.raw_quotes, tables.watchlist)


PEER_DIVERGENCE_ALARMS_SQL = f"""
WITH {RETURNS_CTE}, {LISTINGS_CTE}
SELECT entityname, window_start, peer_group, count(*) OVER cohort AS peers, log_return AS own_return,
       median(log_return) OVER cohort AS peer_return
FROM returns JOIN listings USING (entityname) WHERE peer_group IS NOT NULL
WINDOW cohort AS (PARTITION BY peer_group, window_start)
QUALIFY peers >= 3 AND abs(own_return - peer_return) >= 0.01"""


def peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations to identify peers whose alarms reflect the same event."""
    tables = Tables(spark, data_dir)
    return peers.compute_correlations(tables.raw_quotes, tables.watchlist)


PEER_CORRELATION_SQL = f"""
WITH {RETURNS_CTE}, {LISTINGS_CTE},
moves AS (SELECT * FROM returns JOIN listings USING (entityname) WHERE abs(log_return) <= 0.02)
SELECT a.entityname AS entity_a, b.entityname AS entity_b, peer_group, count(*) AS shared_windows,
       corr(a.log_return, b.log_return) AS correlation
FROM moves a JOIN moves b USING (peer_group, window_start) WHERE a.entityname < b.entityname
GROUP BY ALL
HAVING count(*) >= 20 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of correlated peers so their alarms can be grouped."""
    tables = Tables(spark, data_dir)
    return peers.find_correlated_groups(tables.raw_quotes, tables.watchlist)


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE
close_pairs AS (SELECT entity_a, entity_b FROM ({PEER_CORRELATION_SQL}) WHERE correlation >= 0.5),
links AS (SELECT * FROM close_pairs UNION ALL SELECT entity_b, entity_a FROM close_pairs),
reach(entityname, member) AS (
    SELECT * FROM links UNION SELECT entityname, entity_b FROM reach JOIN links ON entity_a = member)
SELECT entityname, min(member) AS group_name, count(*) AS group_size FROM reach GROUP BY entityname"""


def alarm_leader_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for entities whose five-minute alarms are followed by peer alarms within two minutes."""
    tables = Tables(spark, data_dir)
    return leaders.rank_leaders(tables.average_log, tables.rules, tables.watchlist)


def similar_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest peers by finding up to five nearest neighbours per entity based on price moves."""
    return neighbours.find_nearest_entities(Tables(spark, data_dir).raw_quotes)
