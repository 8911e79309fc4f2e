"""SQL statements of what some jobs compute, for checking them with another engine
over the same stored tables (registered as views under their table names)."""

from __future__ import annotations

REGISTRY_CHAMPION_SQL = """
SELECT e.model_type, e.version_id, e.promoted_at, v.model_path
FROM (SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY promoted_at DESC, event_id DESC) AS rn
      FROM champion_events) e
LEFT JOIN model_versions v ON v.version_id = e.version_id
WHERE e.rn = 1
"""

CHAMPION_HISTORY_SQL = """
SELECT event_id, model_type, version_id, from_ts, to_ts,
       (epoch_us(to_ts) - epoch_us(from_ts)) / 1e6 AS seconds
FROM (SELECT event_id, model_type, version_id, promoted_at AS from_ts,
             lead(promoted_at) OVER (PARTITION BY model_type ORDER BY promoted_at, event_id) AS to_ts
      FROM champion_events)
"""

IMPORTANCE_TOPK_SQL = """
SELECT version_id, rank, feature, weight, abs(weight) AS abs_weight FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY version_id ORDER BY abs(weight) DESC, feature ASC) AS INTEGER) AS rank
  FROM model_weights WHERE kind IN ('coefficient', 'importance'))
WHERE rank <= 10
"""

HEURISTIC_SCORE_SQL = """
SELECT request_id, score, score > 0.7 AS is_anomaly,
       [{'metric': 'cpu_usage_percent', 'score': round(score * 0.8, 3)},
        {'metric': 'memory_usage_percent', 'score': round(score * 0.6, 3)},
        {'metric': 'network_bytes_sent', 'score': round(score * 0.4, 3)}] AS factors
FROM (SELECT request_id,
             least(1.0, (0.1 + abs(hour(requested_at AT TIME ZONE 'UTC') - 14) / 24 * 0.3)
                   * CASE sensitivity WHEN 'low' THEN 0.5 WHEN 'medium' THEN 1.0 WHEN 'high' THEN 2.0 ELSE 1.0 END)
             AS score
      FROM api_requests WHERE endpoint = 'detect_anomaly')
"""

REGISTRY_METRICS_SQL = """
SELECT version_id, model_type, metadata['algorithm'] AS algorithm,
       TRY_CAST(TRY_CAST(metadata['feature_count'] AS DOUBLE) AS INTEGER) AS feature_count,
       TRY_CAST(TRY_CAST(metadata['train_samples'] AS DOUBLE) AS BIGINT) AS train_samples,
       TRY_CAST(metadata['test_mae'] AS DOUBLE) AS test_mae,
       TRY_CAST(metadata['test_rmse'] AS DOUBLE) AS test_rmse,
       TRY_CAST(metadata['test_r2'] AS DOUBLE) AS test_r2,
       TRY_CAST(metadata['contamination'] AS DOUBLE) AS contamination
FROM model_versions
"""

REGISTRY_RETENTION_SQL = """
WITH champ AS (
  SELECT model_type, version_id FROM (
    SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY promoted_at DESC, event_id DESC) AS rn
    FROM champion_events) WHERE rn = 1)
SELECT v.version_id, v.model_type, v.created_at,
       CASE WHEN row_number() OVER (PARTITION BY v.model_type
                 ORDER BY (v.version_id = c.version_id) IS TRUE DESC, v.created_at DESC, v.version_id DESC) <= 5
            THEN 'keep' ELSE 'delete' END AS action
FROM model_versions v LEFT JOIN champ c ON c.model_type = v.model_type
"""

PREDICTION_TREND_SQL = """
SELECT forecast_id, agent_id, trend,
       CASE WHEN trend IS NULL THEN NULL WHEN trend > 0.1 THEN 'up' WHEN trend < -0.1 THEN 'down' ELSE 'flat' END AS label
FROM (SELECT forecast_id, agent_id,
             predicted_cpu - lag(predicted_cpu) OVER (PARTITION BY agent_id ORDER BY served_at, forecast_id) AS trend
      FROM forecast_log WHERE predicted_cpu IS NOT NULL)
"""

DUPLICATE_COUNT_SQL = """
SELECT n_rows, n_distinct, n_rows - n_distinct AS n_duplicates, n_conflicting
FROM (SELECT count(*) AS n_rows FROM metric_samples),
     (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT * FROM metric_samples)),
     (SELECT coalesce(sum(k - 1), 0) AS n_conflicting FROM (
        SELECT count(*) AS k FROM (SELECT DISTINCT * FROM metric_samples)
        WHERE agent_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY agent_id, timestamp))
"""

ORACLE_SQL = {
    "registry_champion": REGISTRY_CHAMPION_SQL,
    "champion_history": CHAMPION_HISTORY_SQL,
    "importance_topk": IMPORTANCE_TOPK_SQL,
    "registry_metrics": REGISTRY_METRICS_SQL,
    "registry_retention": REGISTRY_RETENTION_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
}
