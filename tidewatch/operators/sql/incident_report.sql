-- Anomalies of an entity that follow each other within five minutes, as one incident.
WITH instants AS (
    SELECT DISTINCT event_type, entity_id, "timestamp" FROM anomalies
), marked AS (
    SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > INTERVAL 5 MINUTE, true) AS begins
    FROM instants WINDOW w AS (PARTITION BY event_type, entity_id ORDER BY "timestamp")
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY event_type, entity_id ORDER BY "timestamp") AS incident FROM marked
)
SELECT a.event_type, a.entity_id, min(a."timestamp") AS started_at, max(a."timestamp") AS ended_at,
       count(*) AS anomalies, count(DISTINCT anomaly_type) AS anomaly_types,
       CASE max(CASE severity WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 END)
            WHEN 4 THEN 'CRITICAL' WHEN 3 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' WHEN 1 THEN 'LOW' END AS peak_severity
FROM anomalies a JOIN numbered n
  ON a.event_type = n.event_type AND a.entity_id = n.entity_id AND a."timestamp" = n."timestamp"
GROUP BY a.event_type, a.entity_id, incident
