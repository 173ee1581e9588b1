-- ERROR logs by service and message, with every word that holds a digit as <*>.
WITH errors AS (
  SELECT service, event_time, list_filter(string_split_regex(coalesce(message, ''), '[ \t\n\r]+'), lambda w: w <> '') AS words
  FROM processed_events WHERE event_type = 'app_log' AND log_level = 'ERROR'
)
SELECT service, coalesce(array_to_string(list_transform(words, lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '<*>' ELSE w END), ' '), '') AS template,
  count(*) AS errors, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM errors GROUP BY ALL
