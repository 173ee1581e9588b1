-- Message bodies delivered more than once, with copies and distinct message ids.
SELECT data, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT message_id) AS BIGINT) AS distinct_ids
FROM bus_messages
GROUP BY data
HAVING count(*) > 1
