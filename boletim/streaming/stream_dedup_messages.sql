WITH r AS (SELECT DISTINCT topic, partition, "offset", "timestamp", value FROM topic_messages)
SELECT topic, decode(value, 'replace') AS value, min("timestamp") AS primeiro, count(*) AS copias
FROM r
GROUP BY topic, value
