WITH t AS (
  SELECT DISTINCT partition, "offset", "timestamp", try(decode(value)) AS v
  FROM topic_messages WHERE topic = 'PanelDaily'
), o AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM t), m AS (
  SELECT partition, "offset", CASE WHEN json_type(obj, '$."coduf"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."coduf"') AS INTEGER) END AS coduf, CASE WHEN json_type(obj, '$."codmun"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."codmun"') AS INTEGER) END AS codmun,
         CASE WHEN json_type(obj, '$."data"') = 'VARCHAR' THEN json_extract_string(obj, '$."data"') END AS data, "timestamp"
  FROM o WHERE obj IS NOT NULL
), d AS (
  SELECT *, CAST(floor((epoch_us("timestamp") - (epoch_us(CAST(TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS TIMESTAMP)) + 86400000000))
                       / 3600000000) AS BIGINT) AS atraso_horas
  FROM m WHERE TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) IS NOT NULL
)
SELECT partition, "offset", coduf, codmun, data, "timestamp", atraso_horas FROM d WHERE atraso_horas > 48
