WITH t AS (
  SELECT partition, "offset", "timestamp", try(decode(value)) AS v
  FROM topic_messages WHERE topic = 'Deaths_Total'
), o AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM t), cards AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS dia, "timestamp", partition, "offset",
         CASE WHEN json_type(obj, '$."Obitos Acumulados"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."Obitos Acumulados"') AS INTEGER) END AS obitos_acumulados,
         CASE WHEN json_type(obj, '$."Obitos Novos"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."Obitos Novos"') AS INTEGER) END AS obitos_novos,
         CASE WHEN json_type(obj, '$."Letalidade"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$."Letalidade"') AS DOUBLE) END AS letalidade,
         CASE WHEN json_type(obj, '$."Mortalidade"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(obj, '$."Mortalidade"') AS DOUBLE) END AS mortalidade
  FROM o WHERE obj IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dia ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
  FROM cards
)
SELECT dia, "timestamp", obitos_acumulados, obitos_novos, letalidade, mortalidade
FROM ranked WHERE rn = 1
