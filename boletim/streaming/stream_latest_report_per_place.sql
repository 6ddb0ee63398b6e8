WITH t AS (
  SELECT partition, "offset", "timestamp", try(decode(value)) AS v
  FROM topic_messages WHERE topic = 'PanelDaily'
), o AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM t),
msgs AS (
  SELECT partition, "offset", "timestamp",
         CASE WHEN json_type(obj, '$."regiao"') = 'VARCHAR' THEN json_extract_string(obj, '$."regiao"') END AS regiao,
         CASE WHEN json_type(obj, '$."estado"') = 'VARCHAR' THEN json_extract_string(obj, '$."estado"') END AS estado,
         CASE WHEN json_type(obj, '$."municipio"') = 'VARCHAR' THEN json_extract_string(obj, '$."municipio"') END AS municipio,
         CASE WHEN json_type(obj, '$."coduf"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."coduf"') AS INTEGER) END AS coduf,
         CASE WHEN json_type(obj, '$."codmun"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."codmun"') AS INTEGER) END AS codmun,
         CASE WHEN json_type(obj, '$."codRegiaoSaude"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."codRegiaoSaude"') AS INTEGER) END AS codRegiaoSaude,
         CASE WHEN json_type(obj, '$."nomeRegiaoSaude"') = 'VARCHAR' THEN json_extract_string(obj, '$."nomeRegiaoSaude"') END AS nomeRegiaoSaude,
         CASE WHEN json_type(obj, '$."data"') = 'VARCHAR' THEN json_extract_string(obj, '$."data"') END AS data,
         CASE WHEN json_type(obj, '$."semanaEpi"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."semanaEpi"') AS INTEGER) END AS semanaEpi,
         CASE WHEN json_type(obj, '$."populacaoTCU2019"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."populacaoTCU2019"') AS INTEGER) END AS populacaoTCU2019,
         CASE WHEN json_type(obj, '$."casosAcumulado"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."casosAcumulado"') AS INTEGER) END AS casosAcumulado,
         CASE WHEN json_type(obj, '$."casosNovos"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."casosNovos"') AS INTEGER) END AS casosNovos,
         CASE WHEN json_type(obj, '$."obitosAcumulado"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."obitosAcumulado"') AS INTEGER) END AS obitosAcumulado,
         CASE WHEN json_type(obj, '$."obitosNovos"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."obitosNovos"') AS INTEGER) END AS obitosNovos,
         CASE WHEN json_type(obj, '$."Recuperadosnovos"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."Recuperadosnovos"') AS INTEGER) END AS Recuperadosnovos,
         CASE WHEN json_type(obj, '$."emAcompanhamentoNovos"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."emAcompanhamentoNovos"') AS INTEGER) END AS emAcompanhamentoNovos,
         CASE WHEN json_type(obj, '$."interior_metropolitana"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."interior_metropolitana"') AS INTEGER) END AS interior_metropolitana
  FROM o WHERE obj IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY coduf, codmun
                               ORDER BY data DESC, "timestamp" DESC, partition DESC, "offset" DESC) AS rn
  FROM msgs WHERE TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) IS NOT NULL
)
SELECT coduf, codmun, municipio, data, casosAcumulado, obitosAcumulado, "timestamp"
FROM ranked WHERE rn = 1
