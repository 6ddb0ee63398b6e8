WITH cleaned AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS l
  FROM panel_lines
), split AS (
  SELECT file_name, line_no, line, l, string_split(l, ';') AS f FROM cleaned
), decoded AS (
  SELECT file_name, line_no,
    CASE WHEN f[1] = '\N' THEN NULL ELSE f[1] END AS regiao,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(f[4], '^[+-]?[0-9]+') AS INTEGER) END AS coduf,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(f[5], '^[+-]?[0-9]+') AS INTEGER) END AS codmun,
    CASE WHEN f[8] = '\N' THEN NULL ELSE f[8] END AS data,
    CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(f[11], '^[+-]?[0-9]+') AS INTEGER) END AS casosAcumulado,
    CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(f[13], '^[+-]?[0-9]+') AS INTEGER) END AS obitosAcumulado
  FROM split
), dated AS (
  SELECT *, regexp_extract(regexp_replace(file_name, '\.csv$', ''), '[^_]*$') AS release FROM decoded
  WHERE regiao IS NOT NULL AND regiao <> 'regiao' AND TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) IS NOT NULL
), winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY coduf, codmun, data
                                 ORDER BY release DESC, file_name DESC, line_no DESC) AS rn
    FROM dated
  ) WHERE rn = 1
), t AS (
  SELECT partition, "offset", "timestamp", try(decode(value)) AS v
  FROM topic_messages WHERE topic = 'PanelDaily'
), o AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS obj FROM t),
msgs AS (
  SELECT partition, "offset", "timestamp",
         CASE WHEN json_type(obj, '$."regiao"') = 'VARCHAR' THEN json_extract_string(obj, '$."regiao"') END AS regiao,
         CASE WHEN json_type(obj, '$."coduf"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."coduf"') AS INTEGER) END AS coduf,
         CASE WHEN json_type(obj, '$."codmun"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."codmun"') AS INTEGER) END AS codmun,
         CASE WHEN json_type(obj, '$."data"') = 'VARCHAR' THEN json_extract_string(obj, '$."data"') END AS data,
         CASE WHEN json_type(obj, '$."casosAcumulado"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."casosAcumulado"') AS INTEGER) END AS casosAcumulado,
         CASE WHEN json_type(obj, '$."obitosAcumulado"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$."obitosAcumulado"') AS INTEGER) END AS obitosAcumulado
  FROM o WHERE obj IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY coduf, codmun, data
                               ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
  FROM msgs
), valid AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d FROM (
    SELECT coduf, codmun, data, 1 AS s, max(casosAcumulado) AS c, max(obitosAcumulado) AS o FROM daily_panel
    WHERE regiao IS NOT NULL AND regiao <> 'regiao' GROUP BY coduf, codmun, data
    UNION ALL SELECT coduf, codmun, data, 2, casosAcumulado, obitosAcumulado FROM winners
    UNION ALL SELECT coduf, codmun, data, 3, casosAcumulado, obitosAcumulado FROM ranked WHERE rn = 1)
), merged AS (
  SELECT coduf, codmun, data, bool_or(s = 1) AS na_tabela, bool_or(s = 2) AS nos_extratos, bool_or(s = 3) AS no_topico,
         max(c) FILTER (s = 1) AS casos_tabela, max(c) FILTER (s = 2) AS casos_extratos, max(c) FILTER (s = 3) AS casos_topico,
         max(o) FILTER (s = 1) AS obitos_tabela, max(o) FILTER (s = 2) AS obitos_extratos, max(o) FILTER (s = 3) AS obitos_topico
  FROM valid WHERE d IS NOT NULL GROUP BY coduf, codmun, data
)
SELECT * FROM merged
WHERE NOT (na_tabela AND nos_extratos AND no_topico)
   OR casos_tabela IS DISTINCT FROM casos_extratos OR casos_tabela IS DISTINCT FROM casos_topico
   OR obitos_tabela IS DISTINCT FROM obitos_extratos OR obitos_tabela IS DISTINCT FROM obitos_topico
