WITH rows AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d FROM daily_panel WHERE regiao IS NOT NULL AND regiao <> 'regiao'
), dated AS (SELECT * FROM rows WHERE d IS NOT NULL), days AS (SELECT DISTINCT coduf, codmun, d FROM dated),
span AS (SELECT coduf, codmun, min(d) AS lo, max(d) AS hi FROM days GROUP BY coduf, codmun),
cal AS (
  SELECT coduf, codmun, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
  FROM span
)
SELECT cal.coduf, cal.codmun, cal.day AS data_faltante
FROM cal
WHERE NOT EXISTS (
  SELECT 1 FROM days
  WHERE days.coduf IS NOT DISTINCT FROM cal.coduf
    AND days.codmun IS NOT DISTINCT FROM cal.codmun
    AND days.d = cal.day)
