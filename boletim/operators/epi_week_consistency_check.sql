WITH rows AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d FROM (SELECT DISTINCT * FROM daily_panel WHERE semanaEpi IS NOT NULL)
), w AS (
  SELECT *, CAST(d - CAST(dayofweek(d) AS INTEGER) + 3 AS DATE) AS wednesday
  FROM rows WHERE d IS NOT NULL
), e AS (
  SELECT *, CAST((dayofyear(wednesday) - 1) // 7 + 1 AS INTEGER) AS semana_esperada FROM w
)
SELECT coduf, codmun, data, semanaEpi, semana_esperada
FROM e WHERE semanaEpi <> semana_esperada
