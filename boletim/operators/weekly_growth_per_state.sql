WITH s AS (
  SELECT *, datediff('day', DATE '2020-09-20', d) AS x
  FROM (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d FROM (SELECT DISTINCT * FROM daily_panel WHERE codmun IS NULL AND coduf IS NOT NULL AND coduf <> 76))
  WHERE d IS NOT NULL
), w AS (SELECT * FROM s WHERE x BETWEEN -13 AND 0), g AS (
  SELECT coduf,
         CAST(coalesce(sum(CASE WHEN x >= -6 THEN casosNovos END), 0) AS BIGINT) AS semana_atual,
         CAST(coalesce(sum(CASE WHEN x < -6 THEN casosNovos END), 0) AS BIGINT) AS semana_anterior
  FROM w GROUP BY coduf
)
SELECT coduf, semana_atual, semana_anterior,
       CAST(round(CAST(CAST(CAST(semana_atual - semana_anterior AS DOUBLE) / nullif(CAST(semana_anterior AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS variacao
FROM g
