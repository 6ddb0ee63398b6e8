WITH daily AS (
  SELECT coduf, data, d, sum(casosNovos) AS casos_novos
  FROM (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d FROM (SELECT DISTINCT * FROM daily_panel WHERE codmun IS NULL AND coduf IS NOT NULL AND coduf <> 76))
  WHERE d IS NOT NULL
  GROUP BY coduf, data, d
)
SELECT coduf, data, CAST(casos_novos AS BIGINT) AS casos_novos,
       avg(casos_novos) OVER (PARTITION BY coduf ORDER BY d
                              RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS media_7d
FROM daily
