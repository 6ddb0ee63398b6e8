WITH s AS (
  SELECT *, datediff('day', DATE '2020-09-20', d) AS x
  FROM (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d FROM (SELECT DISTINCT * FROM daily_panel WHERE codmun IS NULL AND coduf IS NOT NULL AND coduf <> 76))
  WHERE d IS NOT NULL
), w AS (SELECT * FROM s WHERE x BETWEEN -13 AND 0), g AS (
  SELECT coduf,
         CAST(count(CASE WHEN casosAcumulado > 0 THEN 1 END) AS INTEGER) AS pontos,
         regr_slope(CASE WHEN casosAcumulado > 0 THEN ln(casosAcumulado) END,
                    CASE WHEN casosAcumulado > 0 THEN CAST(x AS DOUBLE) END) AS slope
  FROM w GROUP BY coduf
)
SELECT coduf, pontos,
       CASE WHEN pontos >= 2 THEN slope END AS slope,
       CASE WHEN pontos >= 7 AND slope > 0 THEN ln(2) / slope END AS dias_duplicacao
FROM g
