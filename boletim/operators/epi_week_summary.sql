WITH s AS (
  SELECT *, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start
  FROM (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d FROM (SELECT DISTINCT * FROM daily_panel WHERE codmun IS NULL AND coduf IS NOT NULL AND coduf <> 76))
  WHERE d IS NOT NULL
), last AS (
  SELECT coduf, week_start, max(d) AS last_d FROM s GROUP BY coduf, week_start
)
SELECT s.coduf, s.week_start,
       CAST(sum(casosNovos) AS BIGINT) AS casos_novos,
       CAST(sum(obitosNovos) AS BIGINT) AS obitos_novos,
       CAST(count(DISTINCT d) AS INTEGER) AS dias,
       max(CASE WHEN d = last.last_d THEN casosAcumulado END) AS casos_acumulado
FROM s JOIN last ON s.coduf = last.coduf AND s.week_start = last.week_start
GROUP BY s.coduf, s.week_start
