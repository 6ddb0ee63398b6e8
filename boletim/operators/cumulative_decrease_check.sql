WITH rows AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d FROM (SELECT DISTINCT * FROM daily_panel WHERE regiao IS NOT NULL AND regiao <> 'regiao')
), single AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY coduf, codmun, d) AS versions FROM rows WHERE d IS NOT NULL
  ) WHERE versions = 1
), chained AS (
  SELECT *,
         lag(data) OVER (PARTITION BY coduf, codmun ORDER BY d) AS prev_data,
         lag(casosAcumulado) OVER (PARTITION BY coduf, codmun ORDER BY d) AS prev_casosAcumulado,
         lag(obitosAcumulado) OVER (PARTITION BY coduf, codmun ORDER BY d) AS prev_obitosAcumulado
  FROM single
), drops AS (
  SELECT coduf, codmun, data, prev_data,
         CAST(coalesce(greatest(CAST(prev_casosAcumulado AS BIGINT) - casosAcumulado, 0), 0) AS BIGINT)
           AS queda_casos,
         CAST(coalesce(greatest(CAST(prev_obitosAcumulado AS BIGINT) - obitosAcumulado, 0), 0) AS BIGINT)
           AS queda_obitos
  FROM chained WHERE prev_data IS NOT NULL
)
SELECT * FROM drops WHERE queda_casos > 0 OR queda_obitos > 0
