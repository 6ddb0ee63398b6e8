WITH latest AS (
  SELECT strftime(max(TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE)), '%Y-%m-%d') AS report_date
  FROM daily_panel
)
SELECT regiao, estado,
       casosAcumulado AS casos_acumulados,
       obitosAcumulado AS obitos_acumulados,
       CAST(round(CAST(CAST(CAST(obitosAcumulado AS DOUBLE) / nullif(CAST(populacaoTCU2019 AS DOUBLE), 0) * 100000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS mortalidade,
       CAST(round(CAST(CAST(CAST(casosAcumulado AS DOUBLE) / nullif(CAST(populacaoTCU2019 AS DOUBLE), 0) * 100000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS incidencia,
       data AS atualizacao
FROM daily_panel JOIN latest ON daily_panel.data = latest.report_date
WHERE codmun IS NULL
ORDER BY regiao NULLS FIRST, estado NULLS FIRST
