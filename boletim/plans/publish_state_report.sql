SELECT regiao, estado,
       casosAcumulado AS casos_acumulados,
       obitosAcumulado AS obitos_acumulados,
       CAST(round(CAST(CAST(CAST(obitosAcumulado AS DOUBLE) / nullif(CAST(populacaoTCU2019 AS DOUBLE), 0) * 100000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS mortalidade,
       CAST(round(CAST(CAST(CAST(casosAcumulado AS DOUBLE) / nullif(CAST(populacaoTCU2019 AS DOUBLE), 0) * 100000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS incidencia,
       data AS atualizacao
FROM daily_panel
WHERE codmun IS NULL AND data = '2020-09-20'
ORDER BY regiao NULLS FIRST, estado NULLS FIRST
