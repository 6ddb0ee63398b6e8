SELECT regiao, data,
       count(DISTINCT coduf) AS estados,
       CAST(sum(populacaoTCU2019) AS BIGINT) AS populacao,
       CAST(sum(casosAcumulado) AS BIGINT) AS casos_acumulado,
       CAST(sum(obitosAcumulado) AS BIGINT) AS obitos_acumulado,
       CAST(round(CAST(CAST(CAST(sum(casosAcumulado) AS DOUBLE) / nullif(CAST(sum(populacaoTCU2019) AS DOUBLE), 0) * 100000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS incidencia,
       CAST(round(CAST(CAST(CAST(sum(obitosAcumulado) AS DOUBLE) / nullif(CAST(sum(populacaoTCU2019) AS DOUBLE), 0) * 100000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS mortalidade
FROM (SELECT DISTINCT * FROM daily_panel WHERE codmun IS NULL AND coduf IS NOT NULL AND coduf <> 76 AND regiao IS NOT NULL AND regiao <> 'regiao')
GROUP BY regiao, data
