SELECT data, casosAcumulado, casosNovos, obitosAcumulado, obitosNovos, Recuperadosnovos,
       CAST(round(CAST(CAST(CAST(casosAcumulado AS DOUBLE) / nullif(CAST(populacaoTCU2019 AS DOUBLE), 0) * 100000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS incidencia,
       CAST(round(CAST(CAST(CAST(obitosAcumulado AS DOUBLE) / nullif(CAST(casosAcumulado AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS letalidade,
       CAST(round(CAST(CAST(CAST(obitosAcumulado AS DOUBLE) / nullif(CAST(populacaoTCU2019 AS DOUBLE), 0) * 100000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS mortalidade
FROM (SELECT DISTINCT * FROM daily_panel WHERE regiao = 'Brasil')
