WITH latest AS (SELECT strftime(max(TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE)), '%Y-%m-%d') AS report_date FROM daily_panel)
SELECT latest.report_date, Recuperadosnovos AS casos_recuperados,
       emAcompanhamentoNovos AS em_acompanhamento,
       casosAcumulado AS casos_acumulados,
       casosNovos AS casos_novos,
       CAST(round(CAST(CAST(CAST(casosAcumulado AS DOUBLE) / nullif(CAST(populacaoTCU2019 AS DOUBLE), 0) * 100000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS incidencia,
       obitosAcumulado AS obitos_acumulados,
       obitosNovos AS obitos_novos,
       CAST(round(CAST(CAST(CAST(obitosAcumulado AS DOUBLE) / nullif(CAST(casosAcumulado AS DOUBLE), 0) * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS letalidade,
       CAST(round(CAST(CAST(CAST(obitosAcumulado AS DOUBLE) / nullif(CAST(populacaoTCU2019 AS DOUBLE), 0) * 100000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS mortalidade
FROM daily_panel JOIN latest ON daily_panel.data = latest.report_date
WHERE regiao = 'Brasil'
