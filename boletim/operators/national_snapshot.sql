SELECT regiao, data, semanaEpi, populacaoTCU2019, casosAcumulado, casosNovos,
       obitosAcumulado, obitosNovos, Recuperadosnovos, emAcompanhamentoNovos
FROM daily_panel
WHERE regiao = 'Brasil' AND data = '2020-09-20'
