SELECT regiao, estado, data, semanaEpi, populacaoTCU2019, casosAcumulado, casosNovos,
       obitosAcumulado, obitosNovos
FROM daily_panel
WHERE codmun IS NULL AND data = '2020-09-20'
ORDER BY regiao NULLS FIRST, estado NULLS FIRST
