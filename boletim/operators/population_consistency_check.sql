WITH p AS (
  SELECT coduf, codmun,
         count(*) AS linhas,
         count(CASE WHEN populacaoTCU2019 IS NULL THEN 1 END) AS nulos,
         count(CASE WHEN populacaoTCU2019 = 0 THEN 1 END) AS zeros,
         count(DISTINCT populacaoTCU2019) AS valores,
         min(populacaoTCU2019) AS minimo,
         max(populacaoTCU2019) AS maximo
  FROM daily_panel WHERE regiao IS NOT NULL AND regiao <> 'regiao'
  GROUP BY coduf, codmun
)
SELECT * FROM p WHERE nulos > 0 OR zeros > 0 OR valores > 1
