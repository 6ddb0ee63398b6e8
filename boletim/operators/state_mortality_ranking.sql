WITH s AS (
  SELECT *, CAST(round(CAST(CAST(CAST(obitosAcumulado AS DOUBLE) / nullif(CAST(populacaoTCU2019 AS DOUBLE), 0) * 100000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS mortalidade
  FROM (SELECT DISTINCT * FROM daily_panel WHERE codmun IS NULL AND coduf IS NOT NULL AND coduf <> 76 AND data = '2020-09-20')
), r AS (
  SELECT CAST(rank() OVER (ORDER BY mortalidade DESC) AS INTEGER) AS rank, *
  FROM s WHERE mortalidade IS NOT NULL
)
SELECT rank, coduf, estado, regiao, obitosAcumulado, populacaoTCU2019, mortalidade
FROM r WHERE rank <= 10
