WITH rows AS (SELECT * FROM daily_panel WHERE regiao IS NOT NULL AND regiao <> 'regiao'),
k AS (
  SELECT coduf, codmun, data, count(*) AS linhas FROM rows GROUP BY coduf, codmun, data
), v AS (
  SELECT coduf, codmun, data, count(*) AS versoes
  FROM (SELECT DISTINCT * FROM rows) GROUP BY coduf, codmun, data
)
SELECT k.coduf, k.codmun, k.data, k.linhas, v.versoes, v.versoes > 1 AS conflito
FROM k JOIN v ON k.coduf IS NOT DISTINCT FROM v.coduf AND k.codmun IS NOT DISTINCT FROM v.codmun
             AND k.data IS NOT DISTINCT FROM v.data
WHERE k.linhas >= 2
