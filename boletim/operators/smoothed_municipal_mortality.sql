WITH places AS (
  SELECT coduf, codmun, greatest(max(obitosAcumulado), 0) AS o, max(populacaoTCU2019) AS p
  FROM daily_panel
  WHERE coduf IS NOT NULL AND codmun IS NOT NULL AND data = '2020-09-20'
  GROUP BY coduf, codmun
  HAVING max(obitosAcumulado) IS NOT NULL AND max(populacaoTCU2019) > 0
), states AS (
  SELECT coduf, sum(o) / sum(p) AS m, sum(p) AS people, count(*) AS n FROM places GROUP BY coduf
), spread AS (
  SELECT coduf, any_value(m) AS m,
         greatest(sum(p * (o / p - m) ** 2) / any_value(people) - any_value(m * n / people), 0) AS a
  FROM places JOIN states USING (coduf) GROUP BY coduf
), weighted AS (
  SELECT *, CASE WHEN m = 0 THEN 0 ELSE a / (a + m / p) END AS w FROM places JOIN spread USING (coduf)
)
SELECT coduf, codmun, CAST(o AS INTEGER) AS obitos, p AS populacao,
       CAST(round(CAST(CAST(o / p * 100000 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS mortalidade,
       100000 * (w * o / p + (1 - w) * m) AS mortalidade_suavizada
FROM weighted
