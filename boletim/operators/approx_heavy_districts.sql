WITH rows AS (SELECT DISTINCT * FROM daily_panel WHERE codmun IS NOT NULL AND municipio <> '' AND codRegiaoSaude IS NOT NULL),
t AS (
  SELECT codRegiaoSaude, coalesce(sum(CASE WHEN casosNovos > 0 THEN casosNovos END), 0) AS total
  FROM rows GROUP BY codRegiaoSaude
)
SELECT codRegiaoSaude, CAST(total AS DOUBLE) AS casos_aprox
FROM t WHERE total >= 0.01 * (SELECT sum(total) FROM t)
