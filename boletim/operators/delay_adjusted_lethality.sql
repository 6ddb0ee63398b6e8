WITH daily AS (
  SELECT coduf, d, coalesce(sum(casosNovos), 0) AS c, coalesce(sum(obitosNovos), 0) AS o
  FROM (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d
        FROM (SELECT DISTINCT * FROM daily_panel WHERE codmun IS NULL AND coduf IS NOT NULL AND coduf <> 76))
  WHERE d IS NOT NULL GROUP BY coduf, d
), spans AS (SELECT coduf, min(d) AS first, max(d) AS last FROM daily GROUP BY coduf),
days AS (SELECT coduf, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS t FROM spans),
weekly AS (
  SELECT x.coduf, x.t, x.first,
         CAST(sum(coalesce(y.c, 0)) AS HUGEINT) AS c, CAST(sum(coalesce(y.o, 0)) AS HUGEINT) AS o
  FROM days x LEFT JOIN daily y ON x.coduf = y.coduf AND y.d BETWEEN x.t - 6 AND x.t
  GROUP BY x.coduf, x.t, x.first
), sums AS (
  SELECT a.coduf, CAST(k AS INTEGER) AS atraso, count(*) AS n, sum(b.c) AS sc, sum(a.o) AS so, sum(a.c) AS agora,
         sum(b.c * b.c) AS scc, sum(a.o * a.o) AS soo, sum(b.c * a.o) AS sco
  FROM weekly a, range(0, 43) r(k), weekly b
  WHERE a.t >= a.first + 48 AND b.coduf = a.coduf AND b.t = a.t - CAST(k AS INTEGER)
  GROUP BY a.coduf, k
), scored AS (
  SELECT *, CAST(n * sco - sc * so AS DOUBLE)
            / (sqrt(CAST(n * scc - sc * sc AS DOUBLE)) * sqrt(CAST(n * soo - so * so AS DOUBLE))) AS r
  FROM sums WHERE n * scc > sc * sc AND n * soo > so * so
)
SELECT coduf, atraso, r AS correlacao,
       CASE WHEN agora > 0 THEN 100.0::DOUBLE * CAST(so AS DOUBLE) / CAST(agora AS DOUBLE) END AS letalidade,
       CASE WHEN sc > 0 THEN 100.0::DOUBLE * CAST(so AS DOUBLE) / CAST(sc AS DOUBLE) END AS letalidade_ajustada
FROM (SELECT *, row_number() OVER (PARTITION BY coduf ORDER BY r DESC, atraso) AS rn FROM scored) WHERE rn = 1
