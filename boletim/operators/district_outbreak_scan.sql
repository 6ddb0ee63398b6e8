WITH places AS (
  SELECT codRegiaoSaude AS r, codmun, greatest(coalesce(max(casosNovos), 0), 0) AS n,
         TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d
  FROM daily_panel WHERE codmun IS NOT NULL AND codRegiaoSaude IS NOT NULL GROUP BY ALL
), daily AS (
  SELECT r, d, sum(n) AS n FROM places WHERE d IS NOT NULL GROUP BY r, d
), calendar AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily
), grid AS (
  SELECT a.r, c.d, coalesce(x.n, 0) AS n
  FROM (SELECT DISTINCT r FROM daily) a CROSS JOIN calendar c LEFT JOIN daily x ON x.r = a.r AND x.d = c.d
), shared AS (
  SELECT *, sum(n) OVER (PARTITION BY d) AS nation FROM grid
), running AS (
  SELECT *, sum(n) OVER (PARTITION BY r ORDER BY d) AS upto, sum(n) OVER (PARTITION BY r) AS total,
         sum(nation) OVER (PARTITION BY r ORDER BY d) AS nation_upto, sum(nation) OVER (PARTITION BY r) AS nation_total
  FROM shared
), windows AS (
  SELECT a.r, a.d AS inicio, b.d AS fim, a.total, a.nation_total,
         b.upto - a.upto + a.n AS c, b.nation_upto - a.nation_upto + a.nation AS s
  FROM running a JOIN running b ON a.r = b.r AND a.d <= b.d
), expected AS (
  SELECT *, total * s / nation_total AS e FROM windows WHERE c * nation_total > total * s
), scored AS (
  SELECT *, c * ln(c / e) + CASE WHEN c = total THEN 0 ELSE (total - c) * ln((total - c) / (total - e)) END AS llr
  FROM expected
)
SELECT r AS codRegiaoSaude, inicio, fim, CAST(c AS BIGINT) AS casos, e AS esperado, llr
FROM scored QUALIFY row_number() OVER (PARTITION BY r ORDER BY llr DESC, inicio, fim) = 1
