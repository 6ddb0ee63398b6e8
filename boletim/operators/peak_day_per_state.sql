WITH daily AS (
  SELECT coduf, data, d, sum(casosNovos) AS casos_novos
  FROM (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d FROM (SELECT DISTINCT * FROM daily_panel WHERE codmun IS NULL AND coduf IS NOT NULL AND coduf <> 76))
  WHERE d IS NOT NULL
  GROUP BY coduf, data, d
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY coduf ORDER BY casos_novos DESC, d ASC) AS rn
  FROM daily WHERE casos_novos IS NOT NULL
)
SELECT coduf, data AS data_pico, CAST(casos_novos AS BIGINT) AS pico_casos
FROM ranked WHERE rn = 1
