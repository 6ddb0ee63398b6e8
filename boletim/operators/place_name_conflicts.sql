WITH c AS (
  SELECT codmun, count(DISTINCT municipio) AS grafias, count(DISTINCT coduf) AS ufs, count(*) AS linhas
  FROM daily_panel WHERE codmun IS NOT NULL AND municipio <> ''
  GROUP BY codmun
)
SELECT * FROM c WHERE grafias > 1 OR ufs > 1
