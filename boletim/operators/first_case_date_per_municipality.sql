WITH m AS (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN data END AS DATE) AS d FROM daily_panel WHERE codmun IS NOT NULL AND municipio <> '')
SELECT codmun,
       strftime(min(d), '%Y-%m-%d') AS primeira_linha,
       strftime(min(CASE WHEN casosAcumulado > 0 THEN d END), '%Y-%m-%d') AS primeiro_caso,
       strftime(min(CASE WHEN obitosAcumulado > 0 THEN d END), '%Y-%m-%d') AS primeiro_obito
FROM m WHERE d IS NOT NULL
GROUP BY codmun
