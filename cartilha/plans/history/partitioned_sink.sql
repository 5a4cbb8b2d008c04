SELECT ano, count(*) AS row_count, count(*) FILTER (in_presenca_lp = 1) AS present,
       avg(vl_proficiencia_lp) FILTER (isfinite(vl_proficiencia_lp)) AS mean_score
FROM ts_aluno WHERE ano IS NULL OR ano < (SELECT max(ano) FROM ts_aluno) OR in_presenca_lp = 1 GROUP BY ano
