SELECT co_municipio AS id_municipio, ano, count(*) AS enrolled,
       count(*) FILTER (in_presenca_lp = 1) AS present,
       count(*) FILTER (in_presenca_lp = 0) AS absent,
       count(*) FILTER (in_presenca_lp IS NULL OR in_presenca_lp NOT IN (0, 1)) AS unknown_flag,
       count(*) FILTER (in_presenca_lp = 1 AND coalesce(isnan(vl_proficiencia_lp), true)) AS present_unscored,
       100 * present / enrolled AS attendance_rate
FROM ts_aluno WHERE co_municipio IS NOT NULL AND ano IS NOT NULL GROUP BY co_municipio, ano
