WITH limits(table_name, column_name, high, required) AS (
    VALUES ('ts_aluno', 'vl_proficiencia_lp', 1000, false),
           ('ts_aluno', 'in_presenca_lp', 1, true),
           ('ts_municipio', 'vl_media_lp', 1000, false),
           ('ts_municipio', 'pc_aluno_alfabetizado', 100, false),
           ('metas_municipios', 'meta', 100, false),
           ('indicador_historico', 'proficiencia_media', 1000, false),
           ('indicador_historico', 'qtd_alunos_avaliados', NULL, true)
), cells(found_in, value) AS (
    SELECT 'vl_proficiencia_lp', vl_proficiencia_lp FROM ts_aluno
    UNION ALL SELECT 'in_presenca_lp', in_presenca_lp FROM ts_aluno
    UNION ALL SELECT 'vl_media_lp', vl_media_lp FROM ts_municipio
    UNION ALL SELECT 'pc_aluno_alfabetizado', pc_aluno_alfabetizado FROM ts_municipio
    UNION ALL SELECT 'meta', meta FROM metas_municipios
    UNION ALL SELECT 'proficiencia_media', proficiencia_media FROM indicador_historico
    UNION ALL SELECT 'qtd_alunos_avaliados', qtd_alunos_avaliados FROM indicador_historico
)
SELECT table_name, column_name,
       count(found_in) FILTER (value IS NULL OR isnan(value)) AS missing,
       count(*) FILTER (value < 0) AS too_low,
       count(*) FILTER (value > high AND NOT isnan(value)) AS too_high,
       too_low + too_high + CASE WHEN required THEN missing ELSE 0 END AS violations,
       violations = 0 AS passed
FROM limits LEFT JOIN cells ON found_in = column_name GROUP BY table_name, column_name, required
