SELECT * EXCLUDE bronze_ts FROM ts_aluno
WHERE id_aluno IS NOT NULL AND ano IS NOT NULL AND co_municipio IS NOT NULL AND NOT isnan(vl_proficiencia_lp)
