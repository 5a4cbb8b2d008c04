SELECT id_aluno, ano, co_municipio, vl_proficiencia_lp,
       rank() OVER (PARTITION BY ano, co_municipio ORDER BY vl_proficiencia_lp DESC) AS municipal_rank,
       100 * (rank() OVER (PARTITION BY ano ORDER BY vl_proficiencia_lp) - 1) / count(*) OVER (PARTITION BY ano)
           AS national_percentile
FROM ts_aluno WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp) AND co_municipio IS NOT NULL AND ano IS NOT NULL
