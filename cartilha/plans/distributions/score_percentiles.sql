SELECT ano, co_municipio AS id_municipio, count(*) AS scored,
       quantile_cont(vl_proficiencia_lp, 0.1) AS p10,
       quantile_cont(vl_proficiencia_lp, 0.25) AS p25,
       quantile_cont(vl_proficiencia_lp, 0.5) AS p50,
       quantile_cont(vl_proficiencia_lp, 0.75) AS p75,
       quantile_cont(vl_proficiencia_lp, 0.9) AS p90
FROM ts_aluno WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp) AND co_municipio IS NOT NULL AND ano IS NOT NULL
GROUP BY ano, ROLLUP (co_municipio)
