SELECT co_municipio AS id_municipio, ano, count(if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp)) AS scored,
       count(*) FILTER (if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp) >= 743) AS literate,
       100 * literate / nullif(scored, 0) AS taxa_alfabetizacao
FROM ts_aluno WHERE in_presenca_lp = 1 AND co_municipio IS NOT NULL AND ano IS NOT NULL GROUP BY co_municipio, ano
