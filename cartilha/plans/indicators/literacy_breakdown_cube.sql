WITH register AS (
    SELECT * FROM ts_municipio QUALIFY row_number() OVER (PARTITION BY co_municipio ORDER BY src_order) = 1
)
SELECT ano, grouping(no_regiao, tp_dependencia, tp_localizacao)::INTEGER AS totals_mask,
       no_regiao, tp_dependencia, tp_localizacao,
       count(*) AS scored, count(*) FILTER (vl_proficiencia_lp >= 743) AS literate,
       100 * literate / scored AS literacy_rate, avg(vl_proficiencia_lp) AS mean_score
FROM ts_aluno LEFT JOIN register USING (co_municipio) LEFT JOIN ts_estado USING (sg_uf)
WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp) AND ano IS NOT NULL
GROUP BY ano, CUBE (no_regiao, tp_dependencia, tp_localizacao)
