WITH register AS (
    SELECT * FROM ts_municipio QUALIFY row_number() OVER (PARTITION BY co_municipio ORDER BY src_order) = 1
), counts AS (
    SELECT sg_uf AS sigla_uf, ano, count(*) AS scored, count(*) FILTER (vl_proficiencia_lp >= 743) AS literate
    FROM ts_aluno JOIN register USING (co_municipio)
    WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp) AND ano IS NOT NULL AND sg_uf IS NOT NULL GROUP BY ALL
), targets AS (
    SELECT sigla_uf, ano, max(if(isnan(meta), NULL, meta)) AS meta FROM metas_ufs GROUP BY ALL
)
SELECT counts.*, 100 * literate / scored AS literacy_rate, meta, literacy_rate - meta AS gap, gap >= 0 AS target_met
FROM counts LEFT JOIN targets USING (sigla_uf, ano)
