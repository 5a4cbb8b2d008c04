WITH register AS (
    SELECT * FROM ts_municipio QUALIFY row_number() OVER (PARTITION BY co_municipio ORDER BY src_order) = 1
), schools AS (
    SELECT ano, sg_uf AS sigla_uf, co_municipio AS id_municipio, id_escola, count(*) AS scored,
           count(*) FILTER (vl_proficiencia_lp < 743) AS not_literate, avg(vl_proficiencia_lp) AS mean_score
    FROM ts_aluno JOIN register USING (co_municipio)
    WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp)
      AND ano IS NOT NULL AND id_escola IS NOT NULL AND sg_uf IS NOT NULL
    GROUP BY ALL
)
SELECT ano, sigla_uf,
       (row_number() OVER (
           PARTITION BY ano, sigla_uf ORDER BY not_literate DESC, mean_score, id_municipio, id_escola
       ))::INTEGER AS position,
       id_municipio, id_escola, scored, not_literate, mean_score
FROM schools WHERE mean_score < 743 QUALIFY position <= 20
