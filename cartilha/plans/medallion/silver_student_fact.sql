WITH loaded AS (
    SELECT * FROM (
        SELECT * REPLACE (if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp) AS vl_proficiencia_lp)
        FROM ts_aluno
    )
    WHERE ano IS NOT NULL AND id_aluno IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, id_aluno
        ORDER BY nu_carga DESC, co_municipio, id_escola, tp_dependencia, tp_localizacao, in_presenca_lp,
                 vl_proficiencia_lp
    ) = 1
), register AS (
    SELECT * FROM ts_municipio QUALIFY row_number() OVER (PARTITION BY co_municipio ORDER BY src_order) = 1
), targets AS (
    SELECT id_municipio AS co_municipio, ano, max(if(isnan(meta), NULL, meta)) AS meta
    FROM metas_municipios GROUP BY ALL
)
SELECT ano, id_aluno, co_municipio AS id_municipio, no_municipio AS nome_municipio, sg_uf AS sigla_uf, no_regiao,
       id_escola, vl_proficiencia_lp, vl_proficiencia_lp >= 743 AS literate, meta
FROM loaded JOIN register USING (co_municipio)
LEFT JOIN ts_estado USING (sg_uf) LEFT JOIN targets USING (co_municipio, ano)
WHERE in_presenca_lp = 1 AND vl_proficiencia_lp BETWEEN 0 AND 1000
