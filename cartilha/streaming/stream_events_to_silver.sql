WITH register AS (
    SELECT * FROM ts_municipio QUALIFY row_number() OVER (PARTITION BY co_municipio ORDER BY src_order) = 1
), firsts AS (
    SELECT * REPLACE (if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp) AS vl_proficiencia_lp)
    FROM avaliacao_eventos
    QUALIFY row_number() OVER (PARTITION BY id_evento ORDER BY id_entrega) = 1
)
SELECT id_evento, id_entrega, id_aluno, ano, co_municipio, sg_uf AS sigla_uf, vl_proficiencia_lp,
       CASE WHEN id_aluno IS NULL OR ano IS NULL OR co_municipio IS NULL THEN 'missing_key'
            WHEN src_order IS NULL THEN 'unknown_code'
            WHEN in_presenca_lp IS DISTINCT FROM 1 THEN 'not_present'
            WHEN vl_proficiencia_lp IS NULL OR vl_proficiencia_lp NOT BETWEEN 0 AND 1000 THEN 'bad_score'
            ELSE 'accepted' END AS outcome,
       'STREAMING' AS tipo_ingestao
FROM firsts LEFT JOIN register USING (co_municipio)
