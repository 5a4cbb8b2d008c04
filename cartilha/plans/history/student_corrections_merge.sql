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
), delivered AS (
    SELECT * REPLACE (if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp) AS vl_proficiencia_lp)
    FROM avaliacao_eventos
    WHERE ano IS NOT NULL AND id_aluno IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, id_aluno ORDER BY ts_evento DESC NULLS LAST, id_evento DESC, id_entrega DESC
    ) = 1
)
SELECT ano, id_aluno, co_municipio, id_escola, in_presenca_lp, vl_proficiencia_lp, 'kept' AS merge_action
FROM loaded ANTI JOIN delivered USING (ano, id_aluno)
UNION ALL
SELECT ano, id_aluno, d.co_municipio, d.id_escola, d.in_presenca_lp, d.vl_proficiencia_lp,
       CASE WHEN nu_carga IS NULL THEN 'inserted' ELSE 'updated' END
FROM delivered d LEFT JOIN loaded USING (ano, id_aluno)
