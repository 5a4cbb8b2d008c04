WITH delivered AS (
    SELECT * REPLACE (if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp) AS vl_proficiencia_lp)
    FROM avaliacao_eventos
    WHERE ano IS NOT NULL AND id_aluno IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, id_aluno ORDER BY ts_evento DESC NULLS LAST, id_evento DESC, id_entrega DESC
    ) = 1
)
SELECT ano, id_aluno, id_evento, ts_evento, co_municipio, id_escola, in_presenca_lp, vl_proficiencia_lp FROM delivered
