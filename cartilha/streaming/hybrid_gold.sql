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
), summary AS (
    SELECT co_municipio, ano, count(*) AS students, count(id_entrega) AS from_stream, avg(vl_proficiencia_lp) AS mean
    FROM (FROM delivered UNION ALL BY NAME FROM loaded ANTI JOIN delivered USING (ano, id_aluno))
    WHERE in_presenca_lp = 1 AND co_municipio IS NOT NULL GROUP BY ALL
)
SELECT co_municipio AS id_municipio, ano, students AS qtd_alunos_avaliados, from_stream,
       if(isnan(mean), NULL, round_even(mean * 100, 0) / 100) AS proficiencia_media,
       CASE WHEN mean >= 743 AND NOT isnan(mean) THEN 'Meta Atingida (≥ 743 pts)'
            WHEN mean < 743 THEN 'Atenção (< 743 pts)'
            ELSE 'Sem Dados' END AS status_alfabetizacao
FROM summary
