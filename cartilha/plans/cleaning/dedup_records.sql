WITH students AS (
    SELECT * EXCLUDE bronze_ts REPLACE (if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp) AS vl_proficiencia_lp)
    FROM ts_aluno
)
SELECT *, count(*) OVER (PARTITION BY ano, id_aluno) AS versions FROM students
WHERE ano IS NOT NULL AND id_aluno IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ano, id_aluno
    ORDER BY nu_carga DESC, co_municipio, id_escola, tp_dependencia, tp_localizacao, in_presenca_lp, vl_proficiencia_lp
) = 1
UNION ALL
SELECT *, 1 FROM students WHERE ano IS NULL OR id_aluno IS NULL
