-- Every column but the load stamp, which differs from run to run.
WITH summary AS (
    SELECT co_municipio, avg(if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp)) AS mean,
           count(id_aluno) AS students
    FROM ts_aluno WHERE in_presenca_lp = 1 GROUP BY ALL
)
SELECT m.*, mean AS proficiencia_media_alunos, students AS qtd_alunos_avaliados
FROM ts_municipio m LEFT JOIN summary USING (co_municipio)
