WITH classed AS (
    SELECT *, CASE WHEN in_presenca_lp IS DISTINCT FROM 1 THEN 'not_present'
                   WHEN co_municipio IS NULL THEN 'null_code'
                   WHEN co_municipio IN (SELECT co_municipio FROM ts_municipio) THEN 'reached_gold'
                   ELSE 'unknown_code' END AS fate
    FROM ts_aluno
)
SELECT ano, count(*) AS bronze_rows,
       count(*) FILTER (fate = 'not_present') AS not_present,
       count(*) FILTER (fate = 'null_code') AS null_code,
       count(*) FILTER (fate = 'unknown_code') AS unknown_code,
       count(*) FILTER (fate = 'reached_gold') AS reached_gold,
       count(id_aluno) FILTER (fate = 'reached_gold') AS counted,
       count(if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp)) FILTER (fate = 'reached_gold') AS averaged
FROM classed GROUP BY ano
