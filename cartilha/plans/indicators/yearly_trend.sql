WITH summary AS (
    SELECT co_municipio, ano,
           round_even(avg(vl_proficiencia_lp) FILTER (NOT isnan(vl_proficiencia_lp)) * 100, 0) AS hundredths
    FROM ts_aluno WHERE in_presenca_lp = 1 AND co_municipio IS NOT NULL AND ano IS NOT NULL GROUP BY ALL
)
SELECT ano, count(*) AS gold_rows, round_even(sum(hundredths) / count(hundredths), 0) / 100 AS proficiencia_media
FROM summary LEFT JOIN ts_municipio USING (co_municipio) GROUP BY ano
