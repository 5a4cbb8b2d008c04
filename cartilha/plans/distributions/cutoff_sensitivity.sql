WITH municipalities AS (
    SELECT ano, co_municipio, cutoff::INTEGER AS cutoff, count(*) AS scored,
           count(*) FILTER (vl_proficiencia_lp >= cutoff) AS reaching, avg(vl_proficiencia_lp) AS mean
    FROM (SELECT *, unnest(generate_series(693, 793)) AS cutoff FROM ts_aluno)
    WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp) AND co_municipio IS NOT NULL AND ano IS NOT NULL
    GROUP BY ALL
)
SELECT ano, cutoff, sum(reaching)::BIGINT AS literate, 100 * literate / sum(scored) AS literacy_rate,
       count(*) FILTER (mean >= cutoff) AS municipalities_met
FROM municipalities GROUP BY ano, cutoff
