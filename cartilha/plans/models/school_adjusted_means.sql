WITH results AS (
    SELECT *, avg(vl_proficiencia_lp) OVER (PARTITION BY ano) AS year_mean FROM ts_aluno
    WHERE in_presenca_lp = 1 AND vl_proficiencia_lp BETWEEN 0 AND 1000
      AND co_municipio IS NOT NULL AND ano IS NOT NULL AND id_escola IS NOT NULL
), schools AS (
    SELECT ano, co_municipio AS id_municipio, id_escola, year_mean, count(*) AS scored,
           avg(vl_proficiencia_lp) AS raw_mean, 10 * count(*) / (count(*) + 10) AS weight
    FROM results GROUP BY ALL
), effects AS (
    SELECT *, sum(weight * (raw_mean - year_mean)) OVER municipality / (sum(weight) OVER municipality + 10) AS effect
    FROM schools WINDOW municipality AS (PARTITION BY ano, id_municipio)
)
SELECT ano, id_municipio, id_escola, scored, raw_mean,
       year_mean + effect + scored * (raw_mean - year_mean - effect) / (scored + 10) AS adjusted_mean
FROM effects
