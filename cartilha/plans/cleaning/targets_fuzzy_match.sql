WITH typed AS (
    SELECT nome_municipio, sigla_uf, count(*) AS target_rows,
           nullif(trim(regexp_replace(lower(strip_accents(nome_municipio)), '[^a-z0-9]+', ' ', 'g')), '') AS name,
           nullif(trim(regexp_replace(lower(strip_accents(sigla_uf)), '[^a-z0-9]+', ' ', 'g')), '') AS state
    FROM metas_municipios WHERE id_municipio IS NULL GROUP BY nome_municipio, sigla_uf
), known AS (
    SELECT co_municipio,
           nullif(trim(regexp_replace(lower(strip_accents(no_municipio)), '[^a-z0-9]+', ' ', 'g')), '') AS name,
           nullif(trim(regexp_replace(lower(strip_accents(sg_uf)), '[^a-z0-9]+', ' ', 'g')), '') AS state
    FROM ts_municipio WHERE co_municipio IS NOT NULL
), closest AS (
    SELECT nome_municipio, sigla_uf, co_municipio, levenshtein(typed.name, known.name)::INTEGER AS distance
    FROM typed LEFT JOIN known ON typed.state = known.state AND levenshtein(typed.name, known.name) <= 2
    WHERE nome_municipio IS NOT NULL AND sigla_uf IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY nome_municipio, sigla_uf ORDER BY distance) = 1
)
SELECT nome_municipio, sigla_uf, distance, count(DISTINCT co_municipio) AS candidates, min(co_municipio) AS id_municipio
FROM closest WHERE distance IS DISTINCT FROM 0 GROUP BY ALL
