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
)
SELECT nome_municipio, sigla_uf, target_rows, count(DISTINCT co_municipio) AS candidates,
       CASE WHEN candidates = 1 THEN min(co_municipio) END AS id_municipio
FROM typed LEFT JOIN known USING (name, state) GROUP BY nome_municipio, sigla_uf, target_rows
