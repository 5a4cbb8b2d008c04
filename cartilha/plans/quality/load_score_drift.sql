WITH states AS (
    SELECT co_municipio, first(sg_uf ORDER BY src_order) AS sigla_uf FROM ts_municipio GROUP BY ALL
), scores AS (
    SELECT nu_carga, sigla_uf, vl_proficiencia_lp AS score FROM ts_aluno LEFT JOIN states USING (co_municipio)
    WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp)
), compared AS (
    SELECT loads.nu_carga, loads.sigla_uf, score, (scores.nu_carga = loads.nu_carga)::INT AS own
    FROM (SELECT DISTINCT nu_carga, sigla_uf FROM scores) AS loads
    JOIN scores ON scores.sigla_uf IS NOT DISTINCT FROM loads.sigla_uf AND scores.nu_carga <= loads.nu_carga
), shares AS (
    SELECT nu_carga, sigla_uf, (sum(own) OVER whole)::BIGINT AS scored, (sum(1 - own) OVER whole)::BIGINT AS earlier,
           sum(own) OVER so_far AS own_so_far, sum(1 - own) OVER so_far AS earlier_so_far
    FROM compared
    WINDOW whole AS (PARTITION BY nu_carga, sigla_uf), so_far AS (PARTITION BY nu_carga, sigla_uf ORDER BY score)
), distances AS (
    SELECT nu_carga, sigla_uf, scored, earlier,
           max(abs(own_so_far / scored - earlier_so_far / nullif(earlier, 0))) AS distance
    FROM shares GROUP BY ALL
)
SELECT *, distance > 0.1 + 1.36 * sqrt(1 / scored + 1 / nullif(earlier, 0)) AS drifted FROM distances
