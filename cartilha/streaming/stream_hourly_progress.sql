WITH register AS (
    SELECT * FROM ts_municipio QUALIFY row_number() OVER (PARTITION BY co_municipio ORDER BY src_order) = 1
)
SELECT date_trunc('hour', ts_evento) AS hour_start, sg_uf AS sigla_uf, count(*) AS deliveries,
       count(*) FILTER (in_presenca_lp = 1) AS present,
       avg(vl_proficiencia_lp) FILTER (in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp)) AS mean_score,
       count(*) FILTER (ts_chegada > ts_evento + INTERVAL 1 HOUR) AS late
FROM avaliacao_eventos LEFT JOIN register USING (co_municipio) WHERE ts_evento IS NOT NULL GROUP BY ALL
