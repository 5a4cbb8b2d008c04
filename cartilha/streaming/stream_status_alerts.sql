WITH running AS (
    SELECT id_entrega, co_municipio AS id_municipio, ano, count(*) OVER so_far AS scored,
           sum(vl_proficiencia_lp) OVER so_far / scored AS running_mean
    FROM avaliacao_eventos
    WHERE in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp) AND co_municipio IS NOT NULL AND ano IS NOT NULL
    WINDOW so_far AS (PARTITION BY co_municipio, ano ORDER BY id_entrega)
)
SELECT *, CASE WHEN running_mean >= 743 THEN 'reached' ELSE 'fell' END AS direction FROM running
QUALIFY (running_mean >= 743) <> (lag(running_mean) OVER (PARTITION BY id_municipio, ano ORDER BY id_entrega) >= 743)
