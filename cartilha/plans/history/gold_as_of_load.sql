WITH present AS (
    SELECT * FROM ts_aluno WHERE in_presenca_lp = 1 AND co_municipio IS NOT NULL AND ano IS NOT NULL
), standing AS (
    SELECT co_municipio AS id_municipio, ano, loads.nu_carga, count(id_aluno) AS qtd_alunos_avaliados,
           avg(if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp)) AS mean_score,
           CASE WHEN mean_score >= 743 THEN 'Meta Atingida (≥ 743 pts)'
                WHEN mean_score < 743 THEN 'Atenção (< 743 pts)'
                ELSE 'Sem Dados' END AS status_alfabetizacao
    FROM (SELECT DISTINCT co_municipio, ano, nu_carga FROM present) loads JOIN present USING (co_municipio, ano)
    WHERE present.nu_carga <= loads.nu_carga GROUP BY co_municipio, ano, loads.nu_carga
)
SELECT *, coalesce(status_alfabetizacao <> lag(status_alfabetizacao) OVER earlier, false) AS status_changed
FROM standing WINDOW earlier AS (PARTITION BY id_municipio, ano ORDER BY nu_carga)
