SELECT id_aluno, ano, co_municipio, if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp) AS vl_proficiencia_lp,
       CASE WHEN if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp) >= 743 THEN 'Alfabetizado (Metas Saeb)'
            ELSE 'Atenção / Abaixo da Meta' END AS status
FROM ts_aluno WHERE in_presenca_lp = 1
