WITH gold AS (
    SELECT * REPLACE (if(isnan(proficiencia_media), NULL, proficiencia_media) AS proficiencia_media)
    FROM indicador_historico
)
SELECT (row_number() OVER (
           ORDER BY id_municipio, nome_municipio, sigla_uf, qtd_alunos_avaliados, proficiencia_media,
                    status_alfabetizacao, ano
       ))::INTEGER AS position, *
FROM gold QUALIFY position <= 5
