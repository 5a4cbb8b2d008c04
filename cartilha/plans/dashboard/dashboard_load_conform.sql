WITH numbers AS (
    SELECT src_order, municipio,
           TRY_CAST(regexp_extract(trim(COLUMNS(['qtd_alunos_avaliados', 'proficiencia_media']), ' '),
                                   '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
    FROM indicador_externo
)
SELECT src_order, row_number() OVER (ORDER BY src_order) - 1 AS id_municipio, municipio AS nome_municipio,
       'BR' AS sigla_uf, qtd_alunos_avaliados, proficiencia_media,
       round_even(proficiencia_media, 0) / 10 AS taxa_alfabetizacao,
       'Não informado' AS status_alfabetizacao, 'Não informado' AS vulnerabilidade_social
FROM numbers
