WITH markers AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])
), stripped AS (
    SELECT src_order, trim(COLUMNS(* EXCLUDE src_order), ' ' || chr(9) || chr(160)) FROM aluno_texto
), cleaned AS (
    SELECT src_order,
           CASE WHEN id_aluno NOT IN (FROM markers) THEN id_aluno END AS id_aluno,
           CASE WHEN ano NOT IN (FROM markers) THEN ano END AS ano,
           CASE WHEN co_municipio NOT IN (FROM markers) THEN co_municipio END AS co_municipio,
           CASE WHEN no_municipio NOT IN (FROM markers) THEN no_municipio END AS no_municipio,
           CASE WHEN sg_uf NOT IN (FROM markers) THEN sg_uf END AS sg_uf,
           CASE WHEN in_presenca_lp NOT IN (FROM markers) THEN in_presenca_lp END AS in_presenca_lp,
           CASE WHEN vl_proficiencia_lp NOT IN (FROM markers) THEN vl_proficiencia_lp END AS vl_proficiencia_lp
    FROM stripped
), typed AS (
    SELECT src_order,
           TRY_CAST(regexp_extract(id_aluno, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS id_aluno,
           TRY_CAST(regexp_extract(ano, '^([+-]?[0-9]+)(\.0)?$', 1) AS INTEGER) AS ano,
           TRY_CAST(regexp_extract(co_municipio, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS co_municipio,
           regexp_replace(nfc_normalize(no_municipio), '[ \t\x{A0}]+', ' ', 'g') AS no_municipio,
           upper(sg_uf) AS sg_uf,
           TRY_CAST(regexp_extract(in_presenca_lp, '^([+-]?[0-9]+)(\.0)?$', 1) AS INTEGER) AS in_presenca_lp,
           TRY_CAST(regexp_extract(replace(vl_proficiencia_lp, ',', '.'),
                                   '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE) AS score
    FROM cleaned
)
SELECT t.* EXCLUDE score, CASE WHEN isfinite(score) THEN score END AS vl_proficiencia_lp,
       (list_count([c.id_aluno, c.ano, c.co_municipio, c.in_presenca_lp, c.vl_proficiencia_lp])
        - list_count([t.id_aluno, t.ano, t.co_municipio, t.in_presenca_lp, CASE WHEN isfinite(score) THEN 1 END])
       )::INTEGER AS bad_fields
FROM typed t JOIN cleaned c USING (src_order)
