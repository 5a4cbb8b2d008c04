WITH markers AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])
), codes AS (
    SELECT src_order, co_municipio AS raw_code, trim(raw_code, ' ' || chr(9) || chr(160)) AS code,
           TRY_CAST(regexp_extract(code, '^0*([1-9][0-9]{6})(\.0)?$', 1) AS BIGINT) AS id_municipio
    FROM aluno_texto
)
SELECT src_order, raw_code, id_municipio,
       CASE WHEN code IS NULL OR code IN (FROM markers) THEN 'missing'
            WHEN id_municipio IS NULL THEN 'malformed'
            WHEN id_municipio IN (SELECT co_municipio FROM ts_municipio) THEN 'known'
            ELSE 'unknown' END AS key_status
FROM codes
