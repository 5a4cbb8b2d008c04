WITH cells AS (
    SELECT nu_carga, column_name, if(isnan(value), NULL, value) AS value
    FROM (SELECT nu_carga, COLUMNS(* EXCLUDE (nu_carga, bronze_ts))::DOUBLE FROM ts_aluno)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE nu_carga)))
)
SELECT nu_carga, column_name, count(*) AS row_count, count(*) - count(value) AS missing,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY ALL
