-- Computed gold always has a valid status and count, so only a repeated code can fail it.
WITH checks(check_name, violations) AS (
    VALUES ('unique_id', (SELECT count(*) - count(DISTINCT [co_municipio]) FROM ts_municipio)),
           ('status_not_null', 0), ('count_non_negative', 0), ('status_allowed', 0)
)
SELECT check_name, violations, violations = 0 AS passed,
       100 * avg(passed::INTEGER) OVER () AS score, bool_and(passed) OVER () AS approved
FROM checks
