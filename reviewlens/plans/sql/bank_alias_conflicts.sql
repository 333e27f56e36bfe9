-- Alias keys with candidates for several banks, and the winner.
WITH banks AS (
    SELECT bank_id, regexp_replace(bank_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS name, regexp_replace(app_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS app FROM bank_directory),
candidates AS (
    SELECT name AS alias, bank_id, 1 AS kind FROM banks
    UNION ALL
    SELECT app, bank_id, 1 FROM banks WHERE app IS NOT NULL AND app <> '' AND app <> name
    UNION ALL
    SELECT DISTINCT a.alias, b.bank_id, 2 FROM bank_aliases a JOIN banks b ON a.bank_name = b.name),
alias_map AS (
    SELECT alias, arg_max(bank_id, kind * 1000000000000 + bank_id)::BIGINT AS bank_id
    FROM candidates GROUP BY alias)
SELECT c.alias, list_sort(list(DISTINCT c.bank_id::BIGINT)) AS candidates, m.bank_id AS chosen
FROM candidates c JOIN alias_map m ON c.alias = m.alias
GROUP BY c.alias, m.bank_id
HAVING count(DISTINCT c.bank_id) >= 2
