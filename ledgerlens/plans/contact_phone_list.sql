-- Sorted distinct usable numbers per client from the main phone and the array.
WITH c AS (
    SELECT client_id,
           list_concat([telefone], list_transform(
               list_filter(COALESCE(telefones, []), lambda x: x.ddd IS NOT NULL AND x.numero IS NOT NULL),
               lambda x: x.ddd || x.numero)) AS cands
    FROM client_contacts
),
d AS (
    SELECT client_id, list_transform(cands, lambda x: regexp_replace(x, '[^0-9]', '', 'g')) AS digits FROM c
),
s AS (
    SELECT client_id, list_transform(digits, lambda x:
        CASE WHEN length(x) IN (12, 13) AND starts_with(x, '55') THEN substr(x, 3) ELSE x END) AS local FROM d
),
n AS (
    SELECT client_id, list_transform(local, lambda x:
        CASE WHEN length(x) = 10 AND substr(x, 3, 1) IN ('6', '7', '8', '9')
             THEN substr(x, 1, 2) || '9' || substr(x, 3) ELSE x END) AS fixed FROM s
)
SELECT client_id,
       list_sort(list_distinct(list_filter(fixed, lambda x: length(x) IN (10, 11)))) AS telefones
FROM n
