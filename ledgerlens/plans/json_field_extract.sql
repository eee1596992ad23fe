-- Top-level members of the JSON body as text (null when absent or unparseable).
WITH v AS (
    SELECT id_payload, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM quasi_json_payloads
)
SELECT id_payload,
       CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.field1') END AS field1,
       CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.field2') END AS field2,
       CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.field3') END AS field3
FROM v
