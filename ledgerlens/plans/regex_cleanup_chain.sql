-- Whole-word None/True/False lowered to JSON literals, then runs of single
-- quotes collapsed to one.
SELECT id_payload,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(data,
           '\bNone\b', 'null', 'g'), '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g'), '''{2,}', '''', 'g') AS cleaned
FROM quasi_json_payloads
