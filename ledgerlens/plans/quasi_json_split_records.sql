-- Pieces of the data text split on every '}, {', with their positions.
SELECT id_payload, CAST(pos - 1 AS INTEGER) AS pos, piece
FROM (
    SELECT id_payload, unnest(string_split(data, '}, {')) AS piece,
           unnest(generate_series(1, len(string_split(data, '}, {')))) AS pos
    FROM quasi_json_payloads
    WHERE data IS NOT NULL
)
