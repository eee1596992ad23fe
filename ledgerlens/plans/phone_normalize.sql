-- Main phone with old ten-digit mobiles (third character 6-9) given the 9.
SELECT client_id,
       CASE WHEN length(telefone) = 10 AND substr(telefone, 3, 1) IN ('6', '7', '8', '9')
            THEN substr(telefone, 1, 2) || '9' || substr(telefone, 3) ELSE telefone END AS telefone
FROM client_contacts
