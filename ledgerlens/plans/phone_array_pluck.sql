-- Parallel arrays of area codes and numbers from the phone struct array.
SELECT client_id,
       list_transform(telefones, lambda x: x.ddd) AS telefone_ddd,
       list_transform(telefones, lambda x: x.numero) AS telefone_numero
FROM client_contacts
