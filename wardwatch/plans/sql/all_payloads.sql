-- What a full load leaves in the collection, apart from ids and vectors.
SELECT * FROM stored_payloads
