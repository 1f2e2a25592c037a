-- In-store deals at two named suppliers.
SELECT deal_id, supplier, stage, contact_name FROM deals
WHERE supplier IN ('Kestrel Park', 'Harbour Yard') AND lower(trim(stage)) = 'in store'
