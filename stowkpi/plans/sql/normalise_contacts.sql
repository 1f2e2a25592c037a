-- Matching keys of each deal.
WITH n AS (SELECT *, trim(CASE WHEN contains(contact_name, ',') THEN trim(split_part(contact_name, ',', 2)) || ' ' ||
                                  trim(split_part(contact_name, ',', 1)) ELSE contact_name END) AS fullname FROM deals)
SELECT deal_id, nullif(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g'), ''),
  CASE WHEN starts_with(listing_id, 'LST-') THEN substr(listing_id, 5) ELSE listing_id END,
  CASE WHEN contains(email, '@') THEN lower(trim(email)) END,
  CASE WHEN contact_name IS NULL THEN NULL ELSE nullif(split_part(fullname, ' ', 1), '') END,
  coalesce(list_filter([lower(trim(fullname)), lower(trim(string_split(fullname, ' ')[-1])), lower(trim(split_part(fullname, ' ', 1)))],
                       lambda v: v IS NOT NULL AND length(v) >= 3), [])
FROM n
