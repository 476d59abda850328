-- Open leads with a phone number and a manager or owner.
SELECT DISTINCT lead_id, company_name, phone_number, contact
FROM leads
WHERE contact IN ('manager', 'owner') AND phone_number IS NOT NULL AND sale IS NULL
