-- Every ordered pair of companies that share a contact.
-- uses: company_contacts
SELECT DISTINCT a.cnpj_basico AS one, b.cnpj_basico AS other
FROM company_contacts a JOIN company_contacts b USING (contact)
WHERE one <> other
