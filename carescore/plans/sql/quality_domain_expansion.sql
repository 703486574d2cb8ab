-- Full domain names for the short codes; NULL for NULL or unknown codes.
SELECT d.npi, d.providerid, d.measures, d.avgmeasurescore, l.domain
FROM quality_domain_details AS d
LEFT JOIN quality_domains AS l ON l.shortformdomain = d.domain
