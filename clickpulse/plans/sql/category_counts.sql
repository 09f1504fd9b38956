-- Enriched events per category.
SELECT category, count(*) AS count FROM {{event_enrichment}} e GROUP BY category
