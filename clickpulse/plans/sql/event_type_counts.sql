-- Enriched events per exact event type.
SELECT event_type, count(*) AS count FROM {{event_enrichment}} e GROUP BY event_type
