-- KPIs over the whole event store.
SELECT * FROM {{store_kpis}} k
