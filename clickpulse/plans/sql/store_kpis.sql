-- Total events, purchases and purchase revenue of the event store.
SELECT count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue
FROM stored_events
