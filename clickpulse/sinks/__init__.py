"""Writers: lake, reports, topic messages, event store and metric rows."""
