"""Feed history across deliveries: change feeds, point-in-time snapshots and drift."""
