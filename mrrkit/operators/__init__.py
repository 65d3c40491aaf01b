"""DataFrame-to-DataFrame models: staging, enrichment, star schema, reports,
checks, analytics, estimates and predictive models."""
