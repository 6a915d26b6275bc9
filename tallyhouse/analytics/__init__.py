"""Provider aggregates, approximate statistics and ML models that help prioritize audits."""
