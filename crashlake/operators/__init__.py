"""DataFrame-to-DataFrame operators: normalisation, validation, star schema,
summaries, dashboard analytics and audits."""
