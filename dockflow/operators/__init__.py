"""DataFrame -> DataFrame operators: cleansing, upserts, surrogate keys,
type-2 dimensions, order lifecycle, anomaly rules, KPIs and reports."""
