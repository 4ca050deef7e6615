SELECT *, ingested_at::DATE AS ingest_date FROM {{exportable_events}}
