"""CSV ingestion: parse valid lines, quarantine invalid ones and upsert the latest record versions."""
