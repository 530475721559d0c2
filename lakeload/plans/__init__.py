"""End-to-end jobs: ETL variants, staging audits and trip reports."""
