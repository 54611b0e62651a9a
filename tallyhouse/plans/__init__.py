"""Daily pipelines that orchestrate each department's ingestion steps and derived table refreshes."""
