"""Data quality audits for source events, their denormalized dimension attributes, and refresh outputs."""
