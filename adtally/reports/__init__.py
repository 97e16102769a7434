"""Dashboard reports: overall metrics and breakdowns by campaign, publisher and job."""
