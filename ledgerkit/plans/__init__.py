"""Business jobs composed from operators: finance KPIs, plan refresh, eligibility sync,
schema transport, master-data loads and the month-end close."""
