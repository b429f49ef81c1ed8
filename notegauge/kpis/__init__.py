"""KPIs by month, day, provider, scribe, specialty, diagnosis, patient and audit finding."""
