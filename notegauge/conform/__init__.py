"""Conform a health-record export to typed tables with surrogate keys; assign scribes and audits."""
