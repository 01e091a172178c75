"""Jobs of the lake: zone stages, audits, profiles, validation and end-to-end runs."""
