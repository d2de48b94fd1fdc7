"""Reading raw deliveries and collector bodies; the stored tables."""
