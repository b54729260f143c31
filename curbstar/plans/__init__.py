"""Load plans: jobs that build a star schema, merge deliveries into it and maintain its tables."""
