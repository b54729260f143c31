"""Modelling jobs on ticket data: entity resolution for plates, spellings and addresses, and forecasting."""
