"""Reports on tickets, fines and payments.

Reports take *facts*: one row per loaded ticket with its ``event_time``, ``year``, ``month``, natural keys
and ``fine_amount``. Get these from ``Star.ticket_facts()`` for a stored star, or from
``with_fine_amount(fact_rows(tickets), fines)`` for raw tickets. Each report documents any required column
that the star does not store.
"""
