"""Ticket queue processing: size limit, dead-letter routing and retention."""
