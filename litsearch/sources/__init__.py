"""Readers: deliveries and archive folders, term lists, stored article tables."""
