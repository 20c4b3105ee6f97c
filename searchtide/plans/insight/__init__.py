"""Reporting and modelling jobs over the search log and the stored series."""
