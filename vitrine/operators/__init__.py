"""Relational building blocks shared by the silver, warehouse and analytic plans."""
