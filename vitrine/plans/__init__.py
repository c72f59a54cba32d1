"""Query plans: silver builders, warehouse loads, routines, views and reports."""
